"""Reports over the staged tables and marts.

Aggregations are pre-aggregated on the finest key they need before any join,
so a busy account is collapsed inside each scan task rather than shuffled row
by row.  Sorting and top-k reports sort only aggregated or limited data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions import (
    churn_category,
    date_lit,
    dec,
    decode_flag,
    is_live,
    mean_half_up,
    month_start,
    pct_half_up,
    rounded_ratio,
)
from carrierlake.operators.events import CLOSED_STATUS
from carrierlake.plans.intermediate import DEFAULT_AS_OF, latest_subscription
from carrierlake.plans.marts import usage_by_customer_month
from carrierlake.specs import OPEN_TICKET_STATUSES, TABLE_NAMES


def live(raw: DataFrame) -> DataFrame:
    return raw.where(is_live("_cdc_op"))


def customer_plan_join(customers: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per live subscription whose live customer and live plan exist."""
    c = live(customers).select("customer_id", "is_churned")
    p = live(plans).select("plan_id", "plan_type", "monthly_fee")
    s = live(subs).select("subscription_id", "customer_id", "plan_id")
    return s.join(c, "customer_id").join(p, "plan_id").select(
        "subscription_id", "customer_id", F.col("is_churned").cast("smallint").alias("is_churned"),
        F.col("plan_id").cast("int").alias("plan_id"), "plan_type",
        F.col("monthly_fee").cast("decimal(10,2)").alias("monthly_fee"),
    )


def churn_rate_by_plan_type(customers: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions of churned customers against all subscriptions, per plan type."""
    j = customer_plan_join(customers, subs, plans)
    agg = j.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("is_churned").cast("bigint").alias("churned"),
    )
    return agg.select("plan_type", "total", "churned",
                      pct_half_up("churned", "total", 1, 5).alias("churn_pct"))


def avg_tickets_by_churn(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Mean tickets per customer, by churn flag; ticketless customers count 0."""
    per_customer = live(tickets).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    c = live(customers).select("customer_id", "is_churned")
    j = c.join(per_customer, "customer_id", "left").select(
        "is_churned", F.coalesce("n", F.lit(0)).alias("n"))
    return j.groupBy("is_churned").agg(mean_half_up("n", 2, precision=10).alias("avg_tickets"))


def monthly_revenue_trend(bills: DataFrame) -> DataFrame:
    """Billed revenue and invoice count per month over every payment status, oldest first."""
    b = live(bills).select(F.date_from_unix_date(F.col("billing_month").cast("int")).alias("billing_month"),
                           "total_amount")
    return (b.groupBy("billing_month")
            .agg(F.round(F.sum("total_amount"), 2).cast("decimal(18,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("invoices"))
            .orderBy(F.col("billing_month").asc_nulls_first()))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """All and live row counts per table, as a load and health check."""
    parts = []
    for name, df in tables.items():
        if name in TABLE_NAMES:
            agg = df.agg(F.count(F.lit(1)).alias("all_rows"),
                         F.count_if(is_live("_cdc_op")).alias("live_rows"))
        elif name == "change_log":
            # Live records: distinct deliveries that carry a value.
            per_record = df.groupBy("topic", "partition", "offset").agg(
                F.count(F.lit(1)).alias("n"), F.max(F.col("value").isNotNull()).alias("has_value"))
            agg = per_record.agg(F.sum("n").cast("bigint").alias("all_rows"),
                                 F.count_if("has_value").alias("live_rows"))
        elif name == "business_events":
            per_event = df.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
            agg = per_event.agg(F.sum("n").cast("bigint").alias("all_rows"),
                                F.count(F.lit(1)).alias("live_rows"))
        else:
            raise KeyError(name)
        parts.append(agg.select(F.lit(name).alias("table_name"),
                                F.coalesce("all_rows", F.lit(0)).cast("bigint").alias("all_rows"),
                                F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_customer_plans(customers: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Retained customers with their active subscriptions and plan allowances."""
    c = live(customers).where(F.col("is_churned") == 0).select("customer_id")
    s = live(subs).where(F.col("is_active") == 1).select("subscription_id", "customer_id", "plan_id",
                                                         "start_date")
    p = live(plans).select(
        "plan_id",
        F.col("monthly_fee").cast("decimal(10,2)").alias("monthly_fee"),
        F.when(F.coalesce(F.col("data_limit_gb"), dec(0)) == 0, dec(30, 10, 2))
        .otherwise(F.col("data_limit_gb")).cast("decimal(10,2)").alias("data_limit_gb"),
        F.coalesce(decode_flag("international"), F.lit(False)).alias("is_international"),
    )
    return s.join(c, "customer_id").join(p, "plan_id").select(
        "customer_id", "subscription_id", F.col("plan_id").cast("int").alias("plan_id"),
        "monthly_fee", "data_limit_gb", "is_international", "start_date")


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` distinct rows drawn uniformly without replacement, reproducible per seed.

    Each row gets a pseudo-random rank from a hash of the seed and its key;
    the ``n`` lowest ranks win.  Spark runs this as a per-task top-n followed
    by one merge of at most ``n`` rows per task, never a full sort.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_rank", rank).orderBy("_rank", key).limit(n).drop("_rank")


def active_customer_sample(customers: DataFrame, subs: DataFrame, plans: DataFrame,
                           n: int = 2000, seed: int = 42) -> DataFrame:
    eligible = active_customer_plans(customers, subs, plans).select("customer_id").distinct()
    return seeded_sample(eligible, "customer_id", n, seed)


def open_ticket_sample(tickets: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    eligible = live(tickets).where(F.col("status").isin(*OPEN_TICKET_STATUSES)).select("ticket_id", "customer_id")
    return seeded_sample(eligible, "ticket_id", n, seed)


def churn_reason_categories(customers: DataFrame) -> DataFrame:
    """Each distinct churn reason of churned customers, its category and how many gave it."""
    c = live(customers).where(F.col("is_churned") == 1)
    return c.groupBy("churn_reason").agg(F.count(F.lit(1)).alias("churned_customers")).select(
        "churn_reason", churn_category("churn_reason").alias("churn_category"), "churned_customers")


def high_risk_retained_customers(dim: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` retained customers with the highest churn-risk score (a top-k report)."""
    top = (dim.where(~F.col("is_churned"))
           .select("customer_id", "churn_risk_score", "plan_type", "monthly_fee", "tickets_last_90d")
           .orderBy(F.col("churn_risk_score").desc_nulls_last(), F.col("customer_id").asc())
           .limit(n))
    # The window runs over at most n rows that the limit has already gathered.
    order = Window.orderBy(F.col("churn_risk_score").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id",
                      "churn_risk_score", "plan_type", "monthly_fee", "tickets_last_90d")


def churn_by_category_month(churn_events: DataFrame) -> DataFrame:
    """Churners, annual revenue lost and mean risk score per churn month and category."""
    e = churn_events.select(month_start("churn_date").alias("churn_month"), "churn_category",
                            "estimated_annual_revenue_lost", "churn_risk_score")
    return e.groupBy("churn_month", "churn_category").agg(
        F.count(F.lit(1)).alias("churners"),
        F.sum("estimated_annual_revenue_lost").cast("decimal(18,2)").alias("annual_revenue_lost"),
        mean_half_up("churn_risk_score", 2, precision=10).alias("avg_risk_score"),
    )


def network_quality_by_state_month(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Network KPIs per (month, customer state).

    Readings are first reduced to one row per (customer, month); only those
    partial rows are joined to the customer's state.  Each customer has one
    state, so counting partial rows per (month, state) counts distinct
    customers without a distinct aggregate.
    """
    per_cm = readings.select(
        "customer_id", month_start("event_date").alias("month"), "signal_strength",
        "outage_minutes", "is_poor_quality",
    ).groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_poor_quality").alias("poor"),
        F.sum("signal_strength").alias("sig_sum"),
        F.count("signal_strength").alias("sig_n"),
        F.sum("outage_minutes").alias("outage"),
    )
    states = customers.select("customer_id", "state")
    j = per_cm.join(states, "customer_id", "left")
    agg = j.groupBy("month", "state").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("poor").alias("poor_readings"),
        F.sum("sig_sum").alias("sig_sum"),
        F.sum("sig_n").alias("sig_n"),
        F.sum("outage").alias("outage"),
    )
    return agg.select(
        "month", "state",
        F.col("readings").cast("bigint").alias("readings"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("poor_readings").cast("bigint").alias("poor_readings"),
        pct_half_up("poor_readings", "readings", 2, 7).alias("poor_pct"),
        rounded_ratio("sig_sum", "sig_n", 2, 2, 8).alias("avg_signal_strength"),
        F.coalesce("outage", F.lit(0)).cast("bigint").alias("total_outage_minutes"),
    )


def open_ticket_backlog(tickets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open backlog per (category, priority): size, customers, mean age and oldest date."""
    t = tickets.where(F.col("is_open")).select(
        "category", "priority", "customer_id", "ticket_date",
        F.datediff(date_lit(as_of), F.col("ticket_date")).alias("age_days"))
    return t.groupBy("category", "priority").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.count_distinct("customer_id").alias("customers"),
        mean_half_up("age_days", 2, precision=10).alias("avg_age_days"),
        F.min("ticket_date").alias("oldest_ticket_date"),
    )


def approx_monthly_active_customers(revenue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct billed customers per (month, plan type).

    The sketch has fixed size per group, so the cost does not grow with the
    number of distinct customers; ``rsd`` 0.01 keeps estimates well within 5 %.
    """
    return revenue.groupBy("billing_month", "plan_type").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("invoices"),
    )


def service_period(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First and last month of service (m0, m1) of each customer who has any."""
    start = month_start("signup_date")
    end = month_start(F.coalesce(F.col("churn_date"), date_lit(as_of)))
    return customers.select("customer_id", start.alias("m0"), end.alias("m1")).where(F.col("m1") >= F.col("m0"))


def active_month_spine(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer and calendar month of service, both end months included."""
    return service_period(customers, as_of).select("customer_id", F.explode(
        F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("billing_month"))


# Rating constants: price per GB above the allowance, the allowance assumed
# when a plan has none (NULL or 0) or there is no plan, and the fee charged
# when there is no plan.
OVERAGE_RATE_PER_GB = "10"
UNLIMITED_ALLOWANCE_GB = "999"
FALLBACK_MONTHLY_FEE = "29.99"


def invoice_rating(spine: DataFrame, subs: DataFrame, plans: DataFrame, usage: DataFrame) -> DataFrame:
    """Rate each active customer month: plan fee plus data overage above the allowance."""
    plan = (latest_subscription(subs, active_only=False).select("customer_id", F.col("plan_id").alias("sub_plan"))
            .join(plans.select("plan_id", "monthly_fee", "data_limit_gb"),
                  F.col("sub_plan") == F.col("plan_id"), "inner")
            .select("customer_id", "plan_id", "monthly_fee", "data_limit_gb"))
    used = usage_by_customer_month(usage).select("customer_id", "billing_month", "data_used_gb")
    j = spine.join(plan, "customer_id", "left").join(used, ["customer_id", "billing_month"], "left")
    gb = F.coalesce(F.col("data_used_gb"), dec("0.00", 10, 2))
    limit = F.when(F.coalesce(F.col("data_limit_gb"), dec(0)) == 0, dec(UNLIMITED_ALLOWANCE_GB, 10, 2)) \
        .otherwise(F.col("data_limit_gb"))
    overage = F.round(F.greatest(dec(0, 10, 2), gb - limit) * dec(OVERAGE_RATE_PER_GB, 4, 0), 2).cast("decimal(10,2)")
    base = F.coalesce(F.col("monthly_fee"), dec(FALLBACK_MONTHLY_FEE, 10, 2)).cast("decimal(10,2)")
    return j.select("customer_id", "billing_month", F.col("plan_id").cast("int").alias("plan_id"),
                    base.alias("base_charge"), overage.alias("overage_charge"),
                    (base + overage).cast("decimal(10,2)").alias("total_amount"))


def history_backfill(rated: DataFrame, bills: DataFrame, as_of: str = DEFAULT_AS_OF,
                     months: int = 12) -> DataFrame:
    """Rated invoices for the last ``months`` months that billing does not hold yet.

    Insert-ignore on (customer, month): a month already billed by a live
    invoice is skipped, so a rerun after publishing inserts nothing.  New
    invoices carry the source's defaults: no discount, status Pending, no
    payment date.
    """
    end = dt.date.fromisoformat(as_of)
    index = end.year * 12 + (end.month - 1) - (months - 1)
    first = dt.date(index // 12, index % 12 + 1, 1)
    cand = rated.where(F.col("billing_month").between(date_lit(first), date_lit(end)))
    billed = live(bills).select("customer_id",
                                F.date_from_unix_date(F.col("billing_month").cast("int")).alias("billing_month"))
    new = cand.join(billed, ["customer_id", "billing_month"], "left_anti")
    return new.select("customer_id", "billing_month", "plan_id", "base_charge", "overage_charge",
                      "total_amount", dec("0.00", 10, 2).alias("discount_amount"),
                      F.lit("Pending").alias("payment_status"),
                      F.lit(None).cast("date").alias("payment_date"))


# Churn-risk bands by lower score bound, highest first: (band, minimum score).
RISK_BANDS = (("high", 50), ("medium", 25), ("low", 0))


def revenue_at_risk_by_segment(dim: DataFrame, revenue: DataFrame) -> DataFrame:
    """Monthly revenue of retained customers per churn-risk band, plan type and state.

    Sizes retention campaigns: for each segment, how many retained customers
    there are, their combined mean monthly invoice amount, and their mean
    risk score.  Revenue is reduced to one row per customer before the join.
    """
    score = F.col("churn_risk_score")
    band = None
    for name, low in RISK_BANDS:
        band = F.when(score >= low, name) if band is None else band.when(score >= low, name)
    per_customer = revenue.groupBy("customer_id").agg(F.sum("total_amount").alias("rev"),
                                                      F.count("total_amount").alias("n"))
    retained = dim.where(~F.col("is_churned")).select("customer_id", "plan_type", "state", "churn_risk_score",
                                                       band.otherwise("low").alias("risk_band"))
    j = retained.join(per_customer, "customer_id", "left")
    monthly = rounded_ratio("rev", "n", 2, 2, 12)
    return j.withColumn("monthly", F.coalesce(monthly, dec("0.00", 12, 2))).groupBy(
        "risk_band", "plan_type", "state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monthly").cast("decimal(18,2)").alias("monthly_revenue_at_risk"),
        mean_half_up("churn_risk_score", 2, precision=10).alias("avg_risk_score"),
    )


def ticket_resolution_sla(tickets: DataFrame, target_days: int = 7) -> DataFrame:
    """Share of closed tickets resolved within ``target_days``, per month of opening, category and priority."""
    closed = tickets.where(F.col("status") == CLOSED_STATUS)
    return closed.groupBy(month_start("ticket_date").alias("ticket_month"), "category", "priority").agg(
        F.count(F.lit(1)).alias("closed_tickets"),
        F.count_if(F.col("resolution_days") <= target_days).alias("resolved_in_target"),
    ).withColumn("resolved_in_target_pct", pct_half_up("resolved_in_target", "closed_tickets", 2, 5))


def signup_cohort_retention(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers of each sign-up month still in service after each further month, up to the month of ``as_of``.

    Customers are first counted by sign-up month and months of service; only these few counts are spread over months.
    """
    last = month_start(date_lit(as_of))

    def months_after(start: str, end: Column) -> Column:
        return F.months_between(end, F.col(start)).cast("int")

    spans = (service_period(customers, as_of).where(F.col("m0") <= last)
             .groupBy("m0", months_after("m0", F.least(F.col("m1"), last)).alias("served"))
             .agg(F.count(F.lit(1)).alias("n")))
    by_month = spans.select(F.col("m0").alias("cohort_month"), "served", "n", F.explode(
        F.sequence(F.lit(0), months_after("m0", last))).alias("months_since_signup"))
    return by_month.groupBy("cohort_month", "months_since_signup").agg(
        F.sum("n").alias("cohort_size"),
        F.sum(F.when(F.col("served") >= F.col("months_since_signup"), F.col("n")).otherwise(0)).alias("retained"),
    ).withColumn("retention_pct", pct_half_up("retained", "cohort_size", 2, 5))


def revenue_movements(bills: DataFrame) -> DataFrame:
    """Each month's change in billed revenue by cause; closing = opening + gains - losses.

    Invoices are reduced to one amount per customer and month.  Each amount then counts twice: in its own month,
    against the customer's month before, and as the opening revenue, perhaps lost, of the month after.
    """
    paid = bills.groupBy("customer_id", month_start("billing_month").alias("month")).agg(
        F.sum("total_amount").alias("now"))
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    before, last = F.lag("now").over(by_customer), F.lag("month").over(by_customer)
    following = F.add_months("month", 1)
    p = paid.withColumn("before", before).withColumn("last", last).withColumn(
        "stays", F.coalesce(F.lead("month").over(by_customer) == following, F.lit(False)))
    now, follows = F.col("now"), F.add_months("last", 1) == F.col("month")
    change = F.when(follows, now - F.col("before"))
    amounts = {
        "opening_revenue": (None, now),
        "new_revenue": (F.when(F.col("last").isNull(), now), None),
        "returning_revenue": (F.when(~follows, now), None),
        "expansion_revenue": (F.when(change > 0, change), None),
        "contraction_revenue": (F.when(change < 0, -change), None),
        "lost_revenue": (None, F.when(~F.col("stays"), now)),
        "closing_revenue": (now, None),
    }

    def entry(month: Column, side: int) -> Column:
        return F.struct(month.alias("month"), *(
            (F.lit(None) if a[side] is None else a[side]).cast("decimal(18,2)").alias(name) for name, a in amounts.items()))

    entries = p.select(F.explode(F.array(entry(F.col("month"), 0), entry(following, 1))).alias("e")).select("e.*")
    sums = entries.groupBy("month").agg(*(F.sum(name).alias(name) for name in amounts))
    calendar = paid.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(sums, "month", "left").select("month", *(
        F.coalesce(F.col(name), dec("0.00", 18, 2)).cast("decimal(18,2)").alias(name) for name in amounts))


def billing_reconciliation(rated: DataFrame, bills: DataFrame) -> DataFrame:
    """Compare every customer month's invoices with its rated charge, over the months that were billed."""
    month = month_start("billing_month")
    first, last = bills.agg(F.min(month), F.max(month)).first()
    charge = F.col("base_charge") + F.coalesce(F.col("overage_charge"), dec("0.00", 10, 2))
    billed = bills.groupBy("customer_id", month.alias("billing_month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(charge).cast("decimal(18,2)").alias("billed_charge"))
    expected = rated.where(F.col("billing_month").between(F.lit(first), F.lit(last))).select(
        "customer_id", "billing_month", F.col("total_amount").alias("expected_charge"))
    none = dec("0.00", 18, 2)
    j = expected.join(billed, ["customer_id", "billing_month"], "full_outer").select(
        "customer_id", "billing_month", F.coalesce("invoices", F.lit(0).cast("bigint")).alias("invoices"),
        "expected_charge", F.coalesce("billed_charge", none).alias("billed_charge"))
    difference = (F.col("billed_charge") - F.coalesce(F.col("expected_charge").cast("decimal(18,2)"), none))
    return j.withColumn("difference", difference.cast("decimal(18,2)")).withColumn(
        "finding", F.when(F.col("expected_charge").isNull(), "unexpected").when(F.col("invoices") == 0, "missing")
        .when(F.col("invoices") > 1, "repeated").when(F.col("difference") < 0, "underbilled")
        .when(F.col("difference") > 0, "overbilled").otherwise("correct"))
