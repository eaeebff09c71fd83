"""Marts: invoice fact, customer dimension, churn fact and monthly KPIs.

Aggregates are computed before they are joined (one row per customer or per
customer-month), so every join below is one-to-one or many-to-one on the key
and no join multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.functions import (
    age_band,
    churn_category,
    churn_risk_score,
    dec,
    mean_half_up,
    month_start,
    pct_half_up,
    rounded_ratio,
)
from carrierlake.plans.intermediate import latest_subscription


def usage_by_customer_month(usage: DataFrame) -> DataFrame:
    """The staged usage row per (customer, month); the highest usage_id wins a clash."""
    return usage.groupBy("customer_id", "billing_month").agg(
        F.max_by(F.struct("data_used_gb", "call_minutes_used"), F.col("usage_id")).alias("u")
    ).select("customer_id", "billing_month", "u.data_used_gb", "u.call_minutes_used")


def invoices_with_usage(bills: DataFrame, usage: DataFrame, grain: str = "invoice") -> DataFrame:
    """One row per staged invoice with its month's usage.

    ``grain='customer_month'`` keeps only the highest bill_id per customer and month.
    """
    if grain not in ("invoice", "customer_month"):
        raise ValueError(f"unknown grain: {grain}")
    invoice_cols = ["bill_id", "customer_id", "billing_month", "base_charge", "overage_charge",
                    "discount_amount", "total_amount", "payment_status", "is_overdue"]
    inv = bills.select(*invoice_cols)
    if grain == "customer_month":
        inv = inv.groupBy("customer_id", "billing_month").agg(
            F.max_by(F.struct(*[c for c in invoice_cols if c not in ("customer_id", "billing_month")]),
                     F.col("bill_id")).alias("b")
        ).select("customer_id", "billing_month", "b.*").select(*invoice_cols)
    return (inv.join(usage_by_customer_month(usage), ["customer_id", "billing_month"], "left")
            .withColumn("data_used_gb", F.col("data_used_gb").cast("decimal(10,2)"))
            .withColumn("call_minutes_used", F.col("call_minutes_used").cast("int")))


def fct_monthly_revenue(invoices: DataFrame, customers: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """The invoices with their customer's segment and flags.

    What is known of a customer is put together first and joined once, so that the one large join can split a very
    busy account.
    """
    segment = (latest_subscription(subs, active_only=False).select("customer_id", "plan_id")
               .join(plans.select("plan_id", "plan_type"), "plan_id", "inner")
               .select("customer_id", "plan_type"))
    profile = customers.select("customer_id", "state", "churn_date")
    out = invoices.join(segment.join(profile, "customer_id", "full"), "customer_id", "left")
    churn_month = F.coalesce(month_start("churn_date") == month_start("billing_month"), F.lit(False))
    return out.select(
        "bill_id", "customer_id", "billing_month", "base_charge", "overage_charge", "discount_amount",
        "total_amount", "payment_status", "is_overdue",
        "data_used_gb", "call_minutes_used", "plan_type", "state", churn_month.alias("is_churn_month"),
    )


def dim_customers(enriched: DataFrame, support: DataFrame, network: DataFrame) -> DataFrame:
    """Customer dimension with support and network signals and the churn-risk score."""
    s = support.select(
        "customer_id", "total_tickets", "open_tickets", "critical_tickets", "high_tickets",
        "avg_resolution_days", "avg_satisfaction", "tickets_last_90d", "support_priority_score",
        "last_ticket_date",
    ).withColumnRenamed("avg_satisfaction", "raw_avg_satisfaction")
    n = network.select(
        "customer_id",
        F.col("avg_signal_strength").alias("raw_avg_signal"),
        F.col("avg_data_speed_mbps").alias("raw_avg_speed"),
        F.col("total_outage_minutes").alias("raw_outage"),
        F.col("total_dropped_calls").alias("raw_dropped"),
        F.col("poor_quality_pct").alias("raw_poor_pct"),
        F.col("poor_quality_readings").alias("raw_poor_readings"),
    )
    j = enriched.join(s, "customer_id", "left").join(n, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    poor_pct = F.coalesce(F.col("raw_poor_pct"), dec("0.00", 7, 2)).cast("decimal(7,2)")
    t90 = F.coalesce(F.col("tickets_last_90d"), zero)
    return j.select(
        "customer_id", "full_name", "email", "gender", "age",
        age_band("age").alias("age_band"),
        "state", "city", "signup_date", "churn_date", "is_churned", "churn_reason",
        F.col("tenure_days").cast("int").alias("tenure_days"),
        rounded_ratio("tenure_days", F.lit(30), 1, precision=10).alias("tenure_months"),
        "plan_id", "plan_name", "plan_type", "monthly_fee", "data_limit_gb", "is_international",
        "contract_length", "auto_renew",
        F.coalesce("total_tickets", zero).alias("total_tickets"),
        F.coalesce("open_tickets", zero).alias("open_tickets"),
        F.coalesce("critical_tickets", zero).alias("critical_tickets"),
        F.coalesce("high_tickets", zero).alias("high_tickets"),
        F.coalesce("avg_resolution_days", dec("0.00", 10, 2)).cast("decimal(10,2)").alias("avg_resolution_days"),
        F.coalesce("raw_avg_satisfaction", dec("0.00", 10, 2)).cast("decimal(10,2)").alias("avg_satisfaction"),
        t90.alias("tickets_last_90d"),
        F.coalesce("support_priority_score", zero).alias("support_priority_score"),
        "last_ticket_date",
        F.coalesce("raw_avg_signal", dec("-70.00", 8, 2)).cast("decimal(8,2)").alias("avg_signal_strength"),
        F.coalesce("raw_avg_speed", dec("50.00", 10, 2)).cast("decimal(10,2)").alias("avg_data_speed_mbps"),
        F.coalesce("raw_outage", zero).alias("total_outage_minutes"),
        F.coalesce("raw_dropped", zero).alias("total_dropped_calls"),
        poor_pct.alias("poor_network_pct"),
        F.coalesce("raw_poor_readings", zero).alias("poor_network_months"),
        churn_risk_score(t90, poor_pct, "raw_avg_satisfaction", "tenure_days", "plan_type").alias("churn_risk_score"),
        "updated_at", "_loaded_at",
    )


def lifetime_revenue(revenue: DataFrame, with_annual_estimate: bool = False) -> DataFrame:
    """Per-customer revenue history over invoices with usage; means stay NULL when empty.

    ``with_annual_estimate`` adds twelve times the exact mean invoice amount,
    rounded once, as the churn fact needs it.
    """
    measures = [
        F.sum("total_amount").cast("decimal(18,2)").alias("lifetime_revenue"),
        mean_half_up("total_amount", 2, in_scale=2, precision=12).alias("avg_monthly_revenue"),
        F.count_distinct("billing_month").alias("active_months"),
        F.count_if("is_overdue").alias("overdue_months"),
        mean_half_up("data_used_gb", 2, in_scale=2, precision=12).alias("avg_monthly_data_gb"),
        mean_half_up("call_minutes_used", 2, precision=12).alias("avg_monthly_minutes"),
    ]
    if with_annual_estimate:
        measures.append(
            rounded_ratio(F.sum("total_amount") * F.lit(12), F.count("total_amount"), 2, 2, 14)
            .alias("annual_revenue_estimate"))
    return revenue.groupBy("customer_id").agg(*measures)


def customer_risk_and_revenue(dim: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each customer's churn signals and score next to what they have been billed so far."""
    billed = revenue.groupBy("customer_id").agg(F.sum("total_amount").alias("billed"),
                                                F.count_distinct("billing_month").alias("months"))
    return dim.join(billed, "customer_id", "left").select(
        "customer_id", "is_churned", "churn_date", "plan_type", "tenure_days", "total_tickets", "open_tickets",
        "avg_satisfaction", "total_outage_minutes", "poor_network_pct", "churn_risk_score",
        F.coalesce("billed", dec("0.00", 18, 2)).cast("decimal(18,2)").alias("lifetime_revenue"),
        F.coalesce("months", F.lit(0).cast("bigint")).alias("active_months"))


def fct_churn_events(dim: DataFrame, revenue: DataFrame) -> DataFrame:
    """One row per churned customer with revenue impact, signals and churn category."""
    churned = dim.where(F.col("is_churned"))
    life = lifetime_revenue(revenue, with_annual_estimate=True)
    j = churned.join(life, "customer_id", "left")
    def z2(p: int):
        return dec("0.00", p, 2)
    zero = F.lit(0).cast("bigint")
    return j.select(
        "customer_id", "churn_date", "churn_reason", "full_name", "gender", "age", "age_band", "state",
        "plan_name", "plan_type", "monthly_fee", "tenure_days", "tenure_months", "contract_length",
        "auto_renew", "is_international",
        F.coalesce("lifetime_revenue", z2(18)).cast("decimal(18,2)").alias("lifetime_revenue"),
        F.coalesce("avg_monthly_revenue", z2(12)).cast("decimal(12,2)").alias("avg_monthly_revenue"),
        F.coalesce("active_months", zero).alias("active_months"),
        F.coalesce("overdue_months", zero).alias("overdue_months"),
        F.coalesce("avg_monthly_data_gb", z2(12)).cast("decimal(12,2)").alias("avg_monthly_data_gb"),
        F.coalesce("avg_monthly_minutes", z2(12)).cast("decimal(12,2)").alias("avg_monthly_minutes"),
        F.coalesce("annual_revenue_estimate", z2(14)).cast("decimal(14,2)").alias("estimated_annual_revenue_lost"),
        "total_tickets", "critical_tickets", "avg_satisfaction", "tickets_last_90d", "support_priority_score",
        "avg_signal_strength", "avg_data_speed_mbps", "poor_network_pct", "total_outage_minutes",
        "churn_risk_score",
        churn_category("churn_reason").alias("churn_category"),
        "_loaded_at",
    )


def mart_churn_summary(revenue: DataFrame) -> DataFrame:
    """Monthly revenue and churn KPIs per (month, plan type, state), newest month first."""
    agg = revenue.groupBy("billing_month", "plan_type", "state").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_if("is_churn_month").alias("churned_customers"),
        F.sum("total_amount").alias("total_revenue"),
        mean_half_up("total_amount", 2, in_scale=2, precision=12).alias("arpu"),
        F.sum(F.coalesce("overage_charge", dec("0.00", 10, 2))).alias("overage_revenue"),
        F.count_if("is_overdue").alias("overdue_count"),
        F.sum(F.when(F.col("is_churn_month"), F.col("total_amount")).otherwise(dec("0.00", 10, 2)))
        .alias("lost_revenue"),
    )
    return agg.select(
        "billing_month", "plan_type", "state", "active_customers", "churned_customers",
        F.round("total_revenue", 2).cast("decimal(18,2)").alias("total_revenue"),
        "arpu",
        F.round("overage_revenue", 2).cast("decimal(18,2)").alias("overage_revenue"),
        "overdue_count",
        F.round(F.coalesce("lost_revenue", dec("0.00", 10, 2)), 2).cast("decimal(18,2)").alias("lost_revenue"),
        pct_half_up("churned_customers", "active_customers", 2, 12).alias("churn_rate_pct"),
        pct_half_up("overdue_count", "active_customers", 2, 12).alias("overdue_rate_pct"),
    ).orderBy(F.col("billing_month").desc_nulls_first(), F.col("total_revenue").desc_nulls_first())
