"""Applying business events to the operational tables.

Events count once per ``event_id`` and apply in ``event_id`` order.  Order
matters in only two places, and both are expressed as set operations rather
than a sequential loop:

* a customer is *known* to an event when the customer exists at the start or
  was inserted by a sign-up with a smaller event id (one join against a
  registry of ``(customer_id, since_event_id)``);
* sign-ups are insert-ignore on two unique keys at once (id and normalised
  e-mail).  ``resolve_signups`` decides them in rounds: a sign-up is accepted
  once no earlier sign-up sharing its id or e-mail is undecided or accepted,
  and rejected as soon as an earlier one sharing either key is accepted.  Each
  round is two grouped minima and two joins, never a pairwise comparison, and
  the number of rounds is the length of the longest chain of clashes.

Everything else -- usage accumulation, invoice and ticket appends, ticket
closes and churn -- is a grouped aggregation keyed by customer, month or
ticket, so a very busy account is reduced map-side before its rows move.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions import is_live, month_start, normalize_email, utc_date
from carrierlake.operators.keys import assign_sequential_ids, max_id
from carrierlake.session import cut_lineage

# The seven kinds of business event, each carrying a payload struct of the same name.
EVENT_TYPES = ("usage", "billing", "support_open", "support_close", "network", "new_customer", "churn")
# Kinds that name a customer who must already be known.
CUSTOMER_EVENT_TYPES = ("usage", "billing", "support_open", "network", "churn")
# Largest monthly data counter the usage table can hold.
USAGE_DATA_LIMIT = Decimal("9999.99")
DEFAULT_TICKET_PRIORITY = "Medium"
OPEN_STATUS = "Open"
CLOSED_STATUS = "Closed"


def _by_type(column_of: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for t, c in column_of.items():
        cond = F.col("event_type") == t
        expr = F.when(cond, c) if expr is None else expr.when(cond, c)
    return expr.otherwise(default if default is not None else F.lit(None))


def customer_of() -> Column:
    """The customer that an event's payload names, if its kind has one."""
    return _by_type({t: F.col(f"{t}.customer_id") for t in EVENT_TYPES if t != "support_close"})


def prepare_events(events: DataFrame) -> DataFrame:
    """Distinct events with ``has_payload`` and the payload's ``customer_id``."""
    e = events.dropDuplicates(["event_id"])
    has_payload = _by_type({t: F.col(t).isNotNull() for t in EVENT_TYPES}, F.lit(False))
    return e.withColumn("has_payload", has_payload).withColumn("customer_id", customer_of())


def resolve_signups(events: DataFrame, customers: DataFrame, checkpoint_rounds: bool = True) -> DataFrame:
    """Decide each sign-up: is the customer inserted, is the subscription inserted.

    ``events`` are prepared events; ``customers`` the raw customers table.
    Returns one row per new_customer event with a payload.
    """
    nc = events.where((F.col("event_type") == "new_customer") & F.col("has_payload")).select(
        "event_id", "ts", "new_customer.*").withColumn("email_norm", normalize_email("email"))
    live = customers.where(is_live("_cdc_op"))
    ids = live.select("customer_id").distinct().withColumn("_id_exists", F.lit(True))
    emails = (live.select(normalize_email("email").alias("email_norm")).where(F.col("email_norm").isNotNull())
              .distinct().withColumn("_email_exists", F.lit(True)))
    s = (nc.join(ids, "customer_id", "left").join(emails, "email_norm", "left")
         .withColumn("_id_exists", F.coalesce("_id_exists", F.lit(False)))
         .withColumn("_email_exists", F.coalesce("_email_exists", F.lit(False))))
    if checkpoint_rounds:
        s = cut_lineage(s)
    state = s.where(~F.col("_id_exists") & ~F.col("_email_exists") & F.col("customer_id").isNotNull()) \
        .select("event_id", "customer_id", "email_norm", F.lit("u").alias("st"))
    while True:
        state = cut_lineage(state) if checkpoint_rounds else state
        if state.where(F.col("st") == "u").limit(1).count() == 0:
            break
        state = _signup_round(state)
    accepted = state.where(F.col("st") == "a").select("customer_id", F.col("event_id").alias("_accepted_event"))
    out = (s.join(state.select("event_id", "st"), "event_id", "left")
           .join(accepted, "customer_id", "left"))
    inserted = F.coalesce(F.col("st") == "a", F.lit(False))
    id_taken = F.col("_id_exists") | F.coalesce(F.col("_accepted_event") < F.col("event_id"), F.lit(False))
    return out.withColumn("customer_inserted", inserted) \
        .withColumn("subscription_inserted", inserted | id_taken) \
        .withColumn("start_date", utc_date("ts")) \
        .drop("st", "_accepted_event")


def _signup_round(state: DataFrame) -> DataFrame:
    def stats(key: str, prefix: str) -> DataFrame:
        g = state.where(F.col(key).isNotNull()).groupBy(key)
        return g.agg(F.min(F.when(F.col("st") == "u", F.col("event_id"))).alias(f"{prefix}_u"),
                     F.min(F.when(F.col("st") == "a", F.col("event_id"))).alias(f"{prefix}_a"))
    j = state.join(stats("customer_id", "i"), "customer_id", "left").join(stats("email_norm", "e"), "email_norm", "left")
    eid = F.col("event_id")
    earlier_accepted = F.coalesce(F.col("i_a") < eid, F.lit(False)) | F.coalesce(F.col("e_a") < eid, F.lit(False))
    first_undecided = (F.col("i_u") == eid) & (F.col("e_u").isNull() | (F.col("e_u") == eid))
    st = (F.when(F.col("st") != "u", F.col("st"))
          .when(earlier_accepted, F.lit("r"))
          .when(first_undecided, F.lit("a"))
          .otherwise(F.lit("u")))
    return j.select("event_id", "customer_id", "email_norm", st.alias("st"))


def counted_usage(usage: DataFrame) -> DataFrame:
    """Of each customer and month the live row that counts, the one with the largest id (rows still without an id count last)."""
    return usage.where(is_live("_cdc_op")).groupBy(
        "customer_id", F.date_from_unix_date(F.col("billing_month").cast("int")).alias("billing_month")).agg(
        F.max_by(F.struct("data_used_gb", "call_minutes_used", "sms_sent", "intl_calls_min", "roaming_days"),
                 F.coalesce("usage_id", F.lit(-1))).alias("s"),
        F.max(F.lit(True)).alias("_present"))


def monthly_usage(usage: DataFrame) -> DataFrame:
    """The monthly totals that a usage table holds."""
    counters = ("call_minutes_used", "sms_sent", "intl_calls_min", "roaming_days")
    return counted_usage(usage).select("customer_id", "billing_month", F.col("s.data_used_gb").cast("decimal(12,2)").alias("data_used_gb"),
                                       *(F.col(f"s.{c}").cast("bigint").alias(c) for c in counters))


def close_outcomes(judged: DataFrame, tickets: DataFrame) -> DataFrame:
    """The outcomes of ``judged`` events: a close applies if its ticket was there before it (``since``)."""
    named = tickets.select(F.col("ticket_id").alias("_tid"), "since")
    decided = F.when(F.col("since") < F.col("event_id"), "applied").otherwise("ignored")
    open_ones = judged.where(F.col("outcome").isNull()).join(named, F.col("ticket_id") == F.col("_tid"), "left")
    columns = ["event_id", "event_type", "customer_id"]
    return judged.where(F.col("outcome").isNotNull()).select(*columns, "outcome", "reason").unionByName(
        open_ones.select(*columns, decided.alias("outcome"), "reason"))


class EventApplication:
    """All effects of one set of business events on a set of operational tables.

    ``tables`` maps table names to raw DataFrames.  Each property is a lazy
    DataFrame; the sign-up decisions and the prepared events with their
    known-customer flags are materialised once (in the shared checkpoint
    folder) and reused.  ``signups`` are their decisions, if known.
    """

    def __init__(self, events: DataFrame, tables: dict[str, DataFrame], signups: DataFrame | None = None):
        self.raw_events = events
        self.tables = tables
        if signups is not None:
            self.signups = signups

    @cached_property
    def signups(self) -> DataFrame:
        # Copies of an event are identical, so sign-ups can be picked out before de-duplication.
        new_customers = prepare_events(self.raw_events.where(F.col("event_type") == "new_customer"))
        return cut_lineage(resolve_signups(new_customers, self.tables["customers"]))

    @cached_property
    def registry(self) -> DataFrame:
        """(customer_id, since): known from the start (since -1) or from the inserting sign-up."""
        live = self.tables["customers"].where(is_live("_cdc_op")).select(
            "customer_id", F.lit(-1).cast("bigint").alias("since"))
        inserted = self.signups.where("customer_inserted").select(
            "customer_id", F.col("event_id").alias("since"))
        return live.unionByName(inserted)

    @cached_property
    def events(self) -> DataFrame:
        """Prepared events with ``known``: the customer exists when the event applies."""
        return cut_lineage(self._with_known(self.raw_events))

    def _with_known(self, events: DataFrame) -> DataFrame:
        e = prepare_events(events).join(self.registry, "customer_id", "left")
        return e.withColumn("known", F.coalesce(F.col("since") < F.col("event_id"), F.lit(False))).drop("since")

    def _of_kind(self, kind: str) -> DataFrame:
        """Events of one kind: from the prepared events if there are any, else only these are read and prepared."""
        of_kind = F.col("event_type") == kind
        if "events" in vars(self):
            return self.events.where(of_kind)
        return self._with_known(self.raw_events.where(of_kind))

    def _applied(self, kind: str) -> DataFrame:
        """Events of one customer-bound kind that apply: payload present, customer known."""
        e = self._of_kind(kind).where(F.col("has_payload") & F.col("known"))
        if kind == "usage":
            e = e.where(~F.coalesce(F.col("usage.data_used_gb") > F.lit(USAGE_DATA_LIMIT), F.lit(False)))
        return e

    # -- rejects and outcomes ---------------------------------------------------

    def reject_reason(self) -> Column:
        t = F.col("event_type")
        overflow = (t == "usage") & F.coalesce(F.col("usage.data_used_gb") > F.lit(USAGE_DATA_LIMIT), F.lit(False))
        return (F.when(~F.coalesce(t.isin(*EVENT_TYPES), F.lit(False)), F.lit("unknown_type"))
                .when(~F.col("has_payload"), F.lit("missing_payload"))
                .when(t.isin(*CUSTOMER_EVENT_TYPES) & ~F.col("known"), F.lit("unknown_customer"))
                .when(overflow, F.lit("overflow")))

    def judged(self) -> DataFrame:
        """Per distinct event: type, payload customer, outcome and reason.

        A close's outcome depends on the ticket that it names, so it has a ``ticket_id`` instead.
        """
        e = self.events.withColumn("reason", self.reject_reason())
        decided = self.signups.select("event_id", (F.col("customer_inserted") | F.col("subscription_inserted")).alias("_inserted"))
        close = (F.col("event_type") == "support_close") & F.col("reason").isNull()
        ignored = (F.col("event_type") == "new_customer") & ~F.coalesce("_inserted", F.lit(False))
        outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(close, F.lit(None)).when(ignored, "ignored")
                   .otherwise("applied"))
        return e.join(decided, "event_id", "left").select(
            "event_id", "event_type", "customer_id", outcome.alias("outcome"), "reason",
            F.when(close, F.col("support_close.ticket_id")).alias("ticket_id"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per distinct event: type, payload customer and outcome (applied, ignored, rejected)."""
        return close_outcomes(self.judged(), self.live_tickets())

    def rejects(self) -> DataFrame:
        e = self.events.withColumn("reason", self.reject_reason()).where(F.col("reason").isNotNull())
        return e.select("event_id", "event_type", "ts", "ingested_at", "reason")

    def rejected_events(self) -> DataFrame:
        """Rejected events whole, with their reason, for the quarantine table."""
        cols = [c for c in self.raw_events.columns]
        e = self.events.withColumn("reason", self.reject_reason()).where(F.col("reason").isNotNull())
        return e.select(*cols, "reason")

    # -- sign-ups -----------------------------------------------------------------

    def signup_decisions(self) -> DataFrame:
        return self.signups.select("event_id", "customer_id", "customer_inserted", "subscription_inserted",
                                   "start_date", F.col("plan_id").cast("int").alias("plan_id"))

    def signup_customer_rows(self) -> DataFrame:
        s = self.signups.where("customer_inserted")
        return s.select(
            "customer_id", F.col("event_id").alias("source_event_id"), "first_name", "last_name", "email",
            "phone_number", "gender", F.col("age").cast("int").alias("age"), "state", "city", "zip_code",
            utc_date("ts").alias("signup_date"), F.lit(None).cast("date").alias("churn_date"),
            F.lit(0).cast("smallint").alias("is_churned"), F.lit(None).cast("string").alias("churn_reason"),
            F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))

    def new_subscriptions(self) -> DataFrame:
        """Subscriptions the sign-ups add: active and auto-renewing from the sign-up date."""
        s = self.signups.where("subscription_inserted")
        return s.select("customer_id", F.col("event_id").alias("source_event_id"),
                        F.col("plan_id").cast("int").alias("plan_id"), "start_date",
                        F.col("contract_length").cast("int").alias("contract_length"))

    # -- usage ----------------------------------------------------------------------

    def usage_increments(self) -> DataFrame:
        u = self._applied("usage")
        return u.groupBy("customer_id", month_start(utc_date("ts")).alias("billing_month")).agg(
            F.sum(F.round(F.col("usage.data_used_gb"), 2)).alias("d_gb"),
            F.sum("usage.call_minutes_used").alias("d_min"),
            F.sum("usage.sms_sent").alias("d_sms"),
            F.sum("usage.intl_calls_min").alias("d_intl"),
            F.sum("usage.roaming_days").alias("d_roam"),
            F.max("ts").alias("last_ts"),
        )

    def usage_totals(self) -> DataFrame:
        """Monthly usage after the events: start rows plus increments, missing months created."""
        start = counted_usage(self.tables["usage_records"])
        j = start.join(self.usage_increments(), ["customer_id", "billing_month"], "full_outer")

        def total(start_col: str, inc: str, dtype: str) -> Column:
            s = F.col(f"s.{start_col}").cast(dtype)
            i = F.coalesce(F.col(inc).cast(dtype), F.lit(0).cast(dtype))
            return F.when(F.col("_present"), s + i).otherwise(i).cast(dtype).alias(start_col)
        return j.select("customer_id", "billing_month",
                        total("data_used_gb", "d_gb", "decimal(12,2)"),
                        total("call_minutes_used", "d_min", "bigint"),
                        total("sms_sent", "d_sms", "bigint"),
                        total("intl_calls_min", "d_intl", "bigint"),
                        total("roaming_days", "d_roam", "bigint"))

    # -- billing ----------------------------------------------------------------------

    def _billing_events(self) -> DataFrame:
        b = self._applied("billing")
        return b.select("event_id", "ts", "customer_id", month_start(utc_date("ts")).alias("billing_month"),
                        F.col("billing.base_charge").cast("decimal(10,2)").alias("base_charge"),
                        F.col("billing.overage_charge").cast("decimal(10,2)").alias("overage_charge"),
                        F.col("billing.discount_amount").cast("decimal(10,2)").alias("discount_amount"),
                        F.col("billing.total_amount").cast("decimal(10,2)").alias("total_amount"),
                        F.col("billing.payment_status").alias("payment_status"),
                        F.col("billing.payment_date").alias("payment_date"))

    def _existing_bills(self) -> DataFrame:
        b = self.tables["billing_records"].where(is_live("_cdc_op"))
        return b.select("bill_id", "customer_id",
                        F.date_from_unix_date(F.col("billing_month").cast("int")).alias("billing_month"),
                        *[F.col(c).cast("decimal(10,2)").alias(c)
                          for c in ("base_charge", "overage_charge", "discount_amount", "total_amount")],
                        "payment_status",
                        F.date_from_unix_date(F.col("payment_date").cast("int")).alias("payment_date"))

    def new_invoices(self) -> DataFrame:
        """One appended invoice per applied billing event, ids after the largest in use."""
        return assign_sequential_ids(self.invoices_without_ids(), "source_event_id",
                                     max_id(self.tables["billing_records"], "bill_id"), "bill_id")

    def invoices_without_ids(self) -> DataFrame:
        return self._billing_events().select(
            F.col("event_id").alias("source_event_id"), "ts", "customer_id", "billing_month", "base_charge",
            F.coalesce("overage_charge", F.lit(Decimal("0.00")).cast("decimal(10,2)")).alias("overage_charge"),
            F.coalesce("discount_amount", F.lit(Decimal("0.00")).cast("decimal(10,2)")).alias("discount_amount"),
            "total_amount", "payment_status", "payment_date")

    def billing_appended(self) -> DataFrame:
        cols = ["bill_id", "source_event_id", "customer_id", "billing_month", "base_charge", "overage_charge",
                "discount_amount", "total_amount", "payment_status", "payment_date"]
        old = self._existing_bills().withColumn("source_event_id", F.lit(None).cast("bigint"))
        return old.select(*cols).unionByName(self.new_invoices().select(*cols))

    def billing_upserted(self) -> DataFrame:
        """One invoice per (customer, month): first base charge, everything else from the latest."""
        rest = ["overage_charge", "discount_amount", "total_amount", "payment_status", "payment_date"]
        old = self._existing_bills().select("customer_id", "billing_month", "base_charge", *rest,
                                            F.struct(F.lit(0).alias("src"), F.col("bill_id").alias("seq")).alias("_order"))
        new = self._billing_events().select("customer_id", "billing_month", "base_charge", *rest,
                                            F.struct(F.lit(1).alias("src"), F.col("event_id").alias("seq")).alias("_order"))
        g = old.unionByName(new).groupBy("customer_id", "billing_month").agg(
            F.min_by("base_charge", "_order").alias("base_charge"),
            F.max_by(F.struct(*rest), "_order").alias("latest"),
            F.count(F.lit(1)).alias("contributions"))
        return g.select("customer_id", "billing_month", "base_charge", *[f"latest.{c}" for c in rest],
                        "contributions")

    # -- tickets ------------------------------------------------------------------------

    @cached_property
    def opened_tickets(self) -> DataFrame:
        """One ticket per applied opening event, with the event's time; ids after the largest in use."""
        return assign_sequential_ids(self.tickets_without_ids(), "source_event_id",
                                     max_id(self.tables["support_tickets"], "ticket_id"), "ticket_id")

    def tickets_without_ids(self) -> DataFrame:
        return self._applied("support_open").select(
            F.col("event_id").alias("source_event_id"), "ts", "customer_id", utc_date("ts").alias("ticket_date"),
            F.col("support_open.category").alias("category"),
            F.coalesce(F.col("support_open.priority"), F.lit(DEFAULT_TICKET_PRIORITY)).alias("priority"),
            F.lit(OPEN_STATUS).alias("status"),
            F.lit(None).cast("int").alias("resolution_days"), F.lit(None).cast("int").alias("satisfaction_score"))

    def new_tickets(self) -> DataFrame:
        return self.opened_tickets.select("ticket_id", "source_event_id", "customer_id", "ticket_date", "category",
                                          "priority", "status", "resolution_days", "satisfaction_score")

    def live_tickets(self) -> DataFrame:
        """Tickets that can be closed, with ``since``: their opening event, or -1 if live from the start."""
        cols = ["ticket_id", "customer_id", "status", "resolution_days", "satisfaction_score"]
        start = self.tables["support_tickets"].where(is_live("_cdc_op")).select(
            *cols, F.lit(-1).cast("bigint").alias("since"))
        return start.unionByName(self.opened_tickets.select(*cols, F.col("source_event_id").alias("since")))

    def ticket_closes(self) -> DataFrame:
        """The last close event of each ticket named by one: ticket_id and ``w``."""
        return (self._closes().groupBy(F.col("support_close.ticket_id").alias("ticket_id"))
                .agg(F.max_by(F.struct("event_id", "ts", "support_close.resolution_days",
                                       "support_close.satisfaction_score"), F.col("event_id")).alias("w")))

    def _closes(self) -> DataFrame:
        """Close events name a ticket, not a customer, so they need no look at the customers."""
        close = F.col("event_type") == "support_close"
        found = self.events.where(close) if "events" in vars(self) else prepare_events(self.raw_events.where(close))
        return found.where("has_payload")

    def closed_tickets(self) -> DataFrame:
        """Live tickets after all events; a ticket's last close counts unless it precedes the ticket's opening."""
        j = self.live_tickets().join(self.ticket_closes(), "ticket_id", "left")
        hit = F.coalesce(F.col("w.event_id") > F.col("since"), F.lit(False))
        return j.select(
            "ticket_id", "customer_id",
            F.when(hit, F.lit(CLOSED_STATUS)).otherwise(F.col("status")).alias("status"),
            F.when(hit, F.col("w.resolution_days")).otherwise(F.col("resolution_days")).alias("resolution_days"),
            F.when(hit, F.col("w.satisfaction_score")).otherwise(F.col("satisfaction_score"))
            .alias("satisfaction_score"),
            F.when(hit, F.col("w.event_id")).alias("closed_by_event"))

    # -- network ------------------------------------------------------------------------

    def new_readings(self) -> DataFrame:
        return self.readings_with_time().drop("ts")

    def readings_with_time(self) -> DataFrame:
        """One reading per applied network event, with the event's time."""
        n = self._applied("network")
        return n.select(
            F.col("event_id").alias("source_event_id"), "ts", "customer_id", utc_date("ts").alias("event_date"),
            F.col("network.signal_strength").alias("signal_strength"),
            F.coalesce(F.col("network.dropped_calls"), F.lit(0)).alias("dropped_calls"),
            F.col("network.data_speed_mbps").alias("data_speed_mbps"),
            F.coalesce(F.col("network.outage_minutes"), F.lit(0)).alias("outage_minutes"))

    # -- churn --------------------------------------------------------------------------

    @cached_property
    def churned(self) -> DataFrame:
        """Per churned customer: the last churn event's date, reason and time, and the first one's date."""
        c = self._applied("churn").groupBy("customer_id").agg(
            F.max_by(F.struct("ts", F.col("churn.churn_reason").alias("churn_reason")), F.col("event_id"))
            .alias("last"),
            F.min_by("ts", "event_id").alias("first_ts"))
        return c.select("customer_id", utc_date("last.ts").alias("churn_date"), "last.churn_reason",
                        F.col("last.ts").alias("churn_ts"), utc_date("first_ts").alias("first_churn_date"))

    def churns(self) -> DataFrame:
        """``churned`` with the number of subscriptions ended, those of sign-ups included."""
        ended = (self.ended_subscriptions().select("customer_id")
                 .unionByName(self.ended_new_subscriptions().select("customer_id"))
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("subscriptions_ended")))
        return self.churned.join(ended, "customer_id", "left").withColumn(
            "subscriptions_ended", F.coalesce("subscriptions_ended", F.lit(0)).cast("bigint"))

    def ended_subscriptions(self) -> DataFrame:
        """Subscriptions active from the start that churn ends, with their end date."""
        c = self.churned.select("customer_id", "first_churn_date", "churn_ts")
        subs = self.tables["customer_subscriptions"].where(is_live("_cdc_op") & (F.col("is_active") == 1))
        return (subs.join(c, "customer_id")
                .where(F.date_from_unix_date(F.col("start_date").cast("int")) <= F.col("first_churn_date"))
                .select("subscription_id", "customer_id", F.col("first_churn_date").alias("end_date"), "churn_ts"))

    def ended_new_subscriptions(self) -> DataFrame:
        """Sign-ups' subscriptions that churn ends: the first churn event after the sign-up decides.

        Going back through a customer's events, the churn event seen last is the next one after each sign-up.
        """
        added = self.new_subscriptions().select("customer_id", F.col("source_event_id").alias("event_id"), "start_date",
                                                F.lit(None).cast("timestamp").alias("churn_ts"))
        churn = self._applied("churn").select("customer_id", "event_id", F.lit(None).cast("date").alias("start_date"),
                                              F.col("ts").alias("churn_ts"))
        back = Window.partitionBy("customer_id").orderBy(F.desc("event_id")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        following = added.unionByName(churn).withColumn("churn_ts", F.last("churn_ts", ignorenulls=True).over(back))
        return following.where(F.col("start_date") <= utc_date("churn_ts")).select(
            F.col("event_id").alias("source_event_id"), "customer_id", utc_date("churn_ts").alias("end_date"), "churn_ts")

    def customers_after(self) -> DataFrame:
        existing = self.tables["customers"].where(is_live("_cdc_op")).select(
            "customer_id", F.lit("existing").alias("origin"),
            F.date_from_unix_date(F.col("signup_date").cast("int")).alias("signup_date"),
            F.col("is_churned").cast("smallint").alias("is_churned"),
            F.date_from_unix_date(F.col("churn_date").cast("int")).alias("churn_date"),
            "churn_reason", F.timestamp_millis("updated_at").alias("updated_at"))
        new = self.signup_customer_rows().select(
            "customer_id", F.lit("signup").alias("origin"), "signup_date", "is_churned", "churn_date",
            "churn_reason", "updated_at")
        ch = self.churned.select("customer_id", F.col("churn_date").alias("c_date"),
                                  F.col("churn_reason").alias("c_reason"), "churn_ts")
        j = existing.unionByName(new).join(ch, "customer_id", "left")
        hit = F.col("churn_ts").isNotNull()
        return j.select(
            "customer_id", "origin", "signup_date",
            F.when(hit, F.lit(1).cast("smallint")).otherwise(F.col("is_churned")).alias("is_churned"),
            F.when(hit, F.col("c_date")).otherwise(F.col("churn_date")).alias("churn_date"),
            F.when(hit, F.col("c_reason")).otherwise(F.col("churn_reason")).alias("churn_reason"),
            F.when(hit, F.col("churn_ts")).otherwise(F.col("updated_at")).alias("updated_at"))
