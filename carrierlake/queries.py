"""Named analytics queries over a folder of replicated tables.

Each function takes a session and the folder holding the ``<table>.parquet``
datasets and returns a lazy DataFrame; nothing is collected.  They are the
entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierlake.plans import reports
from carrierlake.plans.intermediate import latest_subscription
from carrierlake.plans.models import Models
from carrierlake.sources.tables import TableSource


def _models(spark: SparkSession, folder: str) -> Models:
    return Models(spark, folder)


# Staging layer ---------------------------------------------------------------

def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_customers")


def stg_customer_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_customer_subscriptions")


def stg_subscription_plans(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_subscription_plans")


def stg_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_usage_records")


def stg_billing_records(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_billing_records")


def stg_support_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_support_tickets")


def stg_network_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).staged("stg_network_quality")


# Intermediate models and marts -----------------------------------------------

def current_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return latest_subscription(_models(spark, folder).subscriptions, active_only=True)


def int_customers_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).enriched


def int_customer_support_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).support_summary


def int_customer_network_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).network_summary


def fct_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).monthly_revenue


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_customers


def fct_churn_events(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).churn_events


def mart_churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).churn_summary


def lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from carrierlake.plans.marts import lifetime_revenue as build
    return build(_models(spark, folder).invoices)


# Reports -----------------------------------------------------------------------

def churn_rate_by_plan_type(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSource(spark, folder)
    return reports.churn_rate_by_plan_type(t.customers, t.customer_subscriptions, t.subscription_plans)


def customer_plan_join(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSource(spark, folder)
    return reports.customer_plan_join(t.customers, t.customer_subscriptions, t.subscription_plans)


def avg_tickets_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSource(spark, folder)
    return reports.avg_tickets_by_churn(t.customers, t.support_tickets)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_trend(TableSource(spark, folder).billing_records)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSource(spark, folder)
    names = ["customers", "customer_subscriptions", "subscription_plans", "usage_records", "billing_records",
             "support_tickets", "network_quality", "change_log", "business_events"]
    return reports.table_row_counts({n: t.read(n) for n in names})


def active_customer_plans(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSource(spark, folder)
    return reports.active_customer_plans(t.customers, t.customer_subscriptions, t.subscription_plans) \
        .drop("start_date")


def active_customer_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSource(spark, folder)
    return reports.active_customer_sample(t.customers, t.customer_subscriptions, t.subscription_plans)


def open_ticket_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_ticket_sample(TableSource(spark, folder).support_tickets)


def churn_reason_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_reason_categories(TableSource(spark, folder).customers)


def high_risk_retained_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_risk_retained_customers(_models(spark, folder).dim_customers)


def churn_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_by_category_month(_models(spark, folder).churn_events)


def network_quality_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.network_quality_by_state_month(m.readings, m.customers)


def open_ticket_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_ticket_backlog(_models(spark, folder).tickets)


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_monthly_active_customers(_models(spark, folder).monthly_revenue)


def active_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_month_spine(_models(spark, folder).customers)


def invoice_rating(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.invoice_rating(reports.active_month_spine(m.customers), m.subscriptions, m.plans, m.usage)


def history_backfill_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rated invoices of the last year that billing does not hold yet (nothing is written)."""
    m = _models(spark, folder)
    rated = reports.invoice_rating(reports.active_month_spine(m.customers), m.subscriptions, m.plans, m.usage)
    return reports.history_backfill(rated, m.tables.billing_records)


def ticket_resolution_sla(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_resolution_sla(_models(spark, folder).tickets)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.signup_cohort_retention(_models(spark, folder).customers)


def revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_movements(_models(spark, folder).bills)


def billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.billing_reconciliation(invoice_rating(spark, folder), _models(spark, folder).bills)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance to churn within three months; saves the model and the chances of those in service now."""
    from carrierlake.plans.prediction import predict_churn
    from carrierlake.session import scratch_path
    return predict_churn(_models(spark, folder), scratch_path(spark, "churn-prediction"))


# Change log --------------------------------------------------------------------

def _start_tables(t: TableSource, names=None) -> dict[str, DataFrame]:
    from carrierlake.specs import TABLE_NAMES
    return {n: t.raw(n) for n in (names or TABLE_NAMES)}


# Business events -------------------------------------------------------------------

EVENT_TABLES = ("customers", "customer_subscriptions", "usage_records", "billing_records", "support_tickets",
                "network_quality")


def _events(spark: SparkSession, folder: str):
    from carrierlake.operators.events import EventApplication
    t = TableSource(spark, folder)
    return EventApplication(t.business_events(), {n: t.raw(n) for n in EVENT_TABLES})


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).rejects()


def usage_accumulate(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).usage_totals()


def billing_apply_append(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).billing_appended()


def billing_apply_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).billing_upserted()


def ticket_open(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).new_tickets()


def ticket_close(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).closed_tickets()


def network_reading_append(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).new_readings()


def signup_apply(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).signup_decisions()


def signup_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).signup_customer_rows()


def churn_apply(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).churns().select("customer_id", "churn_date", "churn_reason",
                                                  "subscriptions_ended")


def customers_after_events(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).customers_after()


# Data quality and materialisation -------------------------------------------------

def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    from carrierlake.operators.constraints import check_constraints
    return check_constraints(_start_tables(TableSource(spark, folder)))


# Streams ------------------------------------------------------------------------------

def stream_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the usage-totals stream over the event table to completion and reads its result."""
    from carrierlake.session import scratch_path
    from carrierlake.sources.tables import table_path
    from carrierlake.streaming.aggregates import start_usage_totals
    root = scratch_path(spark, "usage-totals")
    start_usage_totals(spark, table_path(folder, "business_events"), f"{root}/out", f"{root}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    from carrierlake.session import scratch_path
    from carrierlake.sources.tables import table_path
    from carrierlake.streaming.aggregates import current_plan_per_customer, start_enrichment
    t = TableSource(spark, folder)
    static = current_plan_per_customer(
        reports.active_customer_plans(t.customers, t.customer_subscriptions, t.subscription_plans))
    root = scratch_path(spark, "enriched-events")
    start_enrichment(spark, table_path(folder, "business_events"), static, f"{root}/out", f"{root}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{root}/out")


# Jobs that write tables -----------------------------------------------------------


def revenue_at_risk_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.revenue_at_risk_by_segment(m.dim_customers, m.invoices)
