"""Staging layer: live rows of each replicated table, decoded and typed.

Each function takes the raw replicated DataFrame and returns a lazy
DataFrame.  Deleted rows (op 'd') are hidden; a NULL op counts as live.  Day
numbers become dates, epoch milliseconds become timestamps, and small-integer
flags become booleans.  The filter on ``_cdc_op`` is pushed into the Parquet
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.functions import (
    decode_flag,
    epoch_days_to_date,
    epoch_ms_to_timestamp,
    full_name,
    is_live,
    normalize_email,
    poor_quality,
)
from carrierlake.specs import OPEN_TICKET_STATUSES


def drop_deleted(raw: DataFrame) -> DataFrame:
    """Hide rows whose change op is 'd'."""
    return raw.where(is_live("_cdc_op"))


def _audit() -> list[Column]:
    return [
        F.col("_cdc_op").alias("cdc_op"),
        epoch_ms_to_timestamp("_cdc_ts").alias("cdc_event_at"),
        F.col("_loaded_at"),
    ]


def _money(name: str) -> Column:
    return F.col(name).cast("decimal(10,2)").alias(name)


def stg_customers(raw: DataFrame) -> DataFrame:
    return drop_deleted(raw).select(
        "customer_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        normalize_email("email").alias("email"),
        "phone_number", "gender", F.col("age").cast("int").alias("age"), "state", "city", "zip_code",
        epoch_days_to_date("signup_date").alias("signup_date"),
        epoch_days_to_date("churn_date").alias("churn_date"),
        decode_flag("is_churned").alias("is_churned"),
        "churn_reason",
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        epoch_ms_to_timestamp("updated_at").alias("updated_at"),
        *_audit(),
    )


def stg_customer_subscriptions(raw: DataFrame) -> DataFrame:
    return drop_deleted(raw).select(
        F.col("subscription_id").cast("bigint").alias("subscription_id"), "customer_id",
        F.col("plan_id").cast("int").alias("plan_id"),
        epoch_days_to_date("start_date").alias("start_date"),
        epoch_days_to_date("end_date").alias("end_date"),
        decode_flag("is_active").alias("is_active"),
        F.col("contract_length").cast("int").alias("contract_length"),
        decode_flag("auto_renew").alias("auto_renew"),
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        *_audit(),
    )


def stg_subscription_plans(raw: DataFrame) -> DataFrame:
    return drop_deleted(raw).select(
        F.col("plan_id").cast("int").alias("plan_id"), "plan_name", "plan_type",
        _money("monthly_fee"), _money("data_limit_gb"),
        F.col("call_minutes").cast("int").alias("call_minutes"),
        F.col("sms_limit").cast("int").alias("sms_limit"),
        decode_flag("international").alias("is_international"),
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        *_audit(),
    )


def stg_usage_records(raw: DataFrame) -> DataFrame:
    return drop_deleted(raw).select(
        F.col("usage_id").cast("bigint").alias("usage_id"), "customer_id",
        epoch_days_to_date("billing_month").alias("billing_month"),
        _money("data_used_gb"),
        "call_minutes_used", "sms_sent", "intl_calls_min", "roaming_days",
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        *_audit(),
    )


def stg_billing_records(raw: DataFrame) -> DataFrame:
    return drop_deleted(raw).select(
        F.col("bill_id").cast("bigint").alias("bill_id"), "customer_id",
        epoch_days_to_date("billing_month").alias("billing_month"),
        _money("base_charge"), _money("overage_charge"), _money("discount_amount"), _money("total_amount"),
        "payment_status",
        epoch_days_to_date("payment_date").alias("payment_date"),
        F.coalesce(F.col("payment_status") == F.lit("Overdue"), F.lit(False)).alias("is_overdue"),
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        *_audit(),
    )


def stg_support_tickets(raw: DataFrame) -> DataFrame:
    return drop_deleted(raw).select(
        F.col("ticket_id").cast("bigint").alias("ticket_id"), "customer_id",
        epoch_days_to_date("ticket_date").alias("ticket_date"),
        "category", "priority", "status", "resolution_days", "satisfaction_score",
        F.coalesce(F.col("status").isin(*OPEN_TICKET_STATUSES), F.lit(False)).alias("is_open"),
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        *_audit(),
    )


def stg_network_quality(raw: DataFrame) -> DataFrame:
    signal = F.col("signal_strength").cast("decimal(6,2)")
    speed = F.col("data_speed_mbps").cast("decimal(10,2)")
    return drop_deleted(raw).select(
        F.col("nq_id").cast("bigint").alias("nq_id"), "customer_id",
        epoch_days_to_date("event_date").alias("event_date"),
        signal.alias("signal_strength"), "dropped_calls", speed.alias("data_speed_mbps"), "outage_minutes",
        poor_quality(signal, speed, "outage_minutes", "dropped_calls").alias("is_poor_quality"),
        epoch_ms_to_timestamp("created_at").alias("created_at"),
        *_audit(),
    )


STAGING_MODELS = {
    "stg_customers": ("customers", stg_customers),
    "stg_customer_subscriptions": ("customer_subscriptions", stg_customer_subscriptions),
    "stg_subscription_plans": ("subscription_plans", stg_subscription_plans),
    "stg_usage_records": ("usage_records", stg_usage_records),
    "stg_billing_records": ("billing_records", stg_billing_records),
    "stg_support_tickets": ("support_tickets", stg_support_tickets),
    "stg_network_quality": ("network_quality", stg_network_quality),
}
