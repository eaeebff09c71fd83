"""Intermediate models: current subscription, enriched customers and the
per-customer support and network summaries.

Per-customer measures are aggregations keyed by ``customer_id``; Spark runs
them as partial (map-side) aggregations followed by one shuffle, so a very
busy account is reduced inside each input task before anything moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.functions import (
    date_lit,
    mean_half_up,
    pct_half_up,
    priority_weight,
    tenure_days,
)

DEFAULT_AS_OF = "2024-12-31"


def latest_subscription(subs: DataFrame, active_only: bool = True) -> DataFrame:
    """Each customer's current subscription: the latest start date, ties to the highest id.

    ``subs`` is the staged subscription table.  Implemented as a grouped
    ``max_by`` rather than a ranking window so that it aggregates partially
    before the shuffle and one customer with very many subscriptions cannot
    pin a single task.
    """
    rows = subs.where(F.col("is_active")) if active_only else subs
    picked = rows.groupBy("customer_id").agg(
        F.max_by(
            F.struct("subscription_id", "plan_id", "start_date", "contract_length", "auto_renew"),
            F.struct("start_date", "subscription_id"),
        ).alias("s")
    )
    return picked.select(
        "customer_id", "s.subscription_id", "s.plan_id", "s.start_date", "s.contract_length", "s.auto_renew"
    )


def int_customers_enriched(customers: DataFrame, subs: DataFrame, plans: DataFrame,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per live customer with the current (active) plan and tenure in days."""
    current = latest_subscription(subs, active_only=True).select(
        "customer_id",
        F.col("plan_id").alias("sub_plan_id"),
        "contract_length", "auto_renew",
        F.col("start_date").alias("sub_start_date"),
    )
    plan_cols = plans.select(
        F.col("plan_id"), "plan_name", "plan_type", "monthly_fee", "data_limit_gb", "is_international"
    )
    joined = (customers.join(current, "customer_id", "left")
              .join(plan_cols, F.col("sub_plan_id") == plan_cols["plan_id"], "left"))
    return joined.select(
        "customer_id", "full_name", "email", "gender", "age", "state", "city", "signup_date",
        "churn_date", "is_churned", "churn_reason",
        tenure_days("signup_date", "churn_date", as_of).alias("tenure_days"),
        plan_cols["plan_id"].alias("plan_id"), "plan_name", "plan_type", "monthly_fee", "data_limit_gb",
        "is_international", "contract_length", "auto_renew", "sub_start_date",
        "updated_at", "cdc_op", "cdc_event_at", "_loaded_at",
    )


def int_customer_support_summary(tickets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nine support measures per customer with at least one live ticket."""
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=90)
    recent = F.col("ticket_date").between(date_lit(start), date_lit(end))
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("is_open")).alias("open_tickets"),
        F.count_if(F.col("priority") == "Critical").alias("critical_tickets"),
        F.count_if(F.col("priority") == "High").alias("high_tickets"),
        mean_half_up("resolution_days", 2, precision=10).alias("avg_resolution_days"),
        mean_half_up("satisfaction_score", 2, precision=10).alias("avg_satisfaction"),
        F.count_if(F.coalesce(recent, F.lit(False))).alias("tickets_last_90d"),
        F.max("ticket_date").alias("last_ticket_date"),
        F.sum(priority_weight("priority")).cast("bigint").alias("support_priority_score"),
    )


def int_customer_network_summary(readings: DataFrame) -> DataFrame:
    """Six network-quality measures per customer with at least one live reading."""
    return readings.groupBy("customer_id").agg(
        mean_half_up("signal_strength", 2, in_scale=2, precision=8).alias("avg_signal_strength"),
        mean_half_up("data_speed_mbps", 2, in_scale=2, precision=10).alias("avg_data_speed_mbps"),
        F.coalesce(F.sum("outage_minutes"), F.lit(0)).cast("bigint").alias("total_outage_minutes"),
        F.coalesce(F.sum("dropped_calls"), F.lit(0)).cast("bigint").alias("total_dropped_calls"),
        F.count_if("is_poor_quality").alias("poor_quality_readings"),
        pct_half_up(F.count_if("is_poor_quality"), F.count(F.lit(1)), 2, precision=7).alias("poor_quality_pct"),
    )
