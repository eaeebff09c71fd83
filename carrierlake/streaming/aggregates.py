"""Running aggregates and enrichment over the business-event stream.

Replayed copies of an event share its ``event_id``, and an event may arrive at
any time and in any order, so de-duplication keeps every id seen: a watermark
would bound that state but discard late arrivals.  Each stream de-duplicates
only the kinds of event that it uses.  Usage totals are a streaming grouped
aggregation keyed by (customer, calendar month of ``ts``), so late events
count in their own month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrierlake.functions import month_start, utc_date
from carrierlake.operators.events import USAGE_DATA_LIMIT
from carrierlake.sources.tables import stream_path


def deduplicated(events: DataFrame, *kinds: str) -> DataFrame:
    """The first arrival of each event of the given kinds."""
    return events.where(F.col("event_type").isin(*kinds)).dropDuplicates(["event_id"])


def usage_totals_stream(events: DataFrame) -> DataFrame:
    """Per (customer, month of ts): the five counters and the number of distinct usage events."""
    u = events.where((F.col("event_type") == "usage") & F.col("usage").isNotNull()
                     & F.col("usage.customer_id").isNotNull()
                     & ~F.coalesce(F.col("usage.data_used_gb") > F.lit(USAGE_DATA_LIMIT), F.lit(False)))
    return u.groupBy(F.col("usage.customer_id").alias("customer_id"),
                     month_start(utc_date("ts")).alias("billing_month")).agg(
        F.coalesce(F.sum(F.round(F.col("usage.data_used_gb"), 2)), F.lit(Decimal("0.00")))
        .cast("decimal(14,2)").alias("data_used_gb"),
        F.coalesce(F.sum("usage.call_minutes_used"), F.lit(0)).cast("bigint").alias("call_minutes_used"),
        F.coalesce(F.sum("usage.sms_sent"), F.lit(0)).cast("bigint").alias("sms_sent"),
        F.coalesce(F.sum("usage.intl_calls_min"), F.lit(0)).cast("bigint").alias("intl_calls_min"),
        F.coalesce(F.sum("usage.roaming_days"), F.lit(0)).cast("bigint").alias("roaming_days"),
        F.count(F.lit(1)).alias("events"))


def current_plan_per_customer(active_plans: DataFrame) -> DataFrame:
    """Active-plan rows reduced to one per customer: latest start date, then highest subscription id."""
    return active_plans.groupBy("customer_id").agg(
        F.max_by(F.struct("monthly_fee", "data_limit_gb", "is_international"),
                 F.struct("start_date", "subscription_id")).alias("p")
    ).select("customer_id", "p.monthly_fee", "p.data_limit_gb", "p.is_international")


def enrich_events(events: DataFrame, plans_per_customer: DataFrame) -> DataFrame:
    """Stream-static join of usage and billing events to the customer's active plan."""
    e = events.where(F.col("event_type").isin("usage", "billing")).select(
        "event_id", "event_type",
        F.when(F.col("event_type") == "usage", F.col("usage.customer_id"))
        .otherwise(F.col("billing.customer_id")).alias("customer_id"),
        F.col("usage.intl_calls_min").alias("_intl"),
        F.when(F.col("event_type") == "usage", F.col("usage").isNotNull())
        .otherwise(F.col("billing").isNotNull()).alias("_has_payload"))
    j = e.where("_has_payload").join(plans_per_customer, "customer_id", "inner")
    intl = F.when(F.col("event_type") == "usage",
                  F.when(F.col("is_international"), F.col("_intl")).otherwise(F.lit(0)))
    return j.select("event_id", "event_type", "customer_id", "monthly_fee", "data_limit_gb", "is_international",
                    intl.cast("int").alias("intl_calls_min"))


def start_usage_totals(spark: SparkSession, events_path: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the usage-totals stream; each batch replaces ``out_path`` with the complete result."""
    schema = spark.read.parquet(events_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = usage_totals_stream(deduplicated(reader.parquet(stream_path(events_path)), "usage"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)
    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_enrichment(spark: SparkSession, events_path: str, plans_per_customer: DataFrame, out_path: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the enrichment stream into an exactly-once Parquet file sink."""
    schema = spark.read.parquet(events_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    enriched = enrich_events(deduplicated(reader.parquet(stream_path(events_path)), "usage", "billing"), plans_per_customer)
    return (enriched.writeStream.format("parquet").outputMode("append").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
