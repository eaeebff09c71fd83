"""The model graph over a folder of replicated tables.

``Models`` wires staging, intermediate models and marts together lazily; each
property is a DataFrame whose plan Catalyst optimises as a whole (column
pruning and filter pushdown reach the Parquet scans).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carrierlake.plans import intermediate, marts, staging
from carrierlake.sources.tables import TableSource

DEFAULT_AS_OF = intermediate.DEFAULT_AS_OF


class Models:
    def __init__(self, spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                 revenue_grain: str = "invoice", tables: TableSource | None = None):
        self.spark = spark
        self.tables = tables or TableSource(spark, folder)
        self.as_of = as_of
        self.revenue_grain = revenue_grain

    def staged(self, model: str) -> DataFrame:
        table, build = staging.STAGING_MODELS[model]
        return build(self.tables.raw(table))

    @cached_property
    def customers(self) -> DataFrame:
        return self.staged("stg_customers")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.staged("stg_customer_subscriptions")

    @cached_property
    def plans(self) -> DataFrame:
        return self.staged("stg_subscription_plans")

    @cached_property
    def usage(self) -> DataFrame:
        return self.staged("stg_usage_records")

    @cached_property
    def bills(self) -> DataFrame:
        return self.staged("stg_billing_records")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.staged("stg_support_tickets")

    @cached_property
    def readings(self) -> DataFrame:
        return self.staged("stg_network_quality")

    @cached_property
    def enriched(self) -> DataFrame:
        return intermediate.int_customers_enriched(self.customers, self.subscriptions, self.plans, self.as_of)

    @cached_property
    def support_summary(self) -> DataFrame:
        return intermediate.int_customer_support_summary(self.tickets, self.as_of)

    @cached_property
    def network_summary(self) -> DataFrame:
        return intermediate.int_customer_network_summary(self.readings)

    @cached_property
    def invoices(self) -> DataFrame:
        return marts.invoices_with_usage(self.bills, self.usage, grain=self.revenue_grain)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.fct_monthly_revenue(self.invoices, self.customers, self.subscriptions, self.plans)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.enriched, self.support_summary, self.network_summary)

    @cached_property
    def churn_events(self) -> DataFrame:
        return marts.fct_churn_events(self.dim_customers, self.invoices)

    @cached_property
    def churn_summary(self) -> DataFrame:
        return marts.mart_churn_summary(self.monthly_revenue)

    def model(self, name: str) -> DataFrame:
        """A model by its published name."""
        if name in staging.STAGING_MODELS:
            return self.staged(name)
        return {
            "int_customers_enriched": lambda: self.enriched,
            "int_customer_support_summary": lambda: self.support_summary,
            "int_customer_network_summary": lambda: self.network_summary,
            "fct_monthly_revenue": lambda: self.monthly_revenue,
            "dim_customers": lambda: self.dim_customers,
            "fct_churn_events": lambda: self.churn_events,
            "mart_churn_summary": lambda: self.churn_summary,
        }[name]()
