"""Constraint report: rows of the replicated tables that break the source's rules.

Row-local rules (NOT NULL, domain, length) are evaluated in one pass per
table: every row yields an array of its breaches, which is exploded, so each
table is scanned once for all of them.  Uniqueness is a grouped count joined
back with a semi join; foreign keys are anti joins against the live parent
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.functions import is_live, normalize_email
from carrierlake.specs import TABLES

# Columns the source declares NOT NULL, checked wherever a table has them.
NOT_NULL_COLUMNS = ("first_name", "last_name", "signup_date", "is_churned", "plan_name", "plan_type", "monthly_fee",
                    "customer_id", "plan_id", "start_date", "is_active", "billing_month", "base_charge",
                    "total_amount", "ticket_date", "category", "event_date")
# Text length limits, checked wherever a table has the column.
LENGTH_LIMITS = {"customer_id": 20, "first_name": 50, "last_name": 50, "email": 100, "city": 100,
                 "churn_reason": 255}
# Foreign keys: child column -> parent table.
FOREIGN_KEYS = {"customer_id": "customers", "plan_id": "subscription_plans"}


def _breach(rule: str, column: str):
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def row_rule_breaches(name: str, df: DataFrame) -> DataFrame:
    spec = TABLES[name]
    checks = []
    for c in NOT_NULL_COLUMNS:
        if c in df.columns:
            checks.append(F.when(F.col(c).isNull(), _breach("not_null", c)))
    for c, values in spec.domains.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), _breach("domain", c)))
    for c, limit in LENGTH_LIMITS.items():
        if c in df.columns:
            checks.append(F.when(F.char_length(F.col(c)) > limit, _breach("length", c)))
    found = F.filter(F.array(*checks), lambda b: b.isNotNull())
    return df.select(F.col(spec.key).cast("string").alias("row_key"), F.explode(found).alias("b")).select(
        F.lit(name).alias("table_name"), "b.rule", "b.column_name", "row_key")


def unique_breaches(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    if "customers" in tables:
        c = tables["customers"].select("customer_id", normalize_email("email").alias("e")).where(F.col("e").isNotNull())
        dup = c.groupBy("e").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("e")
        out.append(c.join(dup, "e", "left_semi").select(
            F.lit("customers").alias("table_name"), F.lit("unique").alias("rule"), F.lit("email").alias("column_name"),
            F.col("customer_id").cast("string").alias("row_key")))
    if "usage_records" in tables:
        u = tables["usage_records"].select("usage_id", "customer_id", "billing_month")
        pair = ["customer_id", "billing_month"]
        dup = u.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*pair)
        out.append(u.join(dup, pair, "left_semi").select(
            F.lit("usage_records").alias("table_name"), F.lit("unique").alias("rule"),
            F.lit("customer_id,billing_month").alias("column_name"), F.col("usage_id").cast("string").alias("row_key")))
    return out


def foreign_key_breaches(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for name, df in tables.items():
        spec = TABLES[name]
        for col, parent in FOREIGN_KEYS.items():
            if col not in df.columns or name == parent or parent not in tables:
                continue
            parent_key = TABLES[parent].key
            keys = tables[parent].select(F.col(parent_key).alias(col))
            orphans = df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
            out.append(orphans.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                      F.lit(col).alias("column_name"),
                                      F.col(spec.key).cast("string").alias("row_key")))
    return out


def check_constraints(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per breach: (table_name, rule, column_name, row_key), over live rows."""
    live = {n: df.where(is_live("_cdc_op")) for n, df in raw_tables.items()}
    parts = [row_rule_breaches(n, df) for n, df in live.items()]
    parts += unique_breaches(live) + foreign_key_breaches(live)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
