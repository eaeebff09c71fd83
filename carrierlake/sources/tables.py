"""Scans of the replicated tables and the two streams stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierlake.specs import PLAN_CATALOG, TABLES

STREAM_TABLES = ("change_log", "business_events")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TableSource:
    """Reads tables by name from a folder of ``<name>.parquet`` datasets.

    Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def raw(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"not a replicated table: {name}")
        return self.read(name)

    def change_log(self) -> DataFrame:
        return self.read("change_log")

    def business_events(self) -> DataFrame:
        return self.read("business_events")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)


class FrameSource(TableSource):
    """A ``TableSource`` over DataFrames already in hand (e.g. tables a stream keeps current)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.frames = frames

    def read(self, name: str) -> DataFrame:
        return self.frames[name]


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or as a folder.

    The stream source treats a plain path as a base directory and rejects a
    single file, but treats a glob pattern as a set of inputs; a one-character
    class on the last character makes the path a pattern that still matches
    only the table itself.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def plan_catalog(spark: SparkSession) -> DataFrame:
    """The plan catalog the source database is seeded with, as a small dimension DataFrame."""
    return spark.createDataFrame(
        [(pid, name, kind, fee, gb, minutes, sms, intl) for pid, name, kind, fee, gb, minutes, sms, intl in
         PLAN_CATALOG],
        "plan_id int, plan_name string, plan_type string, monthly_fee string, data_limit_gb string, "
        "call_minutes int, sms_limit int, international smallint",
    ).selectExpr("plan_id", "plan_name", "plan_type", "CAST(monthly_fee AS DECIMAL(8,2)) AS monthly_fee",
                 "CAST(data_limit_gb AS DECIMAL(6,2)) AS data_limit_gb", "call_minutes", "sms_limit", "international")
