"""Surrogate keys for appended rows.

New rows get ids ``start + 1, start + 2, ...`` in a given order.  A global
``row_number()`` would pull every row into one task, so instead the rows are
range-partitioned on the order column and sorted inside each partition;
``monotonically_increasing_id`` then encodes (partition, position) for each
row, and each partition is shifted by the row counts of all earlier
partitions.  Only one small table (one row per partition) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.session import cut_lineage

# monotonically_increasing_id keeps the record position in the low 33 bits.
_POSITION_BITS = 33


def max_id(df: DataFrame, col: str) -> int:
    """The largest id in use (0 for an empty table): one scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_sequential_ids(df: DataFrame, order_col: str, start: int, id_col: str,
                          partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + position of the row in ``order_col`` order (1-based).

    ``order_col`` must be unique; ``start`` is the last id in use.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    mid = F.monotonically_increasing_id()
    numbered = cut_lineage(ordered.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_pid"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _POSITION_BITS), _POSITION_BITS) + 1)
        .alias("_local")).drop("_mid"))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the number of rows in all earlier partitions.
    before = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_before"))
    out = numbered.join(F.broadcast(before), "_pid")
    return out.withColumn(id_col, F.lit(start).cast("bigint") + F.col("_before") + F.col("_local")) \
        .drop("_pid", "_local", "_before")
