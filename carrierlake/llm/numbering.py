"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.session import cut_lineage

# monotonically_increasing_id holds the partition above this bit and the row's place in it below.
_PARTITION_BIT = 33


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in the order of the partitions.

    No task sees a whole group: rows are numbered within (group, input partition), and each such part starts where
    the counts of the parts before it end.  ``rows`` is written to the checkpoint folder once, which fixes the order.
    """
    placed = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_row", _PARTITION_BIT)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_part").agg(F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    own = Window.partitionBy(group, "_part").orderBy("_row")
    numbered = placed.withColumn("_own", F.row_number().over(own) - 1)
    return (numbered.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_own"))
            .drop("_row", "_part", "_own", "_group", "_of", "_start"))
