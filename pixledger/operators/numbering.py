"""Consecutive row numbers in a global order without a single-task sort.

The rows are sorted globally (Spark range-partitions them, so equal or hot
keys spread over many tasks) and tagged with ``monotonically_increasing_id``,
whose upper bits hold the partition index and lower bits the row's index
within its partition. The sorted, tagged rows are materialized once in the
checkpoint folder so that both uses below see the same partitions. A row's
number is the count of rows in earlier partitions plus its index in its own;
the per-partition counts form a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.sources.workspace import shared_root

_ROW_BITS = 33


def range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted globally, with its sort partition ``_part`` and ``_index`` within it.

    The result is materialized in the checkpoint folder, so every later use
    sees the same partitions.
    """
    shared_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    index = F.col("_id") - F.shiftleft(part, _ROW_BITS)
    return tagged.withColumns({"_part": part, "_index": index}).drop("_id")


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``."""
    tagged = range_sorted(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: small by construction.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_index") + 1).cast(T.LongType())
    return numbered.withColumn(name, position).drop("_part", "_index", "_offset")
