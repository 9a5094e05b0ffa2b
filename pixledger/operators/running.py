"""Running totals per group that no single task has to add up.

A group that one task can take is added up there, after a single shuffle by
its key. The rows of larger groups are sorted over the cluster, by group and
order. Each sort partition adds up its own part of a group; a group that spans
several partitions then takes over what the earlier ones came to, from a table
with at most two rows for each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixledger.operators.crowded import crowded
from pixledger.operators.keys import join_null_safe
from pixledger.operators.numbering import range_sorted
from pixledger.sources.workspace import shared_root


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over the row's group of ``keys`` up to and including the row.

    Nulls add nothing. A null key is a group of its own.
    """
    shared_root(df.sparkSession)
    kept = df.checkpoint()
    large = crowded(kept, keys)
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # A fixed number of partitions, as Spark would merge them by their size before the sort.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = kept.where(~large).repartition(tasks, *keys).withColumn(name, F.coalesce(F.sum(value).over(upto), F.lit(0)))
    return small.unionByName(_spread_total(kept.where(large), keys, order, value, name))


def _spread_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """The same for groups of any size."""
    rows = range_sorted(df, [*(F.col(k).asc_nulls_first() for k in keys), *order])
    parts = rows.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum"))
    spread = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_parts")).where("_parts > 1").drop("_parts")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = join_null_safe(parts, spread, keys).select(*keys, "_part", F.sum("_sum").over(earlier).alias("_carried"))
    here = Window.partitionBy(*keys, "_part").orderBy("_index").rowsBetween(Window.unboundedPreceding, 0)
    summed = join_null_safe(rows.withColumn("_here", F.sum(value).over(here)), F.broadcast(carried), [*keys, "_part"], "left")
    total = F.coalesce("_here", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return summed.withColumn(name, total).drop("_part", "_index", "_here", "_carried")
