"""Exact order statistics per group without sorting a whole group in one task.

All values are numbered in one global order, by group and value, whose sort is
spread over the cluster whatever the groups' sizes. A group's k-th smallest
value is then the row whose number is the group's first plus ``k - 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.operators.numbering import number_rows


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, targets: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per group of ``keys``: its size ``n`` and one column per target.

    ``targets`` maps an output name to the function that gives the exact
    1-based rank wanted from the group's size.
    """
    numbered = number_rows(df.select(*keys, value), [*(F.col(k).asc_nulls_first() for k in keys), F.col(value)], "_at")
    groups = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"))
    places = F.array(*(F.struct(F.lit(name).alias("target"), (F.col("_first") + rank(F.col("n")) - 1).cast("long").alias("_at"))
                       for name, rank in targets.items()))
    wanted = groups.withColumn("_place", F.explode(places)).select(*keys, "n", "_place.target", "_place._at")
    picked = wanted.join(numbered.select("_at", F.col(value).alias("_value")), "_at")
    return picked.groupBy(*keys, "n").agg(*(F.max(F.when(F.col("target") == name, F.col("_value"))).alias(name) for name in targets))
