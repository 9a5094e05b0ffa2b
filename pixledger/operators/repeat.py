"""Emit a row ``n`` times without one task producing all copies.

A row that must appear ``n`` times is first split into chunks of at most
``chunk`` copies; the chunk rows are spread over the cluster and each chunk
is expanded where it lands. A single very large ``n`` therefore costs
``n / chunk`` small rows in one task, not ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, times: str, chunk: int = 100_000) -> DataFrame:
    """Each row of ``df`` repeated ``df[times]`` times (``times`` dropped)."""
    n = F.col(times)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.greatest((n - 1) / chunk, F.lit(0)).cast("long"))))
    size = F.least(F.lit(chunk), n - F.col("_chunk") * chunk)
    spread = chunks.withColumn("_size", size).repartition("_chunk", *[c for c in df.columns if c != times])
    expanded = spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_size").cast("long"))))
    return expanded.where(F.col("_size") >= 1).drop("_chunk", "_size", "_i", times)
