"""Stored tables kept as one folder per month and changed in one step.

A published list names the folders in force. A change writes the months it
touches to new folders and then publishes a new list, so readers see either
the old table or the new one, and a run stopped half-way leaves the table as
it was. Old folders are kept for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LIST = "version string, months array<struct<period: string, rows: long, digest: decimal(38,0), path: string>>"


class Month(NamedTuple):
    """A stored month: its folder and, where the table keeps them, the number and a digest of its rows."""

    rows: int | None
    digest: object
    path: str


def period(year: Column, month: Column) -> Column:
    """Name of a row's month; rows without a date share one."""
    return F.when(year.isNotNull(), F.format_string("%04d-%02d", year, month)).otherwise("none")


def published_months(spark: SparkSession, root: str) -> dict[str, Month]:
    """The months of the newest published table under ``root``; none before the first."""
    try:
        newest = spark.read.schema(_LIST).json(os.path.join(root, "months")).orderBy(F.desc("version")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return {m["period"]: Month(m["rows"], m["digest"], m["path"]) for m in newest["months"]} if newest else {}


def replace_months(spark: SparkSession, root: str, rows: DataFrame, changed: dict[str, tuple[int | None, object]],
                   kept: dict[str, Month]) -> None:
    """Publish a table of the ``kept`` months and the ``changed`` ones, whose ``rows`` carry their ``period``."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = os.path.join(root, "data", version)
    if changed:
        (rows.where(F.col("period").isin(list(changed))).sortWithinPartitions("period")
         .write.partitionBy("period").parquet(path))
    months = kept | {p: Month(*facts, os.path.join(path, f"period={p}")) for p, facts in changed.items()}
    (spark.createDataFrame([(version, [(p, *months[p]) for p in sorted(months)])], _LIST).coalesce(1)
     .write.mode("append").json(os.path.join(root, "months")))


def update_months(spark: SparkSession, root: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring the table under ``root`` to ``rows``, which carry their ``period``, and return it.

    Each stored month keeps the number and a digest of its rows. A month whose
    new rows give the same keeps its folder, the others are written anew, and
    months without rows left are dropped. So a rerun never doubles a month.
    """
    columns = schema.fieldNames()
    # Hashes pass over nulls, so it is hashed too which values are null.
    row_hash = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    digests = rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("digest"))
    now = {r["period"]: (r["rows"], r["digest"]) for r in digests.collect()}  # one row per month of history
    stored = published_months(spark, root)
    kept = {p: m for p, m in stored.items() if now.get(p) == (m.rows, m.digest)}
    if len(kept) < max(len(now), len(stored)):
        replace_months(spark, root, rows, {p: facts for p, facts in now.items() if p not in kept}, kept)
    return read_months(spark, published_months(spark, root).values(), schema)


def read_months(spark: SparkSession, months: Iterable[Month], schema: T.StructType) -> DataFrame:
    paths = [m.path for m in months]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
