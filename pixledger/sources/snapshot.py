"""Stored ledger snapshots and their incremental maintenance.

A snapshot root holds versions of the ledger, each a Parquet table
partitioned by event year and month (rows without an event date land in the
null partition), and a small log of published versions. A rebuild writes a
new version folder and only then appends it to the log, so readers, who
open the newest logged version, never see a half-written one, and a failed
rebuild leaves the previous version in use. Old versions are kept.

The incremental refresh writes only the event months whose rows changed and
publishes a new list of month folders in one step.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.operators.ledger import LEDGER_SQL, build_ledger
from pixledger.plans.changes import APPLY_CHARGE_UPDATES_SQL as CHARGES_AFTER_UPDATES_SQL
from pixledger.plans.changes import apply_charge_updates
from pixledger.schemas import LEDGER
from pixledger.sources.months import period, update_months
from pixledger.sources.tables import Sources

LOG_SCHEMA = "version string, path string, rows long, published_at timestamp_ntz"


def _typed_ledger(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields])


def write_ledger(ledger: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ledger rows partitioned by event year and month.

    Rows are sorted by partition within each task so that every task writes
    its partitions one after another, one open file at a time.
    """
    (ledger.sortWithinPartitions("year", "month")
     .write.mode(mode).partitionBy("year", "month").parquet(path))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A stored ledger; its declared schema also reads an empty one back."""
    return _typed_ledger(spark.read.schema(LEDGER).parquet(path))


def refresh_snapshot(spark: SparkSession, sources: Sources, root: str) -> str:
    """Rebuild the ledger as a new version and publish it once complete."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = os.path.join(root, "versions", version)
    write_ledger(build_ledger(sources), path)
    rows = read_ledger(spark, path).count()
    entry = spark.createDataFrame(
        [(version, path, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(os.path.join(root, "published"))
    return path


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of the ledger."""
    log = spark.read.schema(LOG_SCHEMA).json(os.path.join(root, "published"))
    latest = log.orderBy(F.desc("version")).select("path").first()
    if latest is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return read_ledger(spark, latest["path"])


# ---- incremental refresh ----------------------------------------------------------

def incremental_ledger_refresh(spark: SparkSession, sources: Sources, root: str) -> DataFrame:
    """Bring the stored ledger under ``root`` up to date, writing only the months that changed.

    The digests of the stored months tell which changes they already hold (see ``months``).
    """
    charges = apply_charge_updates(sources.charges, sources.charge_updates).drop("last_changed_at")
    ledger = _typed_ledger(build_ledger(sources.replace(charges=charges)))
    return update_months(spark, root, ledger.withColumn("period", period(F.col("year"), F.col("month"))), LEDGER)


# Reference SQL: the stored ledger after applying the whole change log equals
# the ledger over the updated charges (DuckDB).
INCREMENTAL_LEDGER_REFRESH_SQL = LEDGER_SQL.replace(
    "FROM charges\n", "FROM (" + CHARGES_AFTER_UPDATES_SQL + ") updated_charges\n", 1)
