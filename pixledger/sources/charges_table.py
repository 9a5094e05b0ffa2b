"""A stored charges table kept current with the status change log.

The table is kept by month of creation, which never changes, so a charge
always stays in the same month (see ``months``). An upsert adds the charges
that the table lacks, merges each charge with its newest change and writes
only the months in which a row differs.

The merge keeps, per charge, the newest of the stored state and the given
changes, ordered by (changed_at, status, paid_at) with a stored row that was
never changed counting as oldest. Applying the same log again, or any part
of it, therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.plans.changes import latest_changes
from pixledger.schemas import CHARGES
from pixledger.sources.months import period, published_months, read_months, replace_months

STORED = T.StructType([*CHARGES.fields, T.StructField("last_changed_at", T.TimestampNTZType())])
COLUMNS = STORED.fieldNames()


def read_charges_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored charges under ``root``; none before the first upsert."""
    return read_months(spark, published_months(spark, root).values(), STORED)


def upsert_charges(spark: SparkSession, root: str, charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Bring the table under ``root`` up to date with new charges and status changes, creating it if absent."""
    months = published_months(spark, root)
    state = F.struct(F.col("last_changed_at").alias("changed_at"), "status", "paid_at")
    newest = latest_changes(updates).select("charge_id", F.struct("changed_at", "status", "paid_at").alias("_newest"))
    created = period(F.year("created_at"), F.month("created_at")).alias("period")

    stored = read_months(spark, months.values(), STORED)
    new = charges.join(stored.select("charge_id"), "charge_id", "left_anti").withColumn(
        "last_changed_at", F.lit(None).cast("timestamp_ntz")).select(COLUMNS)
    outdated = stored.join(newest, "charge_id").where(~F.greatest(state, "_newest").eqNullSafe(state))
    touched = new.select(created).union(outdated.select(created)).distinct()
    changed = {r.period: (None, None) for r in touched.collect()}  # one row per month of history
    if changed:
        rewritten = read_months(spark, [m for p, m in months.items() if p in changed], STORED).unionByName(new)
        merged = rewritten.join(newest, "charge_id", "left").withColumn("_state", F.greatest(state, "_newest"))
        rows = merged.withColumns({"status": F.col("_state.status"), "paid_at": F.col("_state.paid_at"),
                                   "last_changed_at": F.col("_state.changed_at")}).select(*COLUMNS, created)
        replace_months(spark, root, rows, changed, {p: m for p, m in months.items() if p not in changed})
    return read_charges_table(spark, root)
