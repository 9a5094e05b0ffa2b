"""The withdrawal export repaired with the payout register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.operators.running import running_total
from pixledger.schemas import REPAIRED_WITHDRAWALS, WITHDRAWALS

_COLUMNS = REPAIRED_WITHDRAWALS.fieldNames()
# Rows take requests in this order; a row lacks what only requests have, and the other way round.
_ORDER = ("copy", "status", "fee", "net", "requested_at", "request_id")


def repair_withdrawals(withdrawals: DataFrame, payouts: DataFrame) -> DataFrame:
    """Withdrawals matched one to one with registered requests; ``repeated`` marks rows that only repeat another.

    Rows and requests of one merchant and amount belong together if their
    times are equal, and otherwise if the row lost its time of day and the
    request is of the same date. Both are numbered within such a group, and
    equal numbers match. Rows and requests without a match stay, but for
    further copies of a row. A group may be larger than a task can hold.
    """
    row = WITHDRAWALS.fieldNames()
    told_apart = withdrawals.select(*row, F.lit(1).alias("_one"), F.monotonically_increasing_id().alias("_row"))
    copies = running_total(told_apart, row, [F.col("_row")], "_one", "copy")
    rows = copies.select(*row, F.col("copy").cast("long").alias("copy"), F.lit(False).alias("registered"))
    requests = payouts.select("merchant_id", "requested_at", "amount", "request_id", "executed_at", F.lit(True).alias("registered"))

    # Kept, as both the second matching and the result read it.
    timed = _matched(rows.unionByName(requests, allowMissingColumns=True), ["merchant_id", "amount", "requested_at"]).checkpoint()
    alone = timed.where("request IS NULL OR row IS NULL").select("merchant_id", "amount", F.coalesce("request", "row").alias("_one_side")).select(
        "merchant_id", "amount", "_one_side.*", F.to_date("_one_side.requested_at").alias("date"))
    undated = F.col("registered") | (F.col("requested_at") == F.col("date").cast("timestamp_ntz"))
    dated = _matched(alone.where(undated), ["merchant_id", "amount", "date"])
    others = alone.where(~F.coalesce(undated, F.lit(False)))

    found = timed.where("request IS NOT NULL AND row IS NOT NULL").select("merchant_id", "amount", "row", "request").unionByName(
        dated.select("merchant_id", "amount", "row", "request"))
    repaired = found.select(
        "request.request_id", "merchant_id", F.coalesce("request.requested_at", "row.requested_at").alias("requested_at"),
        "request.executed_at", "row.status", "amount", "row.fee", "row.net",
        F.coalesce(F.col("request").isNull() & (F.col("row.copy") > 1), F.lit(False)).alias("repeated"))
    return repaired.unionByName(others.select(*_COLUMNS, (F.col("copy") > 1).alias("repeated")))


def _matched(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each group's n-th export row beside its n-th request; either may be missing."""
    order = [F.col(c).asc_nulls_first() for c in _ORDER]
    numbered = running_total(rows.withColumn("_one", F.lit(1)), ["registered", *group], order, "_one", "_nth")
    side = F.struct("registered", *_ORDER, "executed_at")
    return numbered.groupBy(*group, "_nth").agg(F.max(F.when(~F.col("registered"), side)).alias("row"),
                                                F.max(F.when(F.col("registered"), side)).alias("request"))


def write_repaired(repaired: DataFrame, path: str) -> DataFrame:
    """Store repaired withdrawals under ``path``, repeats apart from the rest, and return the rest."""
    repaired.write.partitionBy("repeated").parquet(path)
    return read_repaired(repaired.sparkSession, path)


def read_repaired(spark: SparkSession, path: str, repeated: bool = False) -> DataFrame:
    """Stored withdrawals, or with ``repeated`` the rows set aside for review."""
    schema = T.StructType([*REPAIRED_WITHDRAWALS.fields, T.StructField("repeated", T.BooleanType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("repeated") == repeated).drop("repeated")


REPAIR_WITHDRAWALS_SQL = """
WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, requested_at, status, amount, fee, net) AS copy FROM withdrawals
), w1 AS (
    SELECT *, row_number() OVER () AS id, row_number() OVER (
        PARTITION BY merchant_id, amount, requested_at ORDER BY copy, status NULLS FIRST, fee NULLS FIRST, net NULLS FIRST) AS n FROM w
), p1 AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, amount, requested_at ORDER BY request_id) AS n FROM payouts
), m1 AS (
    SELECT id, request_id FROM w1 JOIN p1 ON w1.merchant_id IS NOT DISTINCT FROM p1.merchant_id AND w1.n = p1.n
        AND w1.amount IS NOT DISTINCT FROM p1.amount AND w1.requested_at = p1.requested_at
), w2 AS (
    SELECT id, merchant_id, amount, CAST(requested_at AS DATE) AS d, row_number() OVER (
        PARTITION BY merchant_id, amount, requested_at ORDER BY copy, status NULLS FIRST, fee NULLS FIRST, net NULLS FIRST) AS n
    FROM w1 WHERE id NOT IN (SELECT id FROM m1) AND requested_at = date_trunc('day', requested_at)
), p2 AS (
    SELECT request_id, merchant_id, amount, CAST(requested_at AS DATE) AS d, row_number() OVER (
        PARTITION BY merchant_id, amount, CAST(requested_at AS DATE) ORDER BY requested_at, request_id) AS n
    FROM payouts WHERE request_id NOT IN (SELECT request_id FROM m1)
), m AS (
    FROM m1 UNION ALL SELECT id, request_id FROM w2 JOIN p2 ON w2.merchant_id IS NOT DISTINCT FROM p2.merchant_id
        AND w2.amount IS NOT DISTINCT FROM p2.amount AND w2.d = p2.d AND w2.n = p2.n
), both_sides AS (
    SELECT w1.*, m.request_id FROM w1 LEFT JOIN m USING (id)
)
SELECT p.request_id, CASE WHEN p.request_id IS NULL THEN b.merchant_id ELSE p.merchant_id END AS merchant_id,
       COALESCE(p.requested_at, b.requested_at) AS requested_at, p.executed_at, b.status,
       COALESCE(p.amount, b.amount) AS amount, b.fee, b.net
FROM both_sides b FULL JOIN payouts p ON p.request_id = b.request_id
WHERE p.request_id IS NOT NULL OR b.copy = 1
"""
