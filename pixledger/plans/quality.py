"""Data-quality reports over the raw source tables.

The sources come as a nightly export of an operational database and are not
cleaned. These jobs count and list the rows that break what the reports
assume, without changing the sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.dates import micros_between
from pixledger.functions.money import total
from pixledger.operators.numbering import range_sorted
from pixledger.operators.repeat import repeat_rows
from pixledger.schemas import CHARGE_STATUSES, PIX_IN, PIX_OUT, SETTLED, SETTLED_CHARGE
from pixledger.sources.tables import Sources

WITHDRAWAL_KEY = ("merchant_id", "requested_at", "status", "amount", "fee", "net")

# Every check, with the source table whose rows it flags.
CHECKS = (
    ("balance_duplicate", "balances"),
    ("balance_orphan", "balances"),
    ("charge_orphan", "charges"),
    ("charge_settled_unpaid", "charges"),
    ("charge_paid_before_created", "charges"),
    ("charge_bad_status", "charges"),
    ("charge_null_amount", "charges"),
    ("withdrawal_orphan", "withdrawals"),
    ("withdrawal_charge_status", "withdrawals"),
    ("withdrawal_null_amount", "withdrawals"),
    ("withdrawal_repeated", "withdrawals"),
)


def _known(sources: Sources) -> DataFrame:
    return sources.merchants.select("merchant_id", F.lit(True).alias("_known")).distinct()


def _flag(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per (row, violated check), with the check's name."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return df.withColumn("check", F.explode(names))


def offending_rows(sources: Sources) -> dict[str, DataFrame]:
    """Per source table, its offending rows tagged with the check they break."""
    known = _known(sources)
    orphan = F.col("merchant_id").isNull() | F.col("_known").isNull()

    b = sources.balances
    copies = b.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_copies"))
    b = b.join(copies, "merchant_id", "left").join(known, "merchant_id", "left")
    balances = _flag(b, {
        "balance_duplicate": F.col("_copies") >= 2,
        "balance_orphan": orphan,
    }).drop("_copies", "_known")

    c = sources.charges.join(known, "merchant_id", "left")
    status = F.col("status")
    charges = _flag(c, {
        "charge_orphan": orphan,
        "charge_settled_unpaid": status.isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNull(),
        "charge_paid_before_created": F.col("paid_at") < F.col("created_at"),
        "charge_bad_status": status.isNull() | ~status.isin(list(CHARGE_STATUSES)),
        "charge_null_amount": F.col("amount").isNull(),
    }).drop("_known")

    w = sources.withdrawals.join(known, "merchant_id", "left")
    flagged = _flag(w, {
        "withdrawal_orphan": orphan,
        "withdrawal_charge_status": status.isin(list(CHARGE_STATUSES)),
        "withdrawal_null_amount": F.col("amount").isNull(),
    }).drop("_known")
    # A group of k identical rows contributes k - 1 repeats; identical rows
    # are counted by an aggregate, so a huge group is one partial count per task.
    groups = sources.withdrawals.groupBy(*WITHDRAWAL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    repeats = repeat_rows(groups.where(F.col("_n") > 1).withColumn("_n", F.col("_n") - 1), "_n")
    withdrawals = flagged.unionByName(repeats.withColumn("check", F.lit("withdrawal_repeated")))

    return {
        "balances": balances.select(*sources.balances.columns, "check"),
        "charges": charges.select(*sources.charges.columns, "check"),
        "withdrawals": withdrawals.select(*sources.withdrawals.columns, "check"),
    }


def write_quarantine(sources: Sources, folder: str) -> dict[str, tuple[str, T.StructType]]:
    """Write each table's offending rows under ``folder``, partitioned by check.

    Returns each table's quarantine path and row schema; the schema lets an
    empty quarantine (no offending rows, so no files) be read back too.
    """
    written = {}
    for table, rows in offending_rows(sources).items():
        path = f"{folder}/{table}"
        rows.write.mode("overwrite").partitionBy("check").parquet(path)
        written[table] = (path, rows.schema)
    return written


def check_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """One row per check with the number of offending rows, zero included."""
    spark = next(iter(quarantined.values())).sparkSession
    counted = None
    for rows in quarantined.values():
        c = rows.groupBy("check").agg(F.count(F.lit(1)).alias("violations"))
        counted = c if counted is None else counted.unionByName(c)
    # The list of checks is the job's own fixed vocabulary, eleven rows.
    all_checks = spark.createDataFrame(list(CHECKS), "check string, table_name string")
    return all_checks.join(counted, "check", "left").select(
        "check", "table_name",
        F.coalesce("violations", F.lit(0)).cast(T.LongType()).alias("violations"))


def validate_sources(sources: Sources, quarantine_folder: str) -> DataFrame:
    """Count rows breaking each check, after setting them aside for review."""
    spark = sources.charges.sparkSession
    written = write_quarantine(sources, quarantine_folder)
    return check_counts({t: spark.read.schema(schema).parquet(path) for t, (path, schema) in written.items()})


def net_consistency_check(sources: Sources) -> DataFrame:
    """Transactions whose stored net differs from amount and fee."""
    c = sources.charges.select(
        F.lit(PIX_IN).alias("direction"), "charge_id", "merchant_id",
        F.col("created_at").alias("happened_at"), "status", "amount", "fee", "net",
        (F.col("amount") - F.col("fee")).alias("expected_net"))
    w = sources.withdrawals.select(
        F.lit(PIX_OUT).alias("direction"), F.lit(None).cast(T.LongType()).alias("charge_id"),
        "merchant_id", F.col("requested_at").alias("happened_at"), "status", "amount", "fee", "net",
        (F.col("amount") + F.col("fee")).alias("expected_net"))
    rows = c.unionByName(w).where(
        F.col("amount").isNotNull() & F.col("fee").isNotNull() & F.col("net").isNotNull()
        & (F.col("net") != F.col("expected_net")))
    return rows.withColumns({
        "expected_net": F.col("expected_net").cast(T.DecimalType(19, 2)),
        "difference": (F.col("net") - F.col("expected_net")).cast(T.DecimalType(20, 2)),
    })


def duplicate_withdrawals(sources: Sources) -> DataFrame:
    """Withdrawal rows occurring more than once with identical values."""
    groups = sources.withdrawals.groupBy(*WITHDRAWAL_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def orphan_transactions(sources: Sources) -> DataFrame:
    """Transactions the ledger drops because their merchant is null or unknown."""
    cols = ["merchant_id", "status", "amount"]
    tx = (sources.charges.select(F.lit(PIX_IN).alias("direction"), *cols)
          .unionByName(sources.withdrawals.select(F.lit(PIX_OUT).alias("direction"), *cols)))
    per = tx.groupBy("direction", "merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"),
        F.count(F.when(F.col("status").isin(list(SETTLED)), 1)).alias("settled_rows"))
    orphans = per.join(sources.merchants.select("merchant_id"), "merchant_id", "left_anti")
    return orphans.select("direction", "merchant_id", "rows",
                          F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"),
                          "settled_rows")


def status_mix(sources: Sources) -> DataFrame:
    """Raw status values per direction with row counts and amounts."""
    cols = ["status", "amount"]
    tx = (sources.charges.select(F.lit(PIX_IN).alias("direction"), *cols)
          .unionByName(sources.withdrawals.select(F.lit(PIX_OUT).alias("direction"), *cols)))
    return tx.groupBy("direction", "status").agg(
        F.count(F.lit(1)).alias("rows"), total("amount").alias("amount"))


def late_charges(sources: Sources, max_late_seconds: int = 86_400) -> DataFrame:
    """Charges created more than a day before the newest earlier-inserted charge.

    ``charge_id`` rises with insertion, so a charge's high-water mark is the
    latest ``created_at`` among charges with a smaller id. The charges are
    sorted by id across the cluster; the range sort cuts them into contiguous
    partitions of about equal size whatever the ids' spacing. The mark is the
    larger of the running maximum inside the row's partition (a window over
    one partition) and the maximum of all earlier partitions (a window over
    one row per partition).
    """
    charges = sources.charges.select("charge_id", "merchant_id", "created_at")
    tagged = range_sorted(charges, [F.col("charge_id")])
    per_part = tagged.groupBy("_part").agg(F.max("created_at").alias("_pmax"))
    # One row per sort partition: small by construction.
    earlier = per_part.select(
        "_part", F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev"))
    inside = Window.partitionBy("_part").orderBy("_index").rowsBetween(Window.unboundedPreceding, -1)
    marked = tagged.withColumn("_in", F.max("created_at").over(inside))
    joined = marked.join(F.broadcast(earlier), "_part")
    out = joined.withColumn("high_water", F.greatest(F.col("_in"), F.col("_prev")))
    out = out.withColumn("_late", micros_between("created_at", "high_water"))
    out = out.where(F.col("_late") > max_late_seconds * 1_000_000)
    return out.select("charge_id", "merchant_id", "created_at", "high_water",
                      (F.col("_late") / F.lit(1_000_000.0)).alias("lateness_seconds"))


VALIDATE_SOURCES_SQL = """
WITH known AS (SELECT DISTINCT merchant_id FROM merchants),
bal AS (SELECT merchant_id, COUNT(*) AS n FROM balances GROUP BY merchant_id),
wgroups AS (
    SELECT COUNT(*) AS n FROM withdrawals
    GROUP BY merchant_id, requested_at, status, amount, fee, net
),
counts AS (
    SELECT 'balance_duplicate' AS "check", 'balances' AS table_name,
           (SELECT COUNT(*) FROM balances b JOIN bal USING (merchant_id) WHERE bal.n >= 2) AS violations
    UNION ALL SELECT 'balance_orphan', 'balances',
           (SELECT COUNT(*) FROM balances WHERE merchant_id NOT IN (SELECT merchant_id FROM known))
    UNION ALL SELECT 'charge_orphan', 'charges',
           (SELECT COUNT(*) FROM charges WHERE merchant_id IS NULL
                OR merchant_id NOT IN (SELECT merchant_id FROM known))
    UNION ALL SELECT 'charge_settled_unpaid', 'charges',
           (SELECT COUNT(*) FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NULL)
    UNION ALL SELECT 'charge_paid_before_created', 'charges',
           (SELECT COUNT(*) FROM charges WHERE paid_at < created_at)
    UNION ALL SELECT 'charge_bad_status', 'charges',
           (SELECT COUNT(*) FROM charges WHERE status IS NULL
                OR status NOT IN ('CONCLUIDO', 'CONCLUIDA', 'ATIVA', 'CANCELADO'))
    UNION ALL SELECT 'charge_null_amount', 'charges',
           (SELECT COUNT(*) FROM charges WHERE amount IS NULL)
    UNION ALL SELECT 'withdrawal_orphan', 'withdrawals',
           (SELECT COUNT(*) FROM withdrawals WHERE merchant_id IS NULL
                OR merchant_id NOT IN (SELECT merchant_id FROM known))
    UNION ALL SELECT 'withdrawal_charge_status', 'withdrawals',
           (SELECT COUNT(*) FROM withdrawals WHERE status IN ('CONCLUIDO', 'CONCLUIDA', 'ATIVA', 'CANCELADO'))
    UNION ALL SELECT 'withdrawal_null_amount', 'withdrawals',
           (SELECT COUNT(*) FROM withdrawals WHERE amount IS NULL)
    UNION ALL SELECT 'withdrawal_repeated', 'withdrawals',
           (SELECT COALESCE(SUM(n - 1), 0) FROM wgroups)
)
SELECT "check", table_name, CAST(violations AS BIGINT) AS violations FROM counts
"""

NET_CONSISTENCY_CHECK_SQL = """
WITH tx AS (
    SELECT 'PIX_IN' AS direction, charge_id, merchant_id, created_at AS happened_at, status,
           amount, fee, net, CAST(amount - fee AS DECIMAL(19,2)) AS expected_net FROM charges
    UNION ALL
    SELECT 'PIX_OUT', CAST(NULL AS BIGINT), merchant_id, requested_at, status,
           amount, fee, net, CAST(amount + fee AS DECIMAL(19,2)) FROM withdrawals
)
SELECT *, CAST(net - expected_net AS DECIMAL(20,2)) AS difference FROM tx
WHERE amount IS NOT NULL AND fee IS NOT NULL AND net IS NOT NULL AND net <> expected_net
"""

DUPLICATE_WITHDRAWALS_SQL = """
SELECT merchant_id, requested_at, status, amount, fee, net, COUNT(*) AS copies
FROM withdrawals GROUP BY ALL HAVING COUNT(*) >= 2
"""

ORPHAN_TRANSACTIONS_SQL = """
WITH tx AS (
    SELECT 'PIX_IN' AS direction, merchant_id, status, amount FROM charges
    UNION ALL SELECT 'PIX_OUT', merchant_id, status, amount FROM withdrawals
)
SELECT direction, merchant_id, COUNT(*) AS rows,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount,
       COUNT(CASE WHEN status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing') THEN 1 END) AS settled_rows
FROM tx WHERE merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY direction, merchant_id
"""

STATUS_MIX_SQL = """
WITH tx AS (
    SELECT 'PIX_IN' AS direction, status, amount FROM charges
    UNION ALL SELECT 'PIX_OUT', status, amount FROM withdrawals
)
SELECT direction, status, COUNT(*) AS rows, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM tx GROUP BY direction, status
"""

LATE_CHARGES_SQL = """
WITH marked AS (
    SELECT charge_id, merchant_id, created_at,
           MAX(created_at) OVER (ORDER BY charge_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM charges
)
SELECT charge_id, merchant_id, created_at, high_water,
       CAST(epoch_us(high_water) - epoch_us(created_at) AS DOUBLE) / 1000000.0 AS lateness_seconds
FROM marked WHERE epoch_us(high_water) - epoch_us(created_at) > 86400000000
"""
