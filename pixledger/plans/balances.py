"""Computed balances: net positions and reconciliation with stored balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.money import or_zero, total
from pixledger.operators.ledger import attach_merchants, transactions, with_ledger
from pixledger.schemas import (MONEY, PIX_IN, PIX_OUT, SETTLED, SETTLED_CHARGE,
                               SETTLED_WITHDRAWAL)
from pixledger.sources.tables import Sources

NET_POSITION = T.DecimalType(29, 2)


def net_position(sources: Sources, merchant: str | None = None) -> DataFrame:
    """Settled cash-in net minus cash-out net per name, plus an overall row.

    Counts ledger rows (balance-row repetition included) with any of the
    settled statuses in either direction. The overall row also covers
    merchants without a name and is present even when nothing is selected.
    """
    tx = transactions(sources, statuses=SETTLED)
    per_merchant = tx.groupBy("merchant_id").agg(
        F.sum(F.when(F.col("direction") == PIX_IN, F.col("net"))).alias("net_in"),
        F.sum(F.when(F.col("direction") == PIX_OUT, F.col("net"))).alias("net_out"),
    )
    rows = attach_merchants(per_merchant, sources, repeated=["net_in", "net_out"], name=merchant)
    sums = [total("net_in").alias("net_in"), total("net_out").alias("net_out")]
    detail = (rows.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(*sums)
              .withColumn("is_total", F.lit(False)))
    # A global aggregate always gives the overall row, zeros included.
    overall = rows.agg(*sums).select(F.lit(None).cast("string").alias("merchant_name"), "net_in", "net_out",
                                     F.lit(True).alias("is_total"))
    both = detail.unionByName(overall)
    return both.select(
        "merchant_name", "is_total", "net_in", "net_out",
        (F.col("net_in") - F.col("net_out")).cast(NET_POSITION).alias("net_position"),
    )


def direction_pivot(sources: Sources, merchant: str | None = None) -> DataFrame:
    """Settled net per merchant name with one column per direction, zero-filled.

    The pivot values are fixed, so Spark needs no extra pass to find them.
    """
    tx = transactions(sources, statuses=SETTLED)
    per_merchant = tx.groupBy("merchant_id", "direction").agg(F.sum("net").alias("net"))
    rows = attach_merchants(per_merchant, sources, repeated=["net"], name=merchant)
    pivoted = (rows.where(F.col("merchant_name").isNotNull())
               .groupBy("merchant_name").pivot("direction", [PIX_IN, PIX_OUT]).agg(F.sum("net")))
    return pivoted.select("merchant_name", or_zero(PIX_IN).alias(PIX_IN), or_zero(PIX_OUT).alias(PIX_OUT))


def balance_reconciliation(sources: Sources) -> DataFrame:
    """Stored balance against the net of settled transactions, per merchant id."""
    tx = transactions(sources, charge_statuses=SETTLED_CHARGE,
                      withdrawal_statuses=SETTLED_WITHDRAWAL)
    nets = tx.groupBy("merchant_id").agg(
        (or_zero(F.sum(F.when(F.col("direction") == PIX_IN, F.col("net"))))
         - or_zero(F.sum(F.when(F.col("direction") == PIX_OUT, F.col("net"))))).alias("computed_net"))
    stored = sources.balances.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("balance_rows"), F.min("balance").alias("only_balance"))
    m = sources.merchants.select("merchant_id", "merchant_name")
    joined = m.join(stored, "merchant_id", "left").join(nets, "merchant_id", "left")
    rows = F.coalesce(F.col("balance_rows"), F.lit(0)).cast(T.LongType())
    stored_balance = F.when(rows == 1, F.col("only_balance")).cast(MONEY)
    computed = F.coalesce(F.col("computed_net"), F.lit(0)).cast(NET_POSITION)
    return joined.select(
        "merchant_id", "merchant_name", rows.alias("balance_rows"),
        stored_balance.alias("stored_balance"), computed.alias("computed_net"),
        (stored_balance - computed).cast(T.DecimalType(30, 2)).alias("difference"),
    )


def balance_drift(history: DataFrame, charges: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Changes between a merchant's dated balances that its settled transactions don't explain.

    Transactions are first added up to one row per merchant and day, so that
    what is put in order per merchant has one row a day at most. Days with
    contradicting balances are left out.
    """
    def days(rows: DataFrame, at: str, change) -> DataFrame:
        return rows.select("merchant_id", F.to_date(at).alias("to_date"), change.alias("change"), F.lit(None).cast(MONEY).alias("balance"))

    moved = days(charges.where(F.col("status").isin(list(SETTLED_CHARGE))), "paid_at", F.col("net")).unionByName(
        days(withdrawals.where(F.col("status").isin(list(SETTLED_WITHDRAWAL))), "requested_at", (-F.col("net")).cast(MONEY)))
    stored = history.select("merchant_id", F.col("as_of_date").alias("to_date"), F.lit(None).cast(MONEY).alias("change"), "balance")
    daily = moved.unionByName(stored).where("merchant_id IS NOT NULL AND to_date IS NOT NULL").groupBy("merchant_id", "to_date").agg(
        F.sum("change").alias("change"), F.min("balance").alias("balance"), F.max("balance").alias("_other"))

    by_day = Window.partitionBy("merchant_id").orderBy("to_date")
    snapshots = daily.withColumn("_moved", or_zero(F.sum("change").over(by_day))).where(F.col("balance") == F.col("_other"))
    compared = snapshots.select(
        "merchant_id", F.lag("to_date").over(by_day).alias("from_date"), "to_date",
        (F.col("balance") - F.lag("balance").over(by_day)).cast("decimal(19,2)").alias("stored_change"),
        (F.col("_moved") - F.lag("_moved").over(by_day)).cast(NET_POSITION).alias("computed_change"))
    drifts = compared.withColumn("drift", (F.col("stored_change") - F.col("computed_change")).cast("decimal(30,2)"))
    summed = drifts.withColumn("open_drift", F.sum("drift").over(by_day).cast("decimal(38,2)"))
    return summed.where("from_date IS NOT NULL AND drift != 0")


NET_POSITION_SQL = with_ledger("""
, kept AS (
    SELECT * FROM ledger WHERE status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')
), agg AS (
    SELECT merchant_name, FALSE AS is_total,
           CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)) AS net_in,
           CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2)) AS net_out
    FROM kept WHERE merchant_name IS NOT NULL GROUP BY merchant_name
    UNION ALL
    SELECT NULL, TRUE,
           CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)),
           CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2))
    FROM kept
)
SELECT merchant_name, is_total, net_in, net_out, CAST(net_in - net_out AS DECIMAL(29,2)) AS net_position
FROM agg
""")

BALANCE_RECONCILIATION_SQL = """
WITH nets AS (
    SELECT merchant_id, SUM(net) AS n_in, 0 AS n_out FROM charges
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA') GROUP BY merchant_id
    UNION ALL
    SELECT merchant_id, 0, SUM(net) FROM withdrawals
    WHERE status IN ('executed', 'processing') GROUP BY merchant_id
), net AS (
    SELECT merchant_id, COALESCE(SUM(n_in), 0) - COALESCE(SUM(n_out), 0) AS computed_net
    FROM nets GROUP BY merchant_id
), bal AS (
    SELECT merchant_id, COUNT(*) AS balance_rows, MIN(balance) AS b FROM balances GROUP BY merchant_id
)
SELECT m.merchant_id, m.merchant_name, COALESCE(bal.balance_rows, 0) AS balance_rows,
       CAST(CASE WHEN bal.balance_rows = 1 THEN bal.b END AS DECIMAL(18,2)) AS stored_balance,
       CAST(COALESCE(net.computed_net, 0) AS DECIMAL(29,2)) AS computed_net,
       CAST(CASE WHEN bal.balance_rows = 1 THEN bal.b END - COALESCE(net.computed_net, 0) AS DECIMAL(30,2)) AS difference
FROM merchants m LEFT JOIN bal USING (merchant_id) LEFT JOIN net USING (merchant_id)
"""

DIRECTION_PIVOT_SQL = with_ledger("""
SELECT merchant_name,
       CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)) AS PIX_IN,
       CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2)) AS PIX_OUT
FROM ledger
WHERE status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing') AND merchant_name IS NOT NULL
GROUP BY merchant_name
""")

BALANCE_DRIFT_SQL = """
WITH s AS (
    SELECT merchant_id, as_of_date AS to_date, MIN(balance) AS balance FROM balance_history
    WHERE balance IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT balance) = 1
), pairs AS (
    SELECT *, lag(to_date) OVER w AS from_date, lag(balance) OVER w AS earlier FROM s WINDOW w AS (PARTITION BY merchant_id ORDER BY to_date)
), moves AS (
    SELECT merchant_id, CAST(paid_at AS DATE) AS d, net FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT merchant_id, CAST(requested_at AS DATE), -net FROM withdrawals WHERE status IN ('executed', 'processing')
), changes AS (
    SELECT p.merchant_id, from_date, to_date, CAST(ANY_VALUE(balance - earlier) AS DECIMAL(19,2)) AS stored_change,
           CAST(COALESCE(SUM(net), 0) AS DECIMAL(29,2)) AS computed_change
    FROM pairs p LEFT JOIN moves m ON m.merchant_id = p.merchant_id AND d > from_date AND d <= to_date
    WHERE from_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(stored_change - computed_change AS DECIMAL(30,2)) AS drift,
       CAST(SUM(stored_change - computed_change) OVER (PARTITION BY merchant_id ORDER BY to_date) AS DECIMAL(38,2)) AS open_drift
FROM changes QUALIFY stored_change <> computed_change
"""
