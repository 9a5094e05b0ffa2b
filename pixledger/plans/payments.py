"""Patterns in single payments: what funded a payout, bursts, and the amounts a merchant is paid most often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixledger.functions.money import total
from pixledger.operators.keys import join_null_safe
from pixledger.operators.running import running_total
from pixledger.schemas import SETTLED_CHARGE


def payout_funding(payouts: DataFrame, charges: DataFrame) -> DataFrame:
    """Every executed payout with the merchant's balance just before it, and whether that covered it.

    Receipts and payouts of a merchant are put into one order of time, in which
    the balance is a running total: receipts come before payouts of the same
    moment, and those settled without a time come first. Payouts of one moment
    follow their request numbers.
    """
    money_in = charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("merchant_id").isNotNull()).select(
        "merchant_id", F.col("paid_at").alias("at"), F.col("net").alias("change"))
    money_out = payouts.where(F.col("merchant_id").isNotNull() & F.col("executed_at").isNotNull()).select(
        "merchant_id", F.col("executed_at").alias("at"), (-F.col("amount")).cast("decimal(18,2)").alias("change"), "request_id", "amount")
    events = money_in.unionByName(money_out, allowMissingColumns=True)
    order = [F.col("at").asc_nulls_first(), F.col("request_id").asc_nulls_first()]
    funded = running_total(events, ["merchant_id"], order, "change", "_after").where(F.col("request_id").isNotNull())
    before = (F.col("_after") + F.coalesce("amount", F.lit(0))).cast("decimal(29,2)")
    return funded.select("request_id", "merchant_id", F.col("at").alias("executed_at"), "amount", before.alias("balance_before")).withColumn(
        "covered", F.col("balance_before") >= F.col("amount"))


def payment_bursts(charges: DataFrame, pause_minutes: int = 10) -> DataFrame:
    """Each merchant's settled payments in runs without a pause of more than ``pause_minutes``.

    Sessions are first formed within each day, so that a busy merchant's
    payments are shared out by day. That leaves no more sessions in a day than
    pauses fit into it, and only those are then joined across midnight.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    paid = charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull())
    daily = paid.groupBy("merchant_id", F.to_date("paid_at").alias("_day"), F.session_window("paid_at", f"{pause_minutes} minutes")).agg(
        F.min("paid_at").alias("started_at"), F.max("paid_at").alias("ended_at"), F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    in_order = Window.partitionBy("merchant_id").orderBy("started_at")
    opens = F.coalesce(F.col("started_at") > F.lag("ended_at").over(in_order) + pause, F.lit(True))
    bursts = daily.withColumn("_opens", opens.cast("int")).withColumn("_burst", F.sum("_opens").over(in_order))
    return bursts.groupBy("merchant_id", "_burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("payments").alias("payments"),
        total("amount").alias("amount")).drop("_burst")


def frequent_amounts(charges: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` amounts for which each merchant received most settled payments, with exact counts.

    Payments are counted per merchant and amount before anything is ranked, and
    Spark drops all but ``k`` amounts of a merchant in every task already.
    """
    settled = charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("amount").isNotNull())
    counts = settled.groupBy("merchant_id", "amount").agg(F.count(F.lit(1)).alias("charges"))
    everything = counts.groupBy("merchant_id").agg(F.sum("charges").alias("_all"))
    first = Window.partitionBy("merchant_id").orderBy(F.desc("charges"), "amount")
    top = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return join_null_safe(top, everything, ["merchant_id"]).select(
        "merchant_id", "rank", "amount", "charges", (F.col("charges") / F.col("_all")).alias("share"))


PAYOUT_FUNDING_SQL = """
WITH events AS (
    SELECT merchant_id, paid_at AS moment, net AS change, NULL AS request_id, NULL AS amount
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT merchant_id, executed_at, -amount, request_id, amount FROM payouts WHERE executed_at IS NOT NULL
), balances AS (
    SELECT *, COALESCE(SUM(change) OVER (PARTITION BY merchant_id ORDER BY moment NULLS FIRST, request_id NULLS FIRST
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM events WHERE merchant_id IS NOT NULL
)
SELECT request_id, merchant_id, moment AS executed_at, amount, CAST(before AS DECIMAL(29,2)) AS balance_before, before >= amount AS covered
FROM balances WHERE request_id IS NOT NULL
"""

PAYMENT_BURSTS_SQL = """
WITH paid AS (
    SELECT merchant_id, paid_at, amount, paid_at > LAG(paid_at) OVER (PARTITION BY merchant_id ORDER BY paid_at) + INTERVAL 10 MINUTE AS opens
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL
), numbered AS (
    SELECT *, COUNT(CASE WHEN opens THEN 1 END) OVER (PARTITION BY merchant_id ORDER BY paid_at) AS burst FROM paid
)
SELECT merchant_id, MIN(paid_at) AS started_at, MAX(paid_at) AS ended_at, COUNT(*) AS payments,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM numbered GROUP BY merchant_id, burst
"""

FREQUENT_AMOUNTS_SQL = """
WITH counts AS (
    SELECT merchant_id, amount, COUNT(*) AS charges, SUM(COUNT(*)) OVER (PARTITION BY merchant_id) AS everything,
           CAST(ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY COUNT(*) DESC, amount) AS INTEGER) AS rank
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND amount IS NOT NULL GROUP BY merchant_id, amount
)
SELECT merchant_id, rank, amount, charges, charges / everything AS share FROM counts WHERE rank <= 5
"""
