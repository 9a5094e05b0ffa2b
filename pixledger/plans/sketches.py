"""Approximate distributions and distinct counts from mergeable sketches.

Quantiles come from ``percentile_approx`` (a Greenwald-Khanna summary per
group) and distinct counts from HyperLogLog sketches. Both aggregate
partially in every task and merge small summaries in the shuffle, so a
merchant or day holding a third of all rows costs one summary per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.dates import seconds_between
from pixledger.operators.ledger import transactions
from pixledger.schemas import SETTLED_CHARGE, SETTLED_WITHDRAWAL
from pixledger.sources.tables import Sources

# Rank error 1 / ACCURACY: well inside a 1% rank-error budget.
ACCURACY = 1_000
# log2 of the sketch's entries: counts are exact until they fill it, then within about 1%.
THETA_LG_ENTRIES = 14


def approx_ticket_quantiles(sources: Sources) -> DataFrame:
    """Median, 90th and 99th percentile of settled charge amounts per merchant."""
    c = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast(T.DoubleType()), [0.5, 0.9, 0.99], ACCURACY)
    agg = c.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("charges"), q.alias("q"))
    return agg.select("merchant_id", "charges",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_latency_quantiles(sources: Sources) -> DataFrame:
    """Median and 95th percentile of time to payment per creation month."""
    c = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull()
                              & (F.col("paid_at") >= F.col("created_at")))
    latency = seconds_between("created_at", "paid_at")
    q = F.percentile_approx(latency, [0.5, 0.95], ACCURACY)
    agg = c.groupBy(F.year("created_at").cast(T.IntegerType()).alias("year"),
                    F.month("created_at").cast(T.IntegerType()).alias("month")).agg(
        F.count(F.lit(1)).alias("paid_charges"), q.alias("q"))
    return agg.select("year", "month", "paid_charges",
                      F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))


def approx_active_merchants(sources: Sources) -> DataFrame:
    """Approximate distinct merchants with settled activity per day."""
    tx = transactions(sources, charge_statuses=SETTLED_CHARGE, withdrawal_statuses=SETTLED_WITHDRAWAL)
    tx = tx.where(F.col("merchant_id").isNotNull() & F.col("event_date").isNotNull())
    sketch = F.theta_sketch_agg("merchant_id", THETA_LG_ENTRIES)
    return tx.groupBy("event_date").agg(sketch.alias("s")).select(
        "event_date", F.theta_sketch_estimate("s").cast(T.LongType()).alias("active_merchants"))
