"""Approximate figures checked against brute force on the real tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from pixledger.operators import order_stats
from pixledger.plans import sketches
from pixledger.sources.tables import read_parquet_sources


def _rank_ok(values: list[float], q: float, v: float) -> bool:
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return read_parquet_sources(spark, odd_dir)


def test_ticket_quantiles_within_rank_error(sources):
    got = sketches.approx_ticket_quantiles(sources).toPandas()
    c = sources.charges.where("status in ('CONCLUIDO', 'CONCLUIDA') and amount is not null").toPandas()
    groups = {k: [float(x) for x in g["amount"]] for k, g in c.groupby("merchant_id", dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        key = r.merchant_id if not pd.isna(r.merchant_id) else next(k for k in groups if pd.isna(k))
        values = groups[key]
        assert r.charges == len(values)
        assert r.p50 <= r.p90 <= r.p99
        assert min(values) <= r.p50 and r.p99 <= max(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, v)


def test_latency_quantiles_within_rank_error(sources):
    got = sketches.approx_latency_quantiles(sources).toPandas()
    c = sources.charges.where("status in ('CONCLUIDO', 'CONCLUIDA') and paid_at >= created_at").toPandas()
    c["latency"] = (c["paid_at"] - c["created_at"]).dt.total_seconds()
    c["year"], c["month"] = c["created_at"].dt.year, c["created_at"].dt.month
    for r in got.itertuples():
        values = list(c[(c.year == r.year) & (c.month == r.month)]["latency"])
        assert r.paid_charges == len(values) and r.p50_seconds <= r.p95_seconds
        assert _rank_ok(values, 0.5, r.p50_seconds) and _rank_ok(values, 0.95, r.p95_seconds)


def test_active_merchants_close_to_exact(sources, spark):
    got = {r.event_date: r.active_merchants for r in sketches.approx_active_merchants(sources).collect()}
    sources.charges.createOrReplaceTempView("c")
    sources.withdrawals.createOrReplaceTempView("w")
    exact = spark.sql("""
        SELECT d, COUNT(DISTINCT merchant_id) AS n FROM (
            SELECT to_date(paid_at) AS d, merchant_id FROM c WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
            UNION ALL SELECT to_date(requested_at), merchant_id FROM w WHERE status IN ('executed', 'processing')
        ) WHERE d IS NOT NULL AND merchant_id IS NOT NULL GROUP BY d""").collect()
    assert len(got) == len(exact)
    for r in exact:
        if r.n < 100:
            assert got[r.d] == r.n
        else:
            assert abs(got[r.d] - r.n) <= 0.05 * r.n


def test_exact_order_statistics_of_groups_of_any_size(spark):
    rows = [(g, float(v)) for g in (1, 2) for v in range(3000)]
    rows += [(1, 7.0)] * 500 + [(None, 1.0), (None, 2.0), (None, 3.0)]  # repeated values; a null key
    df = spark.createDataFrame(rows, "k long, v double")
    from pyspark.sql import functions as F
    got = order_stats.kth_smallest(df, ["k"], "v", {
        "median": lambda n: F.floor((n + 1) / 2),
        "p95": lambda n: F.floor((n * 95 + 99) / 100),
    }).collect()
    for r in got:
        values = sorted(v for k, v in rows if k == r.k)
        n = len(values)
        assert r.n == n
        assert r.median == values[math.ceil(n / 2) - 1]
        assert r.p95 == values[math.ceil(0.95 * n) - 1]


def test_exact_order_statistics_with_a_long_run_of_equal_values(spark):
    rows = [(1, float(v)) for v in range(1000)] + [(1, 500.0)] * 4000  # the median sits in the run
    df = spark.createDataFrame(rows, "k long, v double")
    from pyspark.sql import functions as F
    got = order_stats.kth_smallest(df, ["k"], "v", {
        "median": lambda n: F.floor((n + 1) / 2),
        "p95": lambda n: F.floor((n * 95 + 99) / 100),
    }).first()
    values = sorted(v for _, v in rows)
    assert got.median == values[math.ceil(len(values) / 2) - 1] == 500.0
    assert got.p95 == values[math.ceil(0.95 * len(values)) - 1]


def test_days_with_fewer_than_a_hundred_merchants_are_counted_exactly(spark):
    from pyspark.sql import functions as F
    days = spark.range(99 * 20_000).select((F.col("id") % 20_000).alias("day"), F.col("id").alias("merchant_id"))
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("merchant_id", sketches.THETA_LG_ENTRIES))
    assert days.groupBy("day").agg(sketch.alias("n")).where("n <> 99").count() == 0
