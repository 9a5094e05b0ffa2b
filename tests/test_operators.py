"""Building blocks checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pixledger.functions.formatting import month_label
from pixledger.operators.keys import join_null_safe
from pixledger.operators.numbering import number_rows
from pixledger.plans import activity
from tests.golden import golden_sources


@pytest.fixture()
def many_sort_partitions(spark):
    """Keep every shuffle partition of a sort, so offsets across partitions are exercised."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, previous)


def test_number_rows_is_consecutive_in_order(spark, many_sort_partitions):
    rng = random.Random(3)
    # One hot key holds most rows; ties are broken by the second column.
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 50), rng.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    numbered = number_rows(df, [F.col("k").desc(), F.col("v")])
    got = numbered.orderBy("position").collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [(r.k, r.v) for r in got] == want
    # The sort really was spread: the hot key's rows came from several partitions.
    sorted_parts = df.orderBy(F.col("k").desc(), F.col("v")).select(F.spark_partition_id().alias("p"))
    assert sorted_parts.where("p > 0").count() > 0


def test_transitions_of_a_charge_with_many_changes(spark, many_sort_partitions):
    rng = random.Random(5)
    statuses = ["ATIVA", "CONCLUIDA", "CANCELADO", "concluido"]
    start = dt.datetime(2024, 1, 1)
    updates = []
    for i in range(600):
        charge = 1 if i % 3 else rng.randint(2, 20)  # charge 1 holds two thirds of the log
        at = start + dt.timedelta(minutes=rng.randint(0, 400))
        updates.append((charge, at.isoformat(sep=" "), rng.choice(statuses), None))
    updates += updates[:50]  # repeated identical rows count once
    src = golden_sources(spark, updates=updates)
    got = {(r.from_status, r.to_status): r.transitions for r in activity.status_transitions(src).collect()}
    want: dict = {}
    distinct = sorted(set(updates), key=lambda u: (u[0], u[1], u[2]))
    for a, b in zip(distinct, distinct[1:]):
        if a[0] == b[0]:
            want[(a[2], b[2])] = want.get((a[2], b[2]), 0) + 1
    assert got == want


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), (2, 2)], "k long, a long")
    right = spark.createDataFrame([(None, 10), (3, 30)], "k long, b long")
    assert [tuple(r) for r in join_null_safe(left, right, ["k"]).collect()] == [(None, 1, 10)]


def test_a_busy_merchant_is_spread_over_tasks(spark, many_sort_partitions):
    from pixledger.operators.ledger import build_ledger
    from tests.golden import golden_sources
    charges = [(1, f"2024-03-{1 + k % 28:02} 10:00:00", None, "ATIVA", "10.00", "1.00", "9.00") for k in range(400)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ledger = build_ledger(golden_sources(spark, charges=charges)).where("merchant_id = 1 and direction = 'PIX_IN'")
        tasks = ledger.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 0.6 * sum(r["count"] for r in tasks)


def test_month_labels(spark):
    months = spark.createDataFrame([(m,) for m in (0, 1, 12, 13, -1, None)], "month int")
    assert [r[0] for r in months.select(month_label("month")).collect()] == ["MÊS ATUAL", "JAN", "DEZ", None, None, None]
