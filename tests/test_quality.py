"""Data-quality checks, late charges and duplicate handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pixledger.operators.repeat import repeat_rows
from pixledger.plans import quality
from tests.golden import golden_sources


def test_validate_sources_counts_and_quarantines(spark, scratch):
    withdrawals = [
        (1, "2024-03-01 12:00:00", "executed", "100.00", "1.00", "101.00"),
        (1, "2024-03-01 12:00:00", "executed", "100.00", "1.00", "101.00"),
        (1, "2024-03-01 12:00:00", "executed", "100.00", "1.00", "101.00"),
        (None, "2024-03-02 12:00:00", "CONCLUIDO", None, None, None),
    ]
    src = golden_sources(spark, withdrawals=withdrawals,
                         balances=[(1, "1.00"), (1, "2.00"), (77, "3.00"), (2, "4.00")])
    got = {r.check: r.violations for r in quality.validate_sources(src, f"{scratch}/q").collect()}
    assert got == {
        "balance_duplicate": 2, "balance_orphan": 1,
        "charge_orphan": 1, "charge_settled_unpaid": 0, "charge_paid_before_created": 0,
        "charge_bad_status": 1, "charge_null_amount": 1,
        "withdrawal_orphan": 1, "withdrawal_charge_status": 1, "withdrawal_null_amount": 1,
        "withdrawal_repeated": 2,
    }
    repeated = spark.read.parquet(f"{scratch}/q/withdrawals").where("check = 'withdrawal_repeated'")
    assert repeated.count() == 2
    # The sources are left as they were.
    assert src.withdrawals.count() == 4


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 250), ("b", 1), ("c", 0)], "k string, n long")
    out = repeat_rows(df, "n", chunk=7)
    assert {r.k: r["count"] for r in out.groupBy("k").count().collect()} == {"a": 250, "b": 1}


def test_late_charges_across_sort_partitions(spark):
    base = dt.datetime(2024, 1, 1)
    created = [base + dt.timedelta(hours=6 * i) for i in range(40)]
    created[25] = base  # inserted weeks late
    created[26] = base + dt.timedelta(hours=6 * 24)  # only 0.5 day behind the newest
    charges = [(1, c.isoformat(sep=" "), None, "ATIVA", "1.00", "0.01", "0.99") for c in created]
    src = golden_sources(spark, charges=charges)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep several sort partitions
    try:
        got = quality.late_charges(src).collect()
    finally:
        spark.conf.set(key, previous)
    # Brute force: the newest creation time among all smaller ids.
    want = []
    for i, c in enumerate(created):
        high = max(created[:i], default=None)
        if high is not None and (high - c).total_seconds() > 86_400:
            want.append((1000 + i, (high - c).total_seconds()))
    assert sorted((r.charge_id, r.lateness_seconds) for r in got) == want
    assert want and want[0][0] == 1025


def test_duplicate_withdrawals_treat_nulls_as_equal(spark):
    rows = [(None, "2024-03-01 00:00:00", None, None, None, None)] * 2 + [
        (1, "2024-03-01 00:00:00", "executed", "1.00", "0.10", "1.10")]
    src = golden_sources(spark, withdrawals=rows)
    got = quality.duplicate_withdrawals(src).collect()
    assert [(r.merchant_id, r.copies) for r in got] == [(None, 2)]


def test_net_consistency_lists_only_disagreeing_rows(spark):
    charges = [(1, "2024-03-01 00:00:00", None, "ATIVA", "10.00", "1.00", "9.00"),
               (1, "2024-03-01 00:00:00", None, "ATIVA", "10.00", "1.00", "8.50"),
               (1, "2024-03-01 00:00:00", None, "ATIVA", "10.00", None, "8.50")]
    withdrawals = [(1, "2024-03-01 00:00:00", "executed", "10.00", "1.00", "9.00")]
    src = golden_sources(spark, charges=charges, withdrawals=withdrawals)
    got = sorted((r.direction, str(r.expected_net), str(r.difference))
                 for r in quality.net_consistency_check(src).collect())
    assert got == [("PIX_IN", "9.00", "-0.50"), ("PIX_OUT", "11.00", "-2.00")]


def test_orphans_group_null_merchants(spark):
    src = golden_sources(spark)
    got = {(r.direction, r.merchant_id): (r.rows, r.settled_rows) for r in
           quality.orphan_transactions(src).collect()}
    assert got == {("PIX_IN", 99): (1, 1)}
    assert quality.status_mix(src).where(F.col("status").isNull()).count() == 1
