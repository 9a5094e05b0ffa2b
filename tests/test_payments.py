"""Payment patterns on small made-up tables: running balances, bursts, common amounts and similar names."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pixledger.operators.running import running_total
from pixledger.plans import lookalikes
from pixledger.plans.payments import frequent_amounts, payment_bursts, payout_funding
from pixledger.schemas import PAYOUTS
from tests.golden import golden_sources

NOON = dt.datetime(2024, 3, 1, 12)


def _charges(spark, rows):
    """Settled charges from merchant, payment time and amount."""
    return golden_sources(spark, charges=[(m, str(at or NOON), at and str(at), "CONCLUIDO", a, "0.00", a) for m, at, a in rows]).charges


@pytest.mark.parametrize("most_rows", [0, 1000, 100_000])
def test_running_totals_of_groups_over_several_sort_partitions(spark, monkeypatch, most_rows):
    monkeypatch.setattr("pixledger.operators.crowded.MOST_ROWS", most_rows)
    rng = random.Random(1)
    rows = [(rng.choice(["busy"] * 8 + ["b", "c", None]), k, rng.choice([None, *range(-5, 9)])) for k in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, k int, v long").repartition(5)
    got = {r.k: r.sofar for r in running_total(df, ["name"], [F.col("k")], "v", "sofar").collect()}
    want, sums = {}, {}
    for name, k, v in sorted(rows, key=lambda r: r[1]):
        want[k] = sums[name] = sums.get(name, 0) + (v or 0)
    assert got == want


def test_running_totals_of_small_groups_are_shuffled_once(spark):
    df = spark.createDataFrame([(k % 50, k, 1) for k in range(2000)], "name int, k int, v long").repartition(5)
    totals = running_total(df, ["name"], [F.col("k")], "v", "sofar")
    assert {(r.k, r.sofar) for r in totals.collect()} == {(k, k // 50 + 1) for k in range(2000)}
    plan = totals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "isFinalPlan=true" in plan and plan.count("ShuffleQueryStage") == 1


def test_payouts_see_receipts_of_their_moment_but_not_themselves(spark):
    later = NOON + dt.timedelta(microseconds=1)
    charges = _charges(spark, [(1, NOON, "100.00"), (1, None, "5.00"), (1, later, "50.00"), (2, NOON, None)])
    payouts = spark.createDataFrame([
        (12, 1, NOON, NOON, D("60.00")), (11, 1, NOON, NOON, D("60.00")), (13, 1, NOON, later, None), (14, 2, NOON, NOON, D("0.00")),
        (15, None, NOON, NOON, D("1.00")), (16, 1, NOON, None, D("1.00")), (17, 7, NOON, NOON, D("1.00"))], PAYOUTS)
    assert {r.request_id: (r.balance_before, r.covered) for r in payout_funding(payouts, charges).collect()} == {
        11: (D("105.00"), True), 12: (D("45.00"), False), 13: (D("35.00"), None), 14: (D("0.00"), True), 17: (D("0.00"), False)}


def test_a_burst_ends_only_after_a_longer_pause(spark):
    minutes = lambda m, us=0: dt.datetime(2024, 3, 1, 23, 40) + dt.timedelta(minutes=m, microseconds=us)
    charges = _charges(spark, [(1, minutes(0), "1.00"), (1, minutes(10), "2.00"), (1, minutes(20), None), (1, minutes(30), "4.00"),
                               (1, minutes(40, 1), "8.00"), (1, minutes(40, 1), "8.00"), (None, minutes(0), None), (1, None, "9.00")])
    got = sorted((str(r.merchant_id), r.started_at, r.ended_at, r.payments, r.amount) for r in payment_bursts(charges).collect())
    assert got == [("1", minutes(0), minutes(30), 4, D("7.00")), ("1", minutes(40, 1), minutes(40, 1), 2, D("16.00")),
                   ("None", minutes(0), minutes(0), 1, D("0.00"))]


def test_frequent_amounts_rank_ties_by_amount(spark):
    charges = _charges(spark, [(1, None, a) for a in ("3.00", "3.00", "2.00", "1.00", "-1.00", None)] + [(None, NOON, "0.00")])
    got = {(r.merchant_id, r.rank): (r.amount, r.charges, r.share) for r in frequent_amounts(charges, 2).collect()}
    assert got == {(1, 1): (D("3.00"), 2, 0.4), (1, 2): (D("-1.00"), 1, 0.2), (None, 1): (D("0.00"), 1, 1.0)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_as_by_comparing_all(spark):
    rng = random.Random(9)
    names = {"", "a", "b", "ab", "abc", "👍", "👍x", "é"}
    for size in (1, 3, 6, 12, 46, 48, 50, 51, 52, 90):
        for _ in range(6):
            name = [rng.choice("abcde") for _ in range(size)]
            names.add("".join(name))
            for _ in range(5):
                at = rng.randrange(len(name) + 1)
                name[at:at + rng.randrange(2)] = rng.choice(["", "x", "a"])
                names.add("".join(name))
    want = {(a, b, d) for a, b in itertools.combinations(sorted(n for n in names if n), 2) if abs(len(a) - len(b)) < 3 and (d := _edits(a, b)) < 3}
    got = lookalikes.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(want) > 150 and sorted(map(tuple, got)) == sorted(want)


def test_spellings_are_made_where_their_outlines_meet(spark):
    def spellings(name):
        return {name[:i] + name[i + 1:j] + name[j + 1:] for i in range(len(name) + 1) for j in range(i, len(name) + 1)}

    names = ["a", "ab", "abc", "aaaa", "👍 café", "padaria", "padarias sol do bairro"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", F.inline(lookalikes._outlines(F.col("name"))))
    made = rows.select("name", "outline", F.explode(lookalikes._shortened(*map(F.col, ("name", "first", "second")))).alias("key")).distinct()
    wanted = spark.createDataFrame([(n, s) for n in names for s in spellings(n)], "name string, spelling string")
    outline = F.hash(F.regexp_replace("spelling", "..(.)|.+", "$1"))
    keyed = wanted.select("name", outline.alias("outline"), F.xxhash64("spelling").alias("key"))
    assert sorted(made.collect()) == sorted(keyed.collect())
    # Only outlines travel, a small part of the spellings.
    assert rows.where("length(name) = 22").count() * 5 < len(spellings(names[-1]))


def test_similar_names_among_nulls_and_repeats(spark):
    names = ["sol", "sol", None, "", "sal", "a" * 30, "a" * 31, "ab" * 15, "a" * 30]
    pairs = lookalikes.similar_names(spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, pairs.collect())) == [("a" * 30, "a" * 31, 1), ("sal", "sol", 1)]
    assert lookalikes.similar_names(spark.createDataFrame([], "name string")).count() == 0


def test_the_index_of_names_is_not_sent_through_the_driver(spark):
    names = spark.createDataFrame([(f"padaria {k}",) for k in range(20)], "name string").distinct()
    pairs = lookalikes.similar_names(names)
    assert len(pairs.collect()) == 190
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]


def test_lookalikes_ignore_case_accents_and_spaces(spark):
    rows = [(3, "Café  Sol"), (1, " CAFE SOL"), (2, "Cafe Sal"), (4, None), (5, "  "), (6, "Padaria"), (7, "cafe zum")]
    merchants = spark.createDataFrame([(*r, "ATIVO") for r in rows], "merchant_id long, merchant_name string, merchant_status string")
    assert [tuple(r) for r in lookalikes.lookalike_merchants(merchants).collect()] == [("cafe sal", "cafe sol", 1, [2], [1, 3])]
