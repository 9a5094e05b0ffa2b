"""Month closings, drifting balances and the repaired withdrawal export, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from pixledger import jobs
from pixledger.plans.balances import balance_drift
from pixledger.plans.changes import monthly_closing
from pixledger.plans.repair import read_repaired, repair_withdrawals, write_repaired
from pixledger.schemas import BALANCE_HISTORY, CHARGE_UPDATES, PAYOUTS, WITHDRAWALS
from tests.golden import golden_sources

NIGHT = dt.datetime(2024, 3, 5)
AT = dt.datetime(2024, 3, 5, 9, 30)


def _charges(spark, rows):
    """Charges of merchant, payment time, status and net."""
    return golden_sources(spark, charges=[(m, "2024-01-01 00:00:00", at, status, net, "0.00", net) for m, at, status, net in rows]).charges


def test_a_closed_month_keeps_its_figures_and_later_months_are_adjusted(spark):
    charges = _charges(spark, [(1, "2024-01-10 12:00:00", "CONCLUIDA", "10.00"), (1, None, "ATIVA", "5.00"),
                               (1, "2024-03-01 00:00:00", "CONCLUIDO", None)])
    first, second, _ = [r.charge_id for r in charges.orderBy("charge_id").collect()]
    day = lambda month, d: dt.datetime(2024, month, d)
    updates = spark.createDataFrame([
        (first, day(2, 1), "CANCELADO", None), (first, day(4, 30), "CONCLUIDA", day(1, 10)),  # taken back, then paid after all
        (second, day(2, 3), "CONCLUIDA", day(1, 31)), (second, day(2, 4), "CONCLUIDA", day(2, 2)),  # the newest of a month counts
        (99, day(2, 3), "CONCLUIDA", day(2, 3))], CHARGE_UPDATES)
    got = {(r.year, r.month): tuple(r)[3:] for r in monthly_closing(charges, updates).collect()}
    assert got == {(2024, 1): (1, D("10.00"), 0, D("0.00")), (2024, 2): (1, D("5.00"), 1, D("-10.00")),
                   (2024, 3): (1, D("0.00"), 0, D("0.00")), (2024, 4): (0, D("0.00"), 1, D("10.00"))}


def test_closing_again_replaces_months(spark, small_dir, scratch):
    first = jobs.monthly_closing_job(spark, small_dir, scratch)
    rows = sorted(map(str, first.collect()))
    assert rows and sorted(map(str, jobs.monthly_closing_job(spark, small_dir, scratch).collect())) == rows


def test_a_drift_stays_open_until_it_is_put_right(spark):
    day = lambda d: dt.date(2024, 3, d)
    history = spark.createDataFrame([
        (1, day(1), D("100.00")), (1, day(3), D("115.00")), (1, day(3), D("115.00")), (1, day(4), D("1.00")), (1, day(4), D("2.00")),
        (1, day(5), None), (1, day(6), D("110.00")), (2, day(1), D("7.00"))], BALANCE_HISTORY)
    charges = _charges(spark, [(1, "2024-03-01 10:00:00", "CONCLUIDA", "50.00"), (1, "2024-03-02 10:00:00", "CONCLUIDA", "10.00"),
                               (1, "2024-03-02 10:00:00", "ATIVA", "9.00"), (3, "2024-03-02 10:00:00", "CONCLUIDA", "9.00")])
    assert [tuple(r)[1:] for r in balance_drift(history, charges, spark.createDataFrame([], WITHDRAWALS)).orderBy("to_date").collect()] == [
        (day(1), day(3), D("15.00"), D("10.00"), D("5.00"), D("5.00")), (day(3), day(6), D("-5.00"), D("0.00"), D("-5.00"), D("0.00"))]


@pytest.mark.parametrize("most_rows", [0, 100_000])
def test_repair_drops_repeats_restores_times_and_adds_missing_requests(spark, scratch, monkeypatch, most_rows):
    monkeypatch.setattr("pixledger.operators.crowded.MOST_ROWS", most_rows)
    fee = lambda net: (D("1.00"), D(net))
    withdrawals = spark.createDataFrame([
        (1, AT, "executed", D("5.00"), *fee("6.00")), (1, AT, "executed", D("5.00"), *fee("6.00")),  # one request, exported twice
        (1, NIGHT, "executed", D("7.00"), *fee("8.00")),  # lost its time of day
        (2, AT, "executed", D("5.00"), *fee("6.00")),  # not registered
        (None, NIGHT, None, None, None, None), (None, NIGHT, None, None, None, None)], WITHDRAWALS)
    later = AT + dt.timedelta(hours=1)
    payouts = spark.createDataFrame([(11, 1, AT, later, D("5.00")), (12, 1, AT, None, D("7.00")), (13, 1, later, later, D("9.00")),
                                     (14, None, AT, None, None), (15, None, later, later, None)], PAYOUTS)
    got = write_repaired(repair_withdrawals(withdrawals, payouts), f"{scratch}/repaired")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0] or 0) == [
        (None, 2, AT, None, "executed", D("5.00"), *fee("6.00")), (11, 1, AT, later, "executed", D("5.00"), *fee("6.00")),
        (12, 1, AT, None, "executed", D("7.00"), *fee("8.00")), (13, 1, later, later, None, D("9.00"), None, None),
        (14, None, AT, None, None, None, None, None), (15, None, later, later, None, None, None, None)]
    aside = read_repaired(spark, f"{scratch}/repaired", repeated=True).collect()
    assert [(r.merchant_id, r.requested_at, r.amount) for r in aside] == [(1, AT, D("5.00"))]


def test_repair_of_empty_tables(spark, scratch):
    nothing = repair_withdrawals(spark.createDataFrame([], WITHDRAWALS), spark.createDataFrame([], PAYOUTS))
    assert write_repaired(nothing, f"{scratch}/repaired").collect() == []
