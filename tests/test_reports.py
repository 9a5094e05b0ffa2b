"""Figures of every report on the golden rows, and how filters reach them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from pixledger.operators.filters import Filters
from pixledger.operators.ledger import build_ledger
from pixledger.plans import balances, cards, charts, facets, statement
from tests.golden import AS_OF, golden_sources


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


@pytest.fixture(scope="module")
def f():
    return Filters.for_day(AS_OF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ledger_keeps_known_merchants_only(src):
    ledger = build_ledger(src)
    assert ledger.count() == 15
    assert ledger.where("merchant_id = 99").count() == 0


def test_top_merchants(src, f):
    got = rows(charts.top_merchants(src, f))
    assert got == [(1, "Alfa", D("650.00"), "$650.00"), (2, "Beta", D("650.00"), "$650.00"),
                   (3, "Gama", D("100.00"), "$100.00")]


def test_top_merchant_share(src, f):
    got = {r.merchant_name: (round(r.share, 6), r.label) for r in charts.top_merchant_share(src, f).collect()}
    assert got == {"Alfa": (0.464286, "Alfa - Alfa"), "Beta": (0.464286, "Beta - Beta"),
                   "Gama": (0.071429, "Gama - Gama")}


def test_daily_and_monthly_volume(src, f):
    assert sorted(rows(charts.daily_volume(src, f))) == [
        (1, D("350.00"), "$350.00"), (12, D("100.00"), "$100.00"),
        (15, D("800.00"), "$800.00"), (31, D("150.00"), "$150.00")]
    assert sorted(rows(charts.monthly_volume(src, f))) == [
        (2, D("1000.00"), "$1,000.00"), (3, D("1400.00"), "$1,400.00")]


def test_direction_and_merchant_monthly_volume(src, f):
    assert sorted(rows(charts.direction_volume(src, f))) == [
        ("PIX_IN", "CASH-IN", D("2100.00"), "$2,100.00"), ("PIX_OUT", "CASH-OUT", D("300.00"), "$300.00")]
    got = sorted(rows(charts.merchant_monthly_volume(src, f)), key=repr)
    assert got == sorted([
        (2, "Alfa", False, D("1000.00")), (2, None, True, D("1000.00")),
        (3, "Alfa", False, D("650.00")), (3, "Beta", False, D("650.00")), (3, "Gama", False, D("125.00")),
        (3, None, True, D("1425.00"))], key=repr)


def test_cards(src, f):
    assert rows(cards.settled_total(src, f)) == [(8, D("1400.00"))]
    assert rows(cards.net_total(src, f)) == [(8, D("1393.00"))]
    assert rows(cards.fee_total(src, f)) == [(8, D("15.00"))]
    assert rows(cards.average_ticket(src, f)) == [(D("200.00"), 7)]
    assert rows(cards.total_balance(src, f)) == [(D("1280.50"), 4)]
    assert rows(cards.today_cash_in(src, f)) == [(2, D("800.00"))]
    assert rows(cards.created_total(src, f)) == [(9, D("1365.00"))]
    assert rows(cards.open_total(src, f)) == [(1, D("80.00"))]
    assert rows(cards.expired_total(src, f)) == [(1, D("60.00"))]
    assert rows(cards.lifetime_fees(src, f)) == [(11, D("26.29"))]


def test_kpi_cards_equal_single_cards(src, f):
    r = cards.kpi_cards(src, f).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.settled_transactions, r.settled_amount, r.net, r.fees) == (8, D("1400.00"), D("1393.00"), D("15.00"))
    assert (r.average_ticket, r.total_balance) == (D("200.00"), D("1280.50"))
    assert (r.today_transactions, r.today_amount) == (2, D("800.00"))
    assert (r.created_transactions, r.created_amount) == (9, D("1365.00"))
    assert (r.open_transactions, r.open_amount, r.expired_transactions, r.expired_amount) == (
        1, D("80.00"), 1, D("60.00"))
    assert (r.lifetime_transactions, r.lifetime_fees) == (11, D("26.29"))


def test_cards_on_empty_month_give_zeros(src):
    empty = Filters.for_day(dt.date(2030, 1, 1))
    assert rows(cards.settled_total(src, empty)) == [(0, D("0.00"))]
    assert rows(cards.average_ticket(src, empty)) == [(D("0.00"), 0)]
    r = cards.kpi_cards(src, empty).first()
    assert r.settled_transactions == 0 and r.settled_amount == D("0.00") and r.today_amount == D("0.00")


def test_filters_reach_the_right_cards(src, f):
    cash_in = Filters.for_day(AS_OF, direction="PIX_IN")
    assert rows(cards.settled_total(src, cash_in)) == [(5, D("1100.00"))]
    # The today card always counts cash-in, whatever direction is chosen.
    cash_out = Filters.for_day(AS_OF, direction="PIX_OUT")
    assert rows(cards.today_cash_in(src, cash_out)) == [(2, D("800.00"))]
    # Merchant status filter: inactive Beta only.
    inactive = Filters.for_day(AS_OF, merchant_status="INATIVO")
    assert rows(cards.settled_total(src, inactive)) == [(2, D("650.00"))]
    # Lifetime fees ignore merchant status, so the suspended merchant counts.
    assert rows(cards.lifetime_fees(src, inactive)) == [(11, D("26.29"))]
    # Merchant name filter; namesakes Alfa (1 and 4) both count.
    alfa = Filters.for_day(AS_OF, merchant_name="Alfa")
    assert rows(cards.settled_total(src, alfa)) == [(4, D("650.00"))]
    # The merchant monthly chart ignores the merchant filter.
    assert rows(charts.merchant_monthly_volume(src, alfa).where("is_total")) == rows(
        charts.merchant_monthly_volume(src, f).where("is_total"))
    # Transaction statuses reach the creation cards.
    only_open = Filters.for_day(AS_OF, statuses=("ATIVA",))
    assert rows(cards.created_total(src, only_open)) == [(1, D("80.00"))]
    assert rows(cards.expired_total(src, only_open)) == [(0, D("0.00"))]


def test_statement_period(src):
    got = rows(statement.statement_period(src, dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    assert [(r[0], r[1], r[-2], r[-1]) for r in sorted(got, key=lambda r: r[-1])] == [
        ("Beta", dt.date(2024, 3, 31), D("1234910.00"), 1),
        ("Alfa", dt.date(2024, 3, 15), D("1333.00"), 2),
        ("Beta", dt.date(2024, 3, 15), D("1235062.00"), 3),
        ("Gama", dt.date(2024, 3, 12), D("99.00"), 4),
        ("Delta", dt.date(2024, 3, 5), D("39.60"), 5),
        ("Alfa", dt.date(2024, 3, 1), D("1036.00"), 6),
    ]
    gama = [r for r in got if r[0] == "Gama"][0]
    assert gama[2:7] == (D("100.00"), 2, D("1.00"), D("99.00"), D("50.00"))
    alfa = [r for r in got if r[0] == "Alfa" and r[1] == dt.date(2024, 3, 1)][0]
    assert alfa[7:12] == (D("150.00"), 2, D("2.00"), D("152.00"), D("75.00"))


def test_narrowing_the_range_changes_no_balance(src):
    wide = {(r.merchant_name, r.event_date): r.running_balance
            for r in statement.statement_period(src, dt.date(2023, 1, 1), dt.date(2024, 12, 31)).collect()}
    narrow = statement.statement_period(src, dt.date(2024, 3, 15), dt.date(2024, 3, 15)).collect()
    assert narrow and all(wide[(r.merchant_name, r.event_date)] == r.running_balance for r in narrow)


def test_statement_lines(src):
    period = statement.statement_period(src, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    lines = statement.statement_lines(period)
    assert lines.count() == 90
    first = {r.line_no: r for r in lines.where("position = 1").collect()}
    assert first[1].value == "Beta" and first[2].value == "31/03/2024"
    assert first[14].label == "Saldo Acumulado" and first[14].value == "1.234.910,00" and first[14].is_balance
    assert first[10].value == "1" and first[12].value == "152,00"
    assert first[15].label == "-" * 20 and first[15].value == "-" * 10
    assert sum(1 for r in lines.collect() if r.is_balance) == 6


def test_statement_has_eight_rows_and_negative_days(src):
    assert statement.daily_statement(src).count() == 8
    assert statement.negative_balance_days(src).count() == 0


def test_net_position(src):
    got = {(r.merchant_name, r.is_total): r.net_position for r in balances.net_position(src).collect()}
    assert got == {("Alfa", False): D("1333.00"), ("Beta", False): D("1234910.00"),
                   ("Delta", False): D("39.60"), ("Gama", False): D("99.00"), (None, True): D("1236381.60")}


def test_last_running_balance_equals_net_position(src):
    last = {}
    for r in statement.daily_statement(src).orderBy("event_date").collect():
        last[r.merchant_name] = r.running_balance
    net = {r.merchant_name: r.net_position for r in balances.net_position(src).collect() if not r.is_total}
    assert last == net


def test_facets(src):
    assert sorted(r.year for r in facets.available_years(src).collect()) == [2023, 2024]
    assert sorted(rows(facets.available_months(src, 2024, AS_OF))) == [(2, "FEV", False), (3, "MAR", True)]
    assert sorted(rows(facets.available_months(src, 2023, AS_OF))) == [(12, "DEZ", True)]
    names = ["Alfa", "Beta", "Delta", "Gama"]
    assert sorted(r[0] for r in facets.available_merchants(src).collect()) == names
    assert sorted(r[0] for r in facets.available_merchants(src, "INATIVO").collect()) == ["Beta"]
    assert sorted(r[0] for r in statement.statement_merchants(src).collect()) == names
    assert sorted(r[0] for r in facets.available_statuses(src).collect()) == [
        "ATIVA", "CANCELADO", "CONCLUIDA", "CONCLUIDO", "executed", "failed", "processing"]


def test_duplicate_balance_rows_repeat_transactions(spark, f):
    src = golden_sources(spark, balances=[(1, "1000.00"), (1, "5.00"), (2, "250.50"), (4, "70.00")])
    # Merchant 1 has three settled March rows (200 in; 100 and 50 out).
    assert rows(cards.settled_total(src, f)) == [(11, D("1750.00"))]
    # ... and six ledger rows in all, each now twice.
    assert build_ledger(src).count() == 15 + 6
    # The balance card takes the smallest balance row of the lowest id.
    assert rows(cards.total_balance(src, f)) == [(D("255.50"), 4)]


def test_tie_at_fifth_place_goes_to_the_smaller_name(spark, f):
    merchants = [(i, f"M{i}", "ATIVO") for i in range(1, 8)]
    charges = [(i, "2024-03-02 10:00:00", "2024-03-02 10:00:00", "CONCLUIDO", "10.00", "0.10", "9.90")
               for i in range(1, 8)]
    src = golden_sources(spark, merchants=merchants, balances=[], charges=charges, withdrawals=[])
    assert [r.merchant_name for r in charts.top_merchants(src, f).collect()] == ["M1", "M2", "M3", "M4", "M5"]


def test_settled_charge_without_payment_date_feeds_later_balances(spark):
    charges = [(1, "2024-03-01 10:00:00", None, "CONCLUIDO", "10.00", "0.10", "9.90"),
               (1, "2024-03-02 10:00:00", "2024-03-02 10:00:00", "CONCLUIDO", "5.00", "0.05", "4.95")]
    src = golden_sources(spark, charges=charges, withdrawals=[])
    got = sorted(rows(statement.daily_statement(src).select("event_date", "running_balance")),
                 key=lambda r: (r[0] is not None, r[0]))
    assert got == [(None, D("9.90")), (dt.date(2024, 3, 2), D("14.85"))]


def test_zero_period_means_the_month_of_as_of(src):
    assert Filters.for_day(AS_OF, year=0, month=0) == Filters.for_day(AS_OF)
    assert Filters.for_day(AS_OF, month=2).event_month() == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert Filters.for_day(dt.date(2024, 12, 31)).event_month() == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    # An unknown direction or merchant status means both.
    odd = Filters.for_day(AS_OF, direction="Ambos", merchant_status="Ambos")
    assert odd.directions() == ("PIX_IN", "PIX_OUT") and odd.merchant_statuses() == ("ATIVO", "INATIVO")


def test_gap_filled_calendar(src):
    got = charts.gap_filled_daily_volume(src, dt.date(2024, 2, 27), dt.date(2024, 3, 2)).collect()
    assert [r.event_date for r in sorted(got)] == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    assert {r.event_date: (r.transactions, r.amount) for r in got}[dt.date(2024, 3, 1)] == (3, D("350.00"))
    assert charts.gap_filled_daily_volume(src, dt.date(2024, 3, 2), dt.date(2024, 3, 1)).count() == 0
