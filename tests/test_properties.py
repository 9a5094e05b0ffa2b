"""Random small tables, including odd rows, against the reference SQL.

Each example builds merchants with namesakes and null names, balance rows
that repeat or name unknown merchants, and charges and withdrawals with null
merchants, unknown merchants, null amounts, odd statuses and repeated rows,
writes them as Parquet and compares several reports with DuckDB.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixledger import jobs
from pixledger.operators.ledger import LEDGER_SQL
from pixledger.plans import activity, balances, cards, charts, facets, quality, statement
from pixledger.schemas import BALANCES, CHARGE_UPDATES, CHARGES, MERCHANTS, WITHDRAWALS
from tests.oracle import assert_same

NAMES = st.sampled_from(["Alfa", "Beta", "alfa", "Gama ", None])
MSTATUS = st.sampled_from(["ATIVO", "INATIVO", "SUSPENSO", "ativo", None])
CSTATUS = st.sampled_from(["CONCLUIDO", "CONCLUIDA", "ATIVA", "CANCELADO", "concluida", "executed", None])
WSTATUS = st.sampled_from(["executed", "processing", "failed", "CONCLUIDO", "EXECUTED", None])
MERCHANT_ID = st.one_of(st.integers(1, 6), st.just(99), st.none())
MONEY = st.one_of(st.none(), st.decimals(Decimal("-50"), Decimal("5000"), places=2))
DAY = st.datetimes(dt.datetime(2024, 5, 20), dt.datetime(2024, 7, 10))


@st.composite
def tables(draw):
    merchants = [(i, draw(NAMES), draw(MSTATUS)) for i in range(1, 6)]
    balances = draw(st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, 5, 77]), MONEY), max_size=7))
    charges = []
    for n in range(draw(st.integers(0, 25))):
        created = draw(DAY)
        paid = draw(st.one_of(st.none(), st.just(created + dt.timedelta(minutes=draw(st.integers(0, 3000))))))
        charges.append((n + 1, draw(MERCHANT_ID), created, paid, draw(CSTATUS), draw(MONEY), draw(MONEY),
                        draw(MONEY), "t", None))
    withdrawals = [(draw(MERCHANT_ID), draw(DAY), draw(WSTATUS), draw(MONEY), draw(MONEY), draw(MONEY))
                   for _ in range(draw(st.integers(0, 10)))]
    withdrawals += withdrawals[: draw(st.integers(0, 2))]  # identical repeated rows
    return merchants, balances, charges, withdrawals


def _write(spark, folder, merchants, balance_rows, charges, withdrawals):
    for name, rows, schema in (("merchants", merchants, MERCHANTS), ("balances", balance_rows, BALANCES),
                               ("charges", charges, CHARGES), ("withdrawals", withdrawals, WITHDRAWALS),
                               ("charge_updates", [], CHARGE_UPDATES)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))


CASES = [
    (jobs.build_ledger_job, LEDGER_SQL),
    (jobs.top_merchants_job, charts.TOP_MERCHANTS_SQL),
    (jobs.merchant_monthly_volume_job, charts.MERCHANT_MONTHLY_VOLUME_SQL),
    (jobs.kpi_cards_job, cards.KPI_CARDS_SQL),
    (jobs.daily_statement_job, statement.DAILY_STATEMENT_SQL),
    (jobs.statement_period_job, statement.STATEMENT_PERIOD_SQL),
    (jobs.net_position_job, balances.NET_POSITION_SQL),
    (jobs.balance_reconciliation_job, balances.BALANCE_RECONCILIATION_SQL),
]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables())
def test_reports_match_reference_on_random_tables(spark, tmp_path_factory, data):
    folder = str(tmp_path_factory.mktemp("random"))
    _write(spark, folder, *data)
    for job, sql in CASES:
        assert_same(job(spark, folder), folder, sql)


MORE_CASES = [
    (jobs.daily_volume_job, charts.DAILY_VOLUME_SQL),
    (jobs.monthly_volume_job, charts.MONTHLY_VOLUME_SQL),
    (jobs.monthly_merchant_rank_job, charts.MONTHLY_MERCHANT_RANK_SQL),
    (jobs.settled_total_job, cards.SETTLED_TOTAL_SQL),
    (jobs.average_ticket_job, cards.AVERAGE_TICKET_SQL),
    (jobs.created_total_job, cards.CREATED_TOTAL_SQL),
    (jobs.today_cash_in_job, cards.TODAY_CASH_IN_SQL),
    (jobs.total_balance_job, cards.TOTAL_BALANCE_SQL),
    (jobs.available_months_job, facets.AVAILABLE_MONTHS_SQL),
    (jobs.month_end_balances_job, statement.MONTH_END_BALANCES_SQL),
    (jobs.validate_sources_job, quality.VALIDATE_SOURCES_SQL),
    (jobs.orphan_transactions_job, quality.ORPHAN_TRANSACTIONS_SQL),
    (jobs.late_charges_job, quality.LATE_CHARGES_SQL),
    (jobs.merchant_monthly_summary_job, activity.MERCHANT_MONTHLY_SUMMARY_SQL),
    (jobs.settlement_latency_job, activity.SETTLEMENT_LATENCY_SQL),
    (jobs.rolling_volume_7d_job, activity.ROLLING_VOLUME_7D_SQL),
]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables())
def test_more_reports_match_reference_on_random_tables(spark, tmp_path_factory, data):
    folder = str(tmp_path_factory.mktemp("random"))
    _write(spark, folder, *data)
    for job, sql in MORE_CASES:
        assert_same(job(spark, folder), folder, sql)
