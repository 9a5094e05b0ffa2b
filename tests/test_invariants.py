"""Relations between reports that must hold on any tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pixledger.operators.filters import Filters
from pixledger.plans import activity, balances, cards, charts, statement
from pixledger.sources.tables import read_parquet_sources

AS_OF = dt.date(2024, 6, 15)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def src(request, spark):
    return read_parquet_sources(spark, request.getfixturevalue(request.param))


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_daily_volume_adds_up_to_settled_total(src):
    f = Filters.for_day(AS_OF)
    assert _sum(charts.daily_volume(src, f), "amount") == cards.settled_total(src, f).first().amount


def test_monthly_volume_adds_up_to_direction_volume(src):
    f = Filters.for_day(AS_OF)
    assert _sum(charts.monthly_volume(src, f), "amount") == _sum(charts.direction_volume(src, f), "amount")


def test_shares_sum_to_one(src):
    shares = [r.share for r in charts.top_merchant_share(src, Filters.for_day(AS_OF)).collect()]
    assert not shares or abs(sum(shares) - 1) < 1e-9


def test_open_and_expired_within_created_without_negative_amounts(spark, src):
    f = Filters.for_day(AS_OF)
    no_negatives = src.replace(charges=src.charges.where("amount is null or amount >= 0"),
                               withdrawals=src.withdrawals.where("amount is null or amount >= 0"))
    created = cards.created_total(no_negatives, f).first().amount
    both = cards.open_total(no_negatives, f).first().amount + cards.expired_total(no_negatives, f).first().amount
    assert both <= created


def test_statement_lines_are_fifteen_per_row(src):
    period = statement.statement_period(src, dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    n = period.count()
    lines = statement.statement_lines(period)
    assert lines.count() == 15 * n
    assert lines.where("is_balance").count() == n
    positions = sorted(r.position for r in period.collect())
    assert positions == list(range(1, n + 1))


def test_monthly_summary_reconciles_with_computed_net(src):
    summary = activity.merchant_monthly_summary(src)
    per_id = summary.groupBy("merchant_id").agg((F.sum("net_in") - F.sum("net_out")).alias("dated"))
    undated = (src.charges.where("status in ('CONCLUIDO', 'CONCLUIDA') and paid_at is null")
               .groupBy("merchant_id").agg(F.sum("net").alias("undated")))
    recon = balances.balance_reconciliation(src).join(per_id, "merchant_id", "left").join(
        undated, "merchant_id", "left")
    bad = recon.where(F.col("computed_net") - F.coalesce("undated", F.lit(0)) != F.coalesce("dated", F.lit(0)))
    assert bad.count() == 0


def test_kpi_cards_equal_the_single_cards(src):
    f = Filters.for_day(AS_OF)
    k = cards.kpi_cards(src, f).first()
    assert (k.settled_transactions, k.settled_amount) == tuple(cards.settled_total(src, f).first())
    assert k.fees == cards.fee_total(src, f).first().fee
    assert k.total_balance == cards.total_balance(src, f).first().total_balance
    assert (k.lifetime_transactions, k.lifetime_fees) == tuple(cards.lifetime_fees(src, f).first())
