"""Physical plans: work stays in the JVM and period filters reach the scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pixledger.operators.filters import Filters
from pixledger.plans import cards, charts, statement
from pixledger.sources.tables import read_parquet_sources


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_have_no_python_stages(spark, small_dir):
    src = read_parquet_sources(spark, small_dir)
    f = Filters.for_day(dt.date(2024, 6, 15))
    for df in (charts.top_merchants(src, f), cards.kpi_cards(src, f),
               statement.statement_period(src, dt.date(2024, 6, 1), dt.date(2024, 6, 30))):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_month_filter_reaches_the_parquet_scan(spark, small_dir):
    src = read_parquet_sources(spark, small_dir)
    text = plan_text(cards.settled_total(src, Filters.for_day(dt.date(2024, 6, 15))))
    assert "GreaterThanOrEqual(paid_at,2024-06-01T00:00)" in text
    assert "LessThan(requested_at,2024-07-01T00:00)" in text
    assert "In(merchant_status, [ATIVO,INATIVO])" in text


def test_top_merchants_is_a_take_ordered(spark, small_dir):
    src = read_parquet_sources(spark, small_dir)
    assert "TakeOrderedAndProject" in plan_text(charts.top_merchants(src, Filters.for_day(dt.date(2024, 6, 15))))


def test_periods_do_not_shift_with_the_session_time_zone(spark):
    from decimal import Decimal

    from tests.golden import AS_OF, golden_sources
    src = golden_sources(spark)
    f = Filters.for_day(AS_OF)
    utc = [tuple(r) for r in cards.kpi_cards(src, f).collect()]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in cards.kpi_cards(src, f).collect()] == utc
            assert [tuple(r) for r in cards.settled_total(src, f).collect()] == [(8, Decimal("1400.00"))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
