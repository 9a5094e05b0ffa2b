"""Which filter reaches which report.

For every report and filter choice, the result must change when the report
applies that filter and stay the same when it does not. The golden rows are
chosen so that every applied choice below changes every report that uses it.
"""

from __future__ import annotations

import dataclasses

import pytest

from pixledger.operators.filters import Filters
from pixledger.plans import cards, charts
from tests.golden import AS_OF, golden_sources

CHOICES = {
    "merchant": {"merchant_name": "Beta"},
    "direction": {"direction": "PIX_IN"},
    "merchant_status": {"merchant_status": "INATIVO"},
    "statuses": {"statuses": ("ATIVA", "CANCELADO")},
}

# Report -> the filters it applies (all others must not change it).
APPLIES = {
    charts.top_merchants: {"merchant", "direction", "merchant_status"},
    charts.daily_volume: {"merchant", "direction", "merchant_status"},
    charts.monthly_volume: {"merchant", "direction", "merchant_status"},
    charts.direction_volume: {"merchant", "direction", "merchant_status"},
    charts.merchant_monthly_volume: {"direction", "merchant_status"},
    cards.settled_total: {"merchant", "direction", "merchant_status"},
    cards.net_total: {"merchant", "direction", "merchant_status"},
    cards.fee_total: {"merchant", "direction", "merchant_status"},
    cards.average_ticket: {"merchant", "direction", "merchant_status"},
    cards.today_cash_in: {"merchant", "merchant_status"},
    cards.created_total: {"merchant", "direction", "merchant_status", "statuses"},
    cards.open_total: {"merchant", "merchant_status"},
    cards.expired_total: {"merchant", "merchant_status"},
    cards.lifetime_fees: {"merchant", "direction"},
    cards.total_balance: {"merchant"},
}
# The open and expired cards only count charges, so the direction choice
# PIX_IN leaves them as they are; the status choice keeps both statuses.


@pytest.fixture(scope="module")
def results(spark):
    src = golden_sources(spark)
    base = Filters.for_day(AS_OF)
    out = {}
    for report in APPLIES:
        out[(report, None)] = sorted(map(tuple, report(src, base).collect()), key=repr)
        for name, choice in CHOICES.items():
            f = dataclasses.replace(base, **choice)
            out[(report, name)] = sorted(map(tuple, report(src, f).collect()), key=repr)
    return out


@pytest.mark.parametrize("report", list(APPLIES), ids=lambda r: r.__name__)
@pytest.mark.parametrize("choice", list(CHOICES))
def test_filter_reaches_report_only_where_it_applies(results, report, choice):
    changed = results[(report, choice)] != results[(report, None)]
    assert changed == (choice in APPLIES[report])
