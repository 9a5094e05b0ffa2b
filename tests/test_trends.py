"""Lasting shifts and regular payments are found where a test planted them, and hardly anywhere else."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from pixledger.plans.trends import find_shifts, recurring_payments, volume_shifts
from tests.golden import golden_sources

START = dt.date(2023, 1, 2)


def _charges(spark, rows):
    """Settled charges from merchant, day of payment (counted from the start, or a date) and amount."""
    at = lambda day: f"{day if isinstance(day, dt.date) else START + dt.timedelta(days=day)} 10:00:00"
    return golden_sources(spark, charges=[(m, at(d), at(d), "CONCLUIDO", a, "0.00", a) for m, d, a in rows]).charges


def test_shifts_are_found_near_the_day_and_rarely_in_steady_series():
    rng = np.random.default_rng(5)
    near = 0
    for _ in range(100):
        series = np.concatenate((rng.poisson(4, 200), rng.poisson(9, 150), rng.poisson(2, 150))).astype(float)
        found = [at for at, _ in find_shifts(series)]
        near += len(found) == 2 and abs(found[0] - 200) <= 5 and abs(found[1] - 350) <= 5
    assert near >= 95
    week = np.array([1.5, 1, 1, 1, 1.2, 0.4, 0.2])  # busy and quiet weekdays are no shift
    steady = [find_shifts(rng.poisson(rate * np.resize(week, 700)).astype(float)) for rate in (0.1, 1, 5, 40) for _ in range(100)]
    assert sum(map(bool, steady)) <= 2
    assert find_shifts(np.zeros(0)) == find_shifts(np.ones(55)) == find_shifts(np.ones(500)) == []


def test_volume_shifts_of_merchants(spark):
    rng = np.random.default_rng(6)
    counts = {1: [3] * 120 + [9] * 120, 2: [3] * 240, None: [6] * 100 + [0] * 140}
    rows = [(m, day, "5.00") for m, rates in counts.items() for day, rate in enumerate(rates) for _ in range(rng.poisson(rate))]
    found = {r.merchant_id: r for r in volume_shifts(_charges(spark, rows)).collect()}
    assert set(found) == {1, None}
    assert abs((found[1].shift_date - START).days - 120) <= 3 and 2 < found[1].payments_before < 4 < 8 < found[1].payments_after < 10
    assert abs((found[None].shift_date - START).days - 100) <= 1 and found[None].payments_after < 0.1
    assert volume_shifts(_charges(spark, [])).count() == 0


def test_regular_payments_are_told_from_popular_prices(spark):
    rng = random.Random(2)
    month = lambda k, day: dt.date(2023 + k // 12, k % 12 + 1, day)
    rows = [(1, 7 * k, "10.00") for k in range(12)]  # weekly
    rows += [(1, month(k, 5 + rng.randrange(2)), "20.00") for k in range(14)]  # monthly, at times a day late
    rows += [(2, 7 * k + start, "30.00") for start in (0, 3) for k in range(20)]  # two subscribers
    rows += [(None, month(k + 1, 1) - dt.timedelta(days=1), "40.00") for k in range(14)]  # on each month's last day
    rows += [(3, day, "50.00") for day in range(0, 200) for _ in range(2)]  # a price paid every day
    rows += [(3, rng.randrange(400), f"{60 + k % 20}.00") for k in range(600)]  # payments on random days
    found = {(r.merchant_id, str(r.amount)): r.period for r in recurring_payments(_charges(spark, rows)).collect()}
    assert found == {(1, "10.00"): "weekly", (1, "20.00"): "monthly", (2, "30.00"): "weekly", (None, "40.00"): "monthly"}
