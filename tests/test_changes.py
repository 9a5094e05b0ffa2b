"""Histories of charges with few and with very many changes, on made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pixledger.plans.changes import charge_status_history
from pixledger.schemas import CHARGE_UPDATES

START = dt.datetime(2024, 1, 1)
STORED = "charge_id long, status string, paid_at timestamp_ntz"


def _history(stored, updates):
    """Versions by going through each charge's changes in order of time."""
    rank = lambda u: (u[2] is not None, u[2] or "", u[3] is not None, u[3] or START)
    for charge, status, paid in set(stored):
        versions, last = [(status, paid, None)], {}
        for u in sorted((u for u in updates if u[0] == charge), key=rank):
            last[u[1]] = (u[2], u[3])
        for at, state in sorted(last.items()):
            if state != versions[-1][:2]:
                versions.append((*state, at))
        ends = [v[2] for v in versions[1:]] + [None]
        yield from ((charge, n, *v, end) for n, (v, end) in enumerate(zip(versions, ends), 1))


@pytest.mark.parametrize("most_rows", [0, 150, 100_000])
def test_histories_as_by_going_through_changes(spark, monkeypatch, most_rows):
    monkeypatch.setattr("pixledger.operators.crowded.MOST_ROWS", most_rows)
    rng = random.Random(8)
    some = lambda *values: rng.choice([None, *values])
    state = lambda: (some("ATIVA", "CONCLUIDA", "concluida"), some(START, START + dt.timedelta(days=1)))
    stored = [(charge, *state()) for charge in range(30)]
    # Charge 1 has half of all changes; charges from 30 on aren't stored.
    changes = [(rng.choice([1, rng.randrange(40)]), START + dt.timedelta(minutes=rng.randrange(300)), *state()) for _ in range(600)]
    changes = [(c, at, status or "ATIVA", paid) for c, at, status, paid in changes]
    want = list(_history(stored, changes))
    charges = spark.createDataFrame(stored + stored[:5] + [(None, "ATIVA", None)], STORED)
    got = charge_status_history(charges, spark.createDataFrame(changes + changes[:50], CHARGE_UPDATES)).collect()
    assert len(want) > 200 and sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


@pytest.mark.parametrize("most_rows", [0, 100_000])
def test_a_charge_stored_with_two_states_has_versions_from_either(spark, monkeypatch, most_rows):
    monkeypatch.setattr("pixledger.operators.crowded.MOST_ROWS", most_rows)
    charges = spark.createDataFrame([(1, "ATIVA", None), (1, "CANCELADO", None), (2, "ATIVA", None)], STORED)
    updates = spark.createDataFrame([(1, START, "CONCLUIDA", START), (2, None, "CONCLUIDA", START)], CHARGE_UPDATES, verifySchema=False)
    got = charge_status_history(charges, updates).collect()
    assert sorted((r.charge_id, r.version) for r in got) == [(1, 0), (1, 1), (1, 1), (1, 2), (1, 2), (1, 3), (2, 0), (2, 1), (2, 1), (2, 2)]


def test_charges_and_changes_are_shuffled_once(spark):
    charges = spark.createDataFrame([(k, "ATIVA", None) for k in range(50)], STORED)
    updates = spark.createDataFrame([(k % 60, START + dt.timedelta(minutes=k), "CONCLUIDA", START) for k in range(500)], CHARGE_UPDATES)
    history = charge_status_history(charges, updates)
    assert len(history.collect()) == 100
    plan = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "isFinalPlan=true" in plan and plan.count("ShuffleQueryStage") == 1


def test_history_of_empty_tables(spark):
    assert charge_status_history(spark.createDataFrame([], STORED), spark.createDataFrame([], CHARGE_UPDATES)).collect() == []
