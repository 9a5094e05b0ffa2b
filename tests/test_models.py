"""Models judged on held-out data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pixledger.plans import models
from pixledger.sources.tables import read_parquet_sources
from tests.golden import golden_sources


def test_expiry_model_learns_a_planted_signal(spark):
    rng = random.Random(7)
    merchants = [(m, f"M{m}", "ATIVO") for m in range(1, 21)]
    charges = []
    for i in range(3000):
        m = rng.randint(1, 20)
        amount = rng.choice([5, 20, 50, 400, 900, 2000])
        risky = (m <= 5) + (amount >= 400)
        expired = rng.random() < (0.08, 0.45, 0.9)[risky]
        created = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=97 * i)
        status = "CANCELADO" if expired else "CONCLUIDO"
        paid = None if expired else (created + dt.timedelta(minutes=3)).isoformat(sep=" ")
        charges.append((m, created.isoformat(sep=" "), paid, status, f"{amount}.00", "0.10", "1.00"))
    src = golden_sources(spark, merchants=merchants, balances=[], charges=charges, withdrawals=[])
    labelled = models.decided_charges(src.charges)
    train = labelled.where(F.col("charge_id") % 4 != 0)
    test = labelled.where(F.col("charge_id") % 4 == 0)
    model, rates, overall = models.fit_expiry_model(train, src.merchants)
    scored = models.score_charges(model, test, rates, src.merchants, overall)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.8


def test_expiry_probabilities_are_calibrated_on_real_tables(spark, small_dir):
    src = read_parquet_sources(spark, small_dir)
    scored = models.expiry_prediction(src)
    assert scored.count() == src.charges.where("status = 'ATIVA'").count()
    p = scored.agg(F.avg("expiry_probability"), F.min("expiry_probability"), F.max("expiry_probability")).first()
    observed = models.decided_charges(src.charges).agg(F.avg("label")).first()[0]
    assert 0.0 <= p[1] <= p[2] <= 1.0
    assert abs(p[0] - observed) < 0.1


def test_forecast_beats_zero_on_held_out_weeks(spark, odd_dir):
    src = read_parquet_sources(spark, odd_dir)
    as_of = dt.date(2024, 6, 15)
    fc = models.volume_forecast(src, as_of, horizon_days=28)
    from pixledger.operators.ledger import transactions
    actual = (transactions(src, charge_statuses=("CONCLUIDO", "CONCLUIDA"), withdrawal_statuses=())
              .where(F.col("event_date").between(as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=28)))
              .groupBy("merchant_id", F.col("event_date").alias("forecast_date"))
              .agg(F.sum("amount").alias("actual")))
    joined = fc.join(actual, ["merchant_id", "forecast_date"], "left").fillna(0, ["actual"])
    # Liquidity planning needs each merchant's cash over the horizon.
    totals = joined.groupBy("merchant_id").agg(F.sum("cash_in").alias("f"), F.sum("actual").alias("a"))
    err = totals.agg(F.avg(F.abs(F.col("f") - F.col("a"))).alias("model"),
                     F.avg(F.abs(F.col("a"))).alias("zero")).first()
    assert err.model < err.zero
    daily = joined.agg(F.avg((F.col("cash_in") - F.col("actual")) ** 2).alias("model"),
                       F.avg(F.col("actual") ** 2).alias("zero")).first()
    assert daily.model < daily.zero
    assert fc.select("merchant_id", "forecast_date").distinct().count() == fc.count()


def test_forecast_is_weekday_count_times_median_ticket(spark):
    # One charge on each Monday since the merchant's first, 100 and 60: one a
    # Monday whatever the weeks weigh, at a median ticket of 60.
    charges = [(1, "2024-03-04 10:00:00", "2024-03-04 10:00:00", "CONCLUIDO", "100.00", "1.00", "99.00"),
               (1, "2024-03-11 10:00:00", "2024-03-11 10:00:00", "CONCLUIDO", "60.00", "1.00", "59.00")]
    src = golden_sources(spark, charges=charges, withdrawals=[])
    fc = models.volume_forecast(src, dt.date(2024, 3, 17), horizon_days=7).collect()
    monday = [r for r in fc if r.forecast_date == dt.date(2024, 3, 18)][0]
    assert str(monday.cash_in) == "60.00" and monday.expected_charges == pytest.approx(1) and len(fc) == 7


def test_expiry_scores_without_history_and_on_unseen_weekdays(spark):
    row = lambda day, status: (1, f"2024-03-{day:02} 10:00:00", None, status, "10.00", "1.00", "9.00")
    undecided = golden_sources(spark, charges=[row(4, "ATIVA")])
    assert [r.expiry_probability for r in models.expiry_prediction(undecided).collect()] == [models.UNKNOWN_RATE]
    # Decided on Monday and Tuesday, open on Sunday.
    later = golden_sources(spark, charges=[row(4, "CANCELADO"), row(5, "CONCLUIDO"), row(10, "ATIVA")])
    assert all(0 <= r.expiry_probability <= 1 for r in models.expiry_prediction(later).collect())
