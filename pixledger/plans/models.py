"""Learned figures: expiry risk of open charges and volume forecasts.

Both train and score on the cluster: features are DataFrame expressions,
the classifier is Spark ML's logistic regression (its gradient is
aggregated across tasks), and the forecast is a set of grouped averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.operators.ledger import transactions
from pixledger.schemas import (ACTIVE, EXPIRED, OPEN, PIX_IN, PIX_OUT, SETTLED_CHARGE,
                               SETTLED_WITHDRAWAL)
from pixledger.sources.tables import Sources

# Weight of the overall expiry rate when smoothing a merchant's own rate:
# a merchant with few decided charges is pulled towards the overall rate.
PRIOR_WEIGHT = 20.0

# Expiry probability where no charge was ever decided.
UNKNOWN_RATE = 0.5

FEATURES = ["log_amount", "amount_missing", "hour_sin", "hour_cos", "has_message",
            "merchant_rate", "merchant_history", "merchant_active"]


def _charge_features(charges: DataFrame, merchant_rates: DataFrame, merchants: DataFrame,
                     overall_rate: float, leave_own_out: bool = False) -> DataFrame:
    hour = F.hour("created_at") + F.minute("created_at") / 60.0
    angle = hour * F.lit(2 * 3.141592653589793 / 24)
    m = merchants.select("merchant_id", (F.col("merchant_status") == ACTIVE).cast("double").alias("_active"))
    df = charges.join(merchant_rates, "merchant_id", "left").join(m, "merchant_id", "left")
    # A training row's own outcome must not be part of its merchant's rate.
    expired = F.coalesce("_expired", F.lit(0.0)) - (F.col("label") if leave_own_out else F.lit(0.0))
    decided = F.coalesce("_decided", F.lit(0.0)) - F.lit(1.0 if leave_own_out else 0.0)
    expired, decided = F.greatest(expired, F.lit(0.0)), F.greatest(decided, F.lit(0.0))
    return df.withColumns({
        "log_amount": F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "amount_missing": F.col("amount").isNull().cast("double"),
        "hour_sin": F.sin(angle), "hour_cos": F.cos(angle),
        "has_message": F.col("payer_message").isNotNull().cast("double"),
        "merchant_rate": (expired + F.lit(PRIOR_WEIGHT * overall_rate)) / (decided + F.lit(PRIOR_WEIGHT)),
        "merchant_history": F.log1p(decided),
        "merchant_active": F.coalesce(F.col("_active"), F.lit(0.0)),
        "weekday": F.weekday("created_at"),
    })


def decided_charges(charges: DataFrame) -> DataFrame:
    """Charges whose outcome is known, labelled 1 when they expired unpaid."""
    s = F.col("status")
    decided = charges.where(s.isin([*SETTLED_CHARGE, EXPIRED]))
    return decided.withColumn("label", (s == EXPIRED).cast("double"))


def merchant_outcomes(labelled: DataFrame) -> DataFrame:
    """Each merchant's number of expired and of decided charges."""
    return labelled.groupBy("merchant_id").agg(F.sum("label").alias("_expired"),
                                               F.count(F.lit(1)).cast("double").alias("_decided"))


def fit_expiry_model(labelled: DataFrame, merchants: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """Train the expiry classifier; returns the model, merchant rates and overall rate."""
    overall = labelled.agg(F.avg("label")).first()[0] or 0.0
    rates = merchant_outcomes(labelled)
    train = _charge_features(labelled, rates, merchants, overall, leave_own_out=True)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*FEATURES, "weekday_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train), rates, overall


def score_charges(model: PipelineModel, charges: DataFrame, rates: DataFrame, merchants: DataFrame,
                  overall: float) -> DataFrame:
    scored = model.transform(_charge_features(charges, rates, merchants, overall))
    return scored.withColumn("expiry_probability", vector_to_array("probability")[1])


def expiry_prediction(sources: Sources) -> DataFrame:
    """Probability that each open charge expires unpaid.

    Learned from charges already settled or expired: amount, time of day,
    weekday, whether the payer wrote a message, and the merchant's smoothed
    past expiry rate, volume and account status. Where nothing was decided yet,
    every charge gets the same even chance.
    """
    labelled = decided_charges(sources.charges)
    open_charges = sources.charges.where(F.col("status") == OPEN)
    if labelled.isEmpty():
        return open_charges.select("charge_id", "merchant_id", "created_at", "amount",
                                   F.lit(UNKNOWN_RATE).alias("expiry_probability"))
    model, rates, overall = fit_expiry_model(labelled, sources.merchants)
    scored = score_charges(model, open_charges, rates, sources.merchants, overall)
    return scored.select("charge_id", "merchant_id", "created_at", "amount", "expiry_probability")


# ---- volume forecast -------------------------------------------------------------


def volume_forecast(sources: Sources, as_of: dt.date, horizon_days: int = 28, half_life_weeks: int = 8) -> DataFrame:
    """Forecast of daily settled cash-in and cash-out per merchant account.

    For each merchant, direction and weekday, the expected number of
    transactions is the weighted mean count on that weekday over all weeks
    from the merchant's first settled transaction to ``as_of`` (idle days
    count as zero); a week's weight halves every ``half_life_weeks``. The
    expected amount is that count times the merchant's median ticket in that
    direction: a median, because rare amounts in the millions would otherwise
    dominate a mean. Forecasts cover the ``horizon_days`` days after ``as_of``
    for every known merchant that ever moved money until then.
    """
    if horizon_days < 1 or half_life_weeks < 1:
        raise ValueError("the horizon and the half-life need at least one day and one week")
    tx = transactions(sources, charge_statuses=SETTLED_CHARGE, withdrawal_statuses=SETTLED_WITHDRAWAL)
    known = tx.where(F.col("event_date") <= F.lit(as_of)).join(sources.merchants.select("merchant_id"), "merchant_id", "left_semi")
    is_in, is_out = F.col("direction") == PIX_IN, F.col("direction") == PIX_OUT
    fade = 0.5 ** (1 / half_life_weeks)
    age = F.floor(F.datediff(F.lit(as_of), "event_date") / 7)
    tickets = known.groupBy("merchant_id").agg(
        F.percentile_approx(F.when(is_in, F.col("amount").cast("double")), 0.5, 1000).alias("in_ticket"),
        F.percentile_approx(F.when(is_out, F.col("amount").cast("double")), 0.5, 1000).alias("out_ticket"),
        ((1 - F.pow(F.lit(fade), F.max(age) + 1)) / (1 - fade)).alias("weeks"))
    weight = F.pow(F.lit(fade), age)
    per_weekday = known.groupBy("merchant_id", F.weekday("event_date").alias("weekday")).agg(
        F.sum(F.when(is_in, weight)).alias("charges"), F.sum(F.when(is_out, weight)).alias("withdrawals"))
    first = as_of + dt.timedelta(days=1)
    last = as_of + dt.timedelta(days=horizon_days)
    # Each active merchant gets its own horizon of dates from a generator.
    days = (per_weekday.select("merchant_id").distinct()
            .withColumn("forecast_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .withColumn("weekday", F.weekday("forecast_date")))
    joined = (days.join(per_weekday, ["merchant_id", "weekday"], "left")
              .join(tickets, "merchant_id", "left")
              .join(sources.merchants.select("merchant_id", "merchant_name"), "merchant_id"))
    charges = F.coalesce(F.col("charges") / F.col("weeks"), F.lit(0.0))
    withdrawals = F.coalesce(F.col("withdrawals") / F.col("weeks"), F.lit(0.0))
    cash_in = charges * F.coalesce("in_ticket", F.lit(0.0))
    cash_out = withdrawals * F.coalesce("out_ticket", F.lit(0.0))
    money = T.DecimalType(18, 2)
    return joined.select(
        "merchant_id", "merchant_name", "forecast_date",
        F.round(cash_in, 2).cast(money).alias("cash_in"), charges.alias("expected_charges"),
        F.round(cash_out, 2).cast(money).alias("cash_out"), withdrawals.alias("expected_withdrawals"),
        F.round(cash_in - cash_out, 2).cast(money).alias("net_flow"))
