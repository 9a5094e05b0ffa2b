"""Lasting changes and regular intervals in what merchants are paid."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.operators.keys import join_null_safe
from pixledger.schemas import SETTLED_CHARGE

#: Days that a new level must last, and the one before it.
LEAST_DAYS = 28
#: Least distance of two levels, in standard errors of their difference.
LEAST_SCORE = 6.0


def find_shifts(payments: np.ndarray, least_days: int = LEAST_DAYS, least_score: float = LEAST_SCORE) -> list[tuple[int, float]]:
    """Places where the level of a daily series changes, and how clearly.

    The series is cut where the means of both sides differ most, compared with
    the spread within them, and each side is then searched in the same way.
    Square roots keep busy days from weighing more than quiet ones.
    """
    roots = np.sqrt(payments)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (roots, payments))
    found, open_ = [], [(0, len(payments))]
    while open_:
        start, end = open_.pop()
        cuts = np.arange(start + least_days, end - least_days + 1)
        if not len(cuts):
            continue
        left, right = cuts - start, end - cuts
        low, high = sums[cuts] - sums[start], sums[end] - sums[cuts]
        # A spread below that of rare single payments says nothing.
        spread = np.maximum((squares[end] - squares[start] - low**2 / left - high**2 / right) / (end - start - 2), 0.05)
        score = np.abs(high / right - low / left) / np.sqrt(spread * (1 / left + 1 / right))
        best = int(np.argmax(score))
        if score[best] >= least_score:
            found.append((int(cuts[best]), float(score[best])))
            open_ += [(start, int(cuts[best])), (int(cuts[best]), end)]
    return sorted(found)


def volume_shifts(charges: DataFrame, least_days: int = LEAST_DAYS, least_score: float = LEAST_SCORE) -> DataFrame:
    """Days on which a merchant's usual number of settled payments a day changed for good.

    A merchant's days run from its first payment to the last day on which anyone
    was paid. ``payments_before`` and ``payments_after`` are the daily means up
    to the neighbouring shifts. Numbers are judged rather than amounts, in which
    rare payments in the millions would hide everything else. Payments are
    counted per day first, so a task gets one row for each of a merchant's days.
    """
    paid = charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull())
    daily = paid.groupBy("merchant_id", F.to_date("paid_at").alias("day")).agg(F.count(F.lit(1)).alias("payments"))
    numbered = daily.select("merchant_id", F.unix_date("day").alias("day"), "payments")
    last = numbered.agg(F.max("day")).first()[0]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["day"].min()
        series = np.zeros(last - first + 1)
        series[rows["day"] - first] = rows["payments"]
        shifts = find_shifts(series, least_days, least_score)
        cuts = [0, *(at for at, _ in shifts), len(series)]
        means = [series[a:b].mean() for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({"merchant_id": rows["merchant_id"].iloc[0], "day": [int(first) + at for at, _ in shifts], "payments_before": means[:-1],
                             "payments_after": means[1:], "score": [score for _, score in shifts]})

    found = numbered.groupBy("merchant_id").applyInPandas(
        search, "merchant_id long, day int, payments_before double, payments_after double, score double")
    return found.select("merchant_id", F.date_from_unix_date("day").alias("shift_date"), "payments_before", "payments_after", "score")


#: Least evidence of a regular interval: the natural logarithm of one in a million.
LEAST_EVIDENCE = math.log(1e6)
#: Name, days from one payment to the next (none: a calendar month), and days by which it may be early or late.
INTERVALS = (("weekly", 7, 0), ("weekly", 7, 1), ("monthly", None, 0), ("monthly", None, 2))


def recurring_payments(charges: DataFrame, least_share: float = 0.6, least_evidence: float = LEAST_EVIDENCE) -> DataFrame:
    """Equal amounts that a merchant receives week after week or month after month.

    For every day on which an amount was paid, it is looked up whether the same
    amount came again one interval later. ``regular_share`` is the share of days
    for which it did; ``evidence`` compares that with what payments as frequent
    but on random days would give, so that prices paid every day aren't taken
    for subscriptions. Of several intervals the one with most evidence is named.
    """
    paid = charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull() & F.col("amount").isNotNull())
    group = ["merchant_id", "amount"]
    days = paid.groupBy(*group, F.to_date("paid_at").alias("day")).agg(F.count(F.lit(1)).alias("payments"))
    series = days.groupBy(*group).agg(F.count(F.lit(1)).alias("days"), F.sum("payments").alias("payments"), F.min("day").alias("first_day"),
                                      F.max("day").alias("last_day")).where("days > 4")
    # The lookups are rows too: a day counts as met if a payment shares its group with the lookup.
    kept = join_null_safe(days.drop("payments"), series, group)
    sought = []
    for number, (_, step, slack) in enumerate(INTERVALS):
        month_later = F.add_months("day", 1)  # from the last day of a month to the last of the next
        month_later = F.when(F.col("day") == F.last_day("day"), F.last_day(month_later)).otherwise(month_later)
        due = F.date_add("day", step) if step else month_later
        sought += [F.struct(F.lit(number).alias("interval"), F.col("day").alias("since"), F.date_add(due, by).alias("day"), due.alias("due"))
                   for by in range(-slack, slack + 1)]
    lookups = kept.select(*group, "last_day", F.explode(F.array(*sought)).alias("s")).select(*group, "last_day", "s.*").where("due <= last_day")
    hits = join_null_safe(lookups, days.select(*group, "day", F.lit(True).alias("met")), [*group, "day"], "left")
    met = hits.groupBy(*group, "interval", "since").agg(F.max("met").isNotNull().alias("met"))
    shares = met.groupBy(*group, "interval").agg(F.avg(F.col("met").cast("double")).alias("regular_share"), F.count(F.lit(1)).alias("tried"))
    widths = F.array(*(F.lit(2 * slack + 1) for *_, slack in INTERVALS))
    density = F.col("days") / (F.datediff("last_day", "first_day") + 1)
    chance = F.least(1 - F.pow(1 - density, F.get(widths, F.col("interval"))), F.lit(1 - 1e-9))
    share = F.col("regular_share")
    part = lambda a, b: F.when(a > 0, a * F.ln(a / b)).otherwise(0.0)
    judged = join_null_safe(shares, series, group).withColumn("chance", chance).withColumn(
        "evidence", F.when(share > F.col("chance"), F.col("tried") * (part(share, F.col("chance")) + part(1 - share, 1 - F.col("chance")))).otherwise(0.0))
    best = judged.groupBy(*group).agg(F.max_by(F.struct(
        F.get(F.array(*(F.lit(name) for name, *_ in INTERVALS)), F.col("interval")).alias("period"),
        "payments", "first_day", "last_day", "regular_share", "evidence"), F.struct("evidence", -F.col("interval"))).alias("best"))
    return best.select(*group, "best.*").where((F.col("regular_share") >= least_share) & (F.col("evidence") >= least_evidence))
