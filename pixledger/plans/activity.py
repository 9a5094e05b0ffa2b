"""Operational analytics: merchant activity, latency, aging and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.dates import micros_between, seconds_between, wall_clock
from pixledger.functions.money import total
from pixledger.functions.text import normalize_text, normalized_col
from pixledger.operators.flows import finish_flows, flow_partials
from pixledger.operators.keys import join_null_safe
from pixledger.operators.ledger import transactions
from pixledger.operators.numbering import number_rows
from pixledger.operators.order_stats import kth_smallest
from pixledger.schemas import (ACTIVE, EXPIRED, MONEY_SUM, OPEN, PIX_IN, PIX_OUT, SETTLED_CHARGE,
                               SETTLED_WITHDRAWAL, WITHDRAWAL_IN_FLIGHT)
from pixledger.sources.tables import Sources

INT = T.IntegerType()


def _settled(sources: Sources, **scan) -> DataFrame:
    return transactions(sources, charge_statuses=SETTLED_CHARGE,
                        withdrawal_statuses=SETTLED_WITHDRAWAL, **scan)


def merchant_monthly_summary(sources: Sources) -> DataFrame:
    """Settled cash-in and cash-out per merchant account and month."""
    tx = _settled(sources).where(F.col("event_date").isNotNull())
    tx = tx.withColumns({"year": F.year("event_date").cast(INT), "month": F.month("event_date").cast(INT)})
    per = tx.groupBy("merchant_id", "year", "month").agg(*flow_partials())
    named = per.join(sources.merchants.select("merchant_id", "merchant_name"), "merchant_id")
    return finish_flows(named).select(
        "merchant_id", "merchant_name", "year", "month",
        "amount_in", "count_in", "fee_in", "net_in", "amount_out", "count_out", "fee_out", "net_out")


def monthly_fee_revenue(sources: Sources) -> DataFrame:
    """Fees per month and direction of all settled rows, unknown merchants too."""
    tx = _settled(sources).where(F.col("event_date").isNotNull())
    return tx.groupBy(F.year("event_date").cast(INT).alias("year"),
                      F.month("event_date").cast(INT).alias("month"), "direction").agg(
        F.count(F.lit(1)).alias("transactions"), total("fee").alias("fee"), total("amount").alias("amount"))


def _latency_statistics(rows: DataFrame, start: str, end: str, count: str) -> DataFrame:
    """Exact statistics of the time from ``start`` to ``end`` per merchant and month of ``start``.

    Rows that lack an end or end before they start are left out. The mean is
    taken over exact integer microseconds (summed as decimals), so it does not
    depend on how rows are split across tasks.
    """
    lat = rows.where(F.col(end) >= F.col(start)).select(
        "merchant_id", F.year(start).cast(INT).alias("year"), F.month(start).cast(INT).alias("month"),
        seconds_between(start, end).alias("latency"), micros_between(start, end).alias("latency_micros"))


    keys = ["merchant_id", "year", "month"]
    micros_sum = F.sum(F.col("latency_micros").cast(T.DecimalType(38, 0)))
    mean = (micros_sum / F.count(F.lit(1))).cast(T.DoubleType()) / F.lit(1_000_000.0)
    basic = lat.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count), mean.alias("mean_seconds"),
        F.max("latency").alias("max_seconds"))
    ranks = kth_smallest(lat, keys, "latency", {
        # ceil(n / 2) and ceil(0.95 n) in integer arithmetic.
        "median_seconds": lambda n: F.floor((n + 1) / 2),
        "p95_seconds": lambda n: F.floor((n * 95 + 99) / 100),
    })
    out = join_null_safe(basic, ranks.drop("n"), keys)
    return out.select(*keys, count, "mean_seconds", "median_seconds", "p95_seconds", "max_seconds")


def settlement_latency(sources: Sources) -> DataFrame:
    """Exact time-to-payment statistics per merchant and creation month."""
    settled = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE)))
    return _latency_statistics(settled, "created_at", "paid_at", "paid_charges")


def withdrawal_payout_latency(payouts: DataFrame) -> DataFrame:
    """Exact statistics of the wait for a payout per merchant and month of request."""
    return _latency_statistics(payouts, "requested_at", "executed_at", "paid_requests")


def merchant_retention(sources: Sources) -> DataFrame:
    """Share of each cohort of merchants that received payments in each month after its first.

    A merchant's cohort is the first month in which it was paid. Every cohort
    has a row for each month up to the last one with any payment.
    """
    paid = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("merchant_id").isNotNull()
                                 & F.col("paid_at").isNotNull())
    active = paid.select("merchant_id", F.trunc(F.to_date("paid_at"), "month").alias("activity_month")).distinct()
    firsts = active.groupBy("merchant_id").agg(F.min("activity_month").alias("cohort_month"))
    counts = active.join(firsts, "merchant_id").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("_active"))
    # From here on there is one row per pair of months at most.
    last = active.agg(F.max("activity_month")).first()[0]
    cohorts = counts.where("cohort_month = activity_month").select("cohort_month", F.col("_active").alias("cohort_size"))
    months = F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    calendar = cohorts.withColumn("activity_month", F.explode(months))
    active_merchants = F.coalesce("_active", F.lit(0)).cast("long")
    return calendar.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast(INT).alias("months_since"), "cohort_size",
        active_merchants.alias("active_merchants"), (active_merchants / F.col("cohort_size")).alias("retention"))


AGE_BANDS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90))


def open_charge_aging(sources: Sources, as_of: dt.date) -> DataFrame:
    """Open charges per merchant by age band on ``as_of``."""
    day_after = as_of + dt.timedelta(days=1)
    c = sources.charges.where((F.col("status") == OPEN) & (F.col("created_at") < wall_clock(day_after)))
    age = F.datediff(F.lit(as_of), F.to_date("created_at"))
    band = F.lit("91+")
    for label, lo, hi in reversed(AGE_BANDS):
        band = F.when(age.between(lo, hi), F.lit(label)).otherwise(band)
    return c.groupBy("merchant_id", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("charges"), total("amount").alias("amount"))


def expiry_rate(sources: Sources) -> DataFrame:
    """Share of charges expiring unpaid per merchant and creation month."""
    c = sources.charges
    s = F.col("status")
    agg = c.groupBy("merchant_id", F.year("created_at").cast(INT).alias("year"),
                    F.month("created_at").cast(INT).alias("month")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(s.isin(list(SETTLED_CHARGE)), 1)).alias("settled"),
        F.count(F.when(s == EXPIRED, 1)).alias("expired"),
        F.count(F.when(s == OPEN, 1)).alias("open"))
    decided = F.col("settled") + F.col("expired")
    return agg.withColumn("expiry_rate", F.when(decided > 0, F.col("expired") / decided))


def dormant_merchants(sources: Sources, as_of: dt.date, days: int = 90) -> DataFrame:
    """Active merchants with no settled payment in the ``days`` up to ``as_of``."""
    first = as_of - dt.timedelta(days=days - 1)
    until = as_of + dt.timedelta(days=1)
    paid = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE))
                                 & (F.col("paid_at") < wall_clock(until)))
    last = paid.groupBy("merchant_id").agg(F.max(F.to_date("paid_at")).alias("last_paid_date"))
    active = sources.merchants.where(F.col("merchant_status") == ACTIVE)
    joined = active.join(last, "merchant_id", "left")
    quiet = F.col("last_paid_date").isNull() | (F.col("last_paid_date") < F.lit(first))
    return joined.where(quiet).select("merchant_id", "merchant_name", "last_paid_date")


def merchant_activity_span(sources: Sources) -> DataFrame:
    """First and last activity and active days of each known merchant."""
    stamps = (sources.charges.select("merchant_id", F.col("created_at").alias("at"))
              .unionByName(sources.withdrawals.select("merchant_id", F.col("requested_at").alias("at"))))
    # Distinct days per merchant first: the distinct count then needs no
    # per-merchant set, and a busy merchant is pre-reduced in every task.
    per_day = stamps.groupBy("merchant_id", F.to_date("at").alias("d")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    per = per_day.groupBy("merchant_id").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("active_days"))
    return per.join(sources.merchants.select("merchant_id", "merchant_name"), "merchant_id").select(
        "merchant_id", "merchant_name", "first_seen", "last_seen",
        F.col("transactions").cast(T.LongType()).alias("transactions"), "active_days")


def stuck_withdrawals(sources: Sources, as_of: dt.date, min_days: int = 3) -> DataFrame:
    """Withdrawals still in flight or pending ``min_days`` after the request."""
    latest = as_of - dt.timedelta(days=min_days)
    until = latest + dt.timedelta(days=1)
    w = sources.withdrawals.where(F.col("status").isin(list(WITHDRAWAL_IN_FLIGHT))
                                  & (F.col("requested_at") < wall_clock(until)))
    return w.select("merchant_id", "requested_at", "status", "amount",
                    F.datediff(F.lit(as_of), F.to_date("requested_at")).cast(INT).alias("age_days"))


def inactive_merchant_activity(sources: Sources) -> DataFrame:
    """Settled money movement on merchant accounts that are not active."""
    c = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE))).select(
        "merchant_id", F.lit(PIX_IN).alias("direction"), "amount", F.col("paid_at").alias("at"))
    w = sources.withdrawals.where(F.col("status").isin(list(SETTLED_WITHDRAWAL))).select(
        "merchant_id", F.lit(PIX_OUT).alias("direction"), "amount", F.col("requested_at").alias("at"))
    is_in = F.col("direction") == PIX_IN
    per = c.unionByName(w).groupBy("merchant_id").agg(
        F.count(F.when(is_in, 1)).alias("count_in"), total(F.when(is_in, F.col("amount"))).alias("amount_in"),
        F.count(F.when(~is_in, 1)).alias("count_out"),
        total(F.when(~is_in, F.col("amount"))).alias("amount_out"),
        F.max("at").alias("last_activity"))
    status = F.col("merchant_status")
    inactive = sources.merchants.where(status.isNull() | (status != ACTIVE))
    return inactive.join(per, "merchant_id").select(
        "merchant_id", "merchant_name", "merchant_status", "count_in", "amount_in",
        "count_out", "amount_out", "last_activity")


def large_transactions(sources: Sources, threshold) -> DataFrame:
    """Charges and withdrawals at or above ``threshold``, any status."""
    limit = F.lit(threshold).cast(T.DecimalType(18, 2))
    c = sources.charges.where(F.col("amount") >= limit).select(
        F.lit(PIX_IN).alias("direction"), "charge_id", "merchant_id",
        F.col("created_at").alias("happened_at"), "status", "amount")
    w = sources.withdrawals.where(F.col("amount") >= limit).select(
        F.lit(PIX_OUT).alias("direction"), F.lit(None).cast(T.LongType()).alias("charge_id"), "merchant_id",
        F.col("requested_at").alias("happened_at"), "status", "amount")
    names = sources.merchants.select("merchant_id", "merchant_name")
    return c.unionByName(w).join(names, "merchant_id", "left").select(
        "direction", "charge_id", "merchant_id", "merchant_name", "happened_at", "status", "amount")


def rolling_volume_7d(sources: Sources) -> DataFrame:
    """Trailing seven-day settled cash-in per merchant and payment day.

    Charges are reduced to one row per merchant and day first; the window
    then ranges over at most seven daily rows per output row.
    """
    c = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull())
    daily = c.groupBy("merchant_id", F.to_date("paid_at").alias("event_date")).agg(
        F.sum("amount").alias("a"), F.count(F.lit(1)).alias("n"))
    span = (Window.partitionBy("merchant_id").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0))
    return daily.select(
        "merchant_id", "event_date",
        F.coalesce("a", F.lit(0)).cast(MONEY_SUM).alias("amount_day"),
        F.coalesce(F.sum("a").over(span), F.lit(0)).cast(MONEY_SUM).alias("amount_7d"),
        F.sum("n").over(span).cast(T.LongType()).alias("charges_7d"))


def hourly_profile(sources: Sources) -> DataFrame:
    """Settled cash-in count and amount by hour of payment."""
    c = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull())
    return c.groupBy(F.hour("paid_at").cast(INT).alias("hour")).agg(
        F.count(F.lit(1)).alias("charges"), total("amount").alias("amount"))


def weekday_profile(sources: Sources) -> DataFrame:
    """Settled cash-in and cash-out by weekday, 1 Monday to 7 Sunday."""
    tx = _settled(sources).where(F.col("event_date").isNotNull())
    return tx.groupBy("direction", (F.weekday("event_date") + 1).cast(INT).alias("weekday")).agg(
        F.count(F.lit(1)).alias("transactions"), total("amount").alias("amount"))


def merchant_fee_rate(sources: Sources) -> DataFrame:
    """Effective fee rate of settled cash-in per merchant."""
    c = sources.charges.where(F.col("status").isin(list(SETTLED_CHARGE))
                              & F.col("amount").isNotNull() & F.col("fee").isNotNull())
    agg = c.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("charges"),
                                       total("amount").alias("amount"), total("fee").alias("fee"))
    return agg.withColumn("fee_rate", F.when(F.col("amount") != 0,
                                             F.col("fee").cast("double") / F.col("amount").cast("double")))


def status_transitions(sources: Sources) -> DataFrame:
    """Counts of consecutive status pairs in each charge's change log.

    Distinct change rows are numbered in one global order (charge, then
    change time, status and payment time); a row's predecessor is the row
    numbered one less when it belongs to the same charge. The pairing is an
    equi-join on unique numbers, so a charge with very many changes is
    spread over many tasks instead of sorted in one.
    """
    u = sources.charge_updates.distinct()
    order = [F.col("charge_id"), F.col("changed_at"), F.col("status"), F.col("paid_at").asc_nulls_first()]
    numbered = number_rows(u, order).select("charge_id", "status", "position")
    previous = numbered.select(F.col("charge_id").alias("_prev_charge"), F.col("status").alias("from_status"),
                               (F.col("position") + 1).alias("position"))
    pairs = numbered.join(previous, "position").where(F.col("_prev_charge") == F.col("charge_id"))
    return pairs.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


def namesake_groups(sources: Sources) -> DataFrame:
    """Merchant accounts whose names collide after normalization.

    Accounts are counted per normalized name first, so only names that collide
    gather their ids. Merchant ids are unique, so some raw name is shared by
    two ids exactly when the group has more ids than distinct raw names.
    """
    m = sources.merchants.where(F.col("merchant_name").isNotNull()).select(
        "merchant_id", "merchant_name", normalized_col("merchant_name").alias("normalized_name"))
    counted = m.withColumn("merchants", F.count(F.lit(1)).over(Window.partitionBy("normalized_name")))
    groups = counted.where("merchants >= 2").groupBy("normalized_name", "merchants").agg(
        F.sort_array(F.collect_list("merchant_id")).alias("merchant_ids"),
        F.sort_array(F.collect_set("merchant_name")).alias("names"))
    return groups.select(
        "normalized_name", "merchants", "merchant_ids", "names",
        (F.col("merchants") > F.size("names")).alias("exact_namesakes"))


def message_search(sources: Sources, term: str) -> DataFrame:
    """Charges whose payer message contains ``term``, ignoring case, accents and spacing."""
    needle = normalize_text(term) or ""
    c = sources.charges.where(F.col("payer_message").isNotNull())
    if not needle:
        return c.where(F.lit(False)).select("charge_id", "merchant_id", "created_at", "status", "payer_message")
    hits = c.where(normalized_col("payer_message").contains(F.lit(needle)))
    return hits.select("charge_id", "merchant_id", "created_at", "status", "payer_message")


MERCHANT_MONTHLY_SUMMARY_SQL = """
WITH tx AS (
    SELECT merchant_id, 'PIX_IN' AS direction, CAST(paid_at AS DATE) AS d, amount, fee, net
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT merchant_id, 'PIX_OUT', CAST(requested_at AS DATE), amount, fee, net
    FROM withdrawals WHERE status IN ('executed', 'processing')
)
SELECT m.merchant_id, m.merchant_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_in,
    COUNT(CASE WHEN direction = 'PIX_IN' THEN 1 END) AS count_in,
    CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN fee END), 0) AS DECIMAL(28,2)) AS fee_in,
    CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)) AS net_in,
    CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_out,
    COUNT(CASE WHEN direction = 'PIX_OUT' THEN 1 END) AS count_out,
    CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN fee END), 0) AS DECIMAL(28,2)) AS fee_out,
    CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2)) AS net_out
FROM tx JOIN merchants m USING (merchant_id)
WHERE d IS NOT NULL
GROUP BY m.merchant_id, m.merchant_name, year(d), month(d)
"""

MONTHLY_FEE_REVENUE_SQL = """
WITH tx AS (
    SELECT 'PIX_IN' AS direction, CAST(paid_at AS DATE) AS d, amount, fee
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT 'PIX_OUT', CAST(requested_at AS DATE), amount, fee
    FROM withdrawals WHERE status IN ('executed', 'processing')
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, direction,
       COUNT(*) AS transactions, CAST(COALESCE(SUM(fee), 0) AS DECIMAL(28,2)) AS fee,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM tx WHERE d IS NOT NULL GROUP BY ALL
"""

SETTLEMENT_LATENCY_SQL = """
WITH lat AS (
    SELECT merchant_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
           CAST(epoch_us(paid_at) - epoch_us(created_at) AS DOUBLE) / 1000000.0 AS latency
    FROM charges
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL AND paid_at >= created_at
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, year, month ORDER BY latency) AS pos,
           COUNT(*) OVER (PARTITION BY merchant_id, year, month) AS n
    FROM lat
)
SELECT merchant_id, year, month, COUNT(*) AS paid_charges, AVG(latency) AS mean_seconds,
       MAX(CASE WHEN pos = (n + 1) // 2 THEN latency END) AS median_seconds,
       MAX(CASE WHEN pos = (n * 95 + 99) // 100 THEN latency END) AS p95_seconds,
       MAX(latency) AS max_seconds
FROM ranked GROUP BY merchant_id, year, month
"""

WITHDRAWAL_PAYOUT_LATENCY_SQL = (
    SETTLEMENT_LATENCY_SQL.replace("FROM charges", "FROM payouts").replace("status IN ('CONCLUIDO', 'CONCLUIDA') AND ", "")
    .replace("created_at", "requested_at").replace("paid_at", "executed_at").replace("paid_charges", "paid_requests"))

MERCHANT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT merchant_id, CAST(date_trunc('month', paid_at) AS DATE) AS activity_month
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND merchant_id IS NOT NULL AND paid_at IS NOT NULL
), firsts AS (
    SELECT merchant_id, MIN(activity_month) AS cohort_month FROM active GROUP BY merchant_id
), cohorts AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month
), calendar AS (
    SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
        CAST(cohort_month AS TIMESTAMP), (SELECT CAST(MAX(activity_month) AS TIMESTAMP) FROM active), INTERVAL 1 MONTH)) AS DATE) AS activity_month
    FROM cohorts
)
SELECT c.cohort_month, c.activity_month, CAST(date_diff('month', c.cohort_month, c.activity_month) AS INTEGER) AS months_since,
       c.cohort_size, COUNT(a.merchant_id) AS active_merchants, COUNT(a.merchant_id) / CAST(c.cohort_size AS DOUBLE) AS retention
FROM calendar c LEFT JOIN (SELECT * FROM active JOIN firsts USING (merchant_id)) a
     ON a.cohort_month = c.cohort_month AND a.activity_month = c.activity_month
GROUP BY c.cohort_month, c.activity_month, c.cohort_size
"""

OPEN_CHARGE_AGING_SQL = """
WITH aged AS (
    SELECT merchant_id, amount, DATE '2024-06-15' - CAST(created_at AS DATE) AS age
    FROM charges WHERE status = 'ATIVA' AND CAST(created_at AS DATE) <= DATE '2024-06-15'
)
SELECT merchant_id,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       COUNT(*) AS charges, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM aged GROUP BY ALL
"""

EXPIRY_RATE_SQL = """
SELECT merchant_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(*) AS created,
       COUNT(CASE WHEN status IN ('CONCLUIDO', 'CONCLUIDA') THEN 1 END) AS settled,
       COUNT(CASE WHEN status = 'CANCELADO' THEN 1 END) AS expired,
       COUNT(CASE WHEN status = 'ATIVA' THEN 1 END) AS open,
       CASE WHEN COUNT(CASE WHEN status IN ('CONCLUIDO', 'CONCLUIDA', 'CANCELADO') THEN 1 END) = 0 THEN NULL
            ELSE COUNT(CASE WHEN status = 'CANCELADO' THEN 1 END)
                 / COUNT(CASE WHEN status IN ('CONCLUIDO', 'CONCLUIDA', 'CANCELADO') THEN 1 END) END AS expiry_rate
FROM charges GROUP BY ALL
"""

DORMANT_MERCHANTS_SQL = """
WITH paid AS (
    SELECT merchant_id, MAX(CAST(paid_at AS DATE)) AS last_paid_date FROM charges
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND CAST(paid_at AS DATE) <= DATE '2024-06-15'
    GROUP BY merchant_id
)
SELECT m.merchant_id, m.merchant_name, paid.last_paid_date
FROM merchants m LEFT JOIN paid USING (merchant_id)
WHERE m.merchant_status = 'ATIVO'
  AND (paid.last_paid_date IS NULL OR paid.last_paid_date < DATE '2024-06-15' - INTERVAL 89 DAY)
"""

MERCHANT_ACTIVITY_SPAN_SQL = """
WITH s AS (
    SELECT merchant_id, created_at AS ts FROM charges
    UNION ALL SELECT merchant_id, requested_at FROM withdrawals
)
SELECT m.merchant_id, m.merchant_name, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
       COUNT(*) AS transactions, COUNT(DISTINCT CAST(ts AS DATE)) AS active_days
FROM s JOIN merchants m USING (merchant_id) GROUP BY m.merchant_id, m.merchant_name
"""

STUCK_WITHDRAWALS_SQL = """
SELECT merchant_id, requested_at, status, amount,
       CAST(DATE '2024-06-15' - CAST(requested_at AS DATE) AS INTEGER) AS age_days
FROM withdrawals
WHERE status IN ('processing', 'pending') AND CAST(requested_at AS DATE) <= DATE '2024-06-12'
"""

INACTIVE_MERCHANT_ACTIVITY_SQL = """
WITH tx AS (
    SELECT merchant_id, 'PIX_IN' AS direction, amount, paid_at AS ts FROM charges
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL SELECT merchant_id, 'PIX_OUT', amount, requested_at FROM withdrawals
    WHERE status IN ('executed', 'processing')
)
SELECT m.merchant_id, m.merchant_name, m.merchant_status,
       COUNT(CASE WHEN direction = 'PIX_IN' THEN 1 END) AS count_in,
       CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_in,
       COUNT(CASE WHEN direction = 'PIX_OUT' THEN 1 END) AS count_out,
       CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_out,
       MAX(ts) AS last_activity
FROM tx JOIN merchants m USING (merchant_id)
WHERE m.merchant_status IS NULL OR m.merchant_status <> 'ATIVO'
GROUP BY m.merchant_id, m.merchant_name, m.merchant_status
"""

LARGE_TRANSACTIONS_SQL = """
WITH tx AS (
    SELECT 'PIX_IN' AS direction, charge_id, merchant_id, created_at AS happened_at, status, amount
    FROM charges WHERE amount >= 50000.00
    UNION ALL
    SELECT 'PIX_OUT', CAST(NULL AS BIGINT), merchant_id, requested_at, status, amount
    FROM withdrawals WHERE amount >= 50000.00
)
SELECT direction, charge_id, tx.merchant_id, m.merchant_name, happened_at, status, amount
FROM tx LEFT JOIN merchants m ON m.merchant_id = tx.merchant_id
"""

ROLLING_VOLUME_7D_SQL = """
WITH daily AS (
    SELECT merchant_id, CAST(paid_at AS DATE) AS event_date, SUM(amount) AS a, COUNT(*) AS n
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_id, event_date, CAST(COALESCE(a, 0) AS DECIMAL(28,2)) AS amount_day,
       CAST(COALESCE(SUM(a) OVER w, 0) AS DECIMAL(28,2)) AS amount_7d,
       CAST(SUM(n) OVER w AS BIGINT) AS charges_7d
FROM daily
WINDOW w AS (PARTITION BY merchant_id ORDER BY event_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(hour(paid_at) AS INTEGER) AS hour, COUNT(*) AS charges,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = """
WITH tx AS (
    SELECT 'PIX_IN' AS direction, CAST(paid_at AS DATE) AS d, amount FROM charges
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL
    UNION ALL SELECT 'PIX_OUT', CAST(requested_at AS DATE), amount FROM withdrawals
    WHERE status IN ('executed', 'processing')
)
SELECT direction, CAST(isodow(d) AS INTEGER) AS weekday, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM tx WHERE d IS NOT NULL GROUP BY ALL
"""

MERCHANT_FEE_RATE_SQL = """
SELECT merchant_id, COUNT(*) AS charges,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, CAST(SUM(fee) AS DECIMAL(28,2)) AS fee,
       CASE WHEN SUM(amount) = 0 THEN NULL ELSE CAST(SUM(fee) AS DOUBLE) / CAST(SUM(amount) AS DOUBLE) END AS fee_rate
FROM charges
WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND amount IS NOT NULL AND fee IS NOT NULL
GROUP BY merchant_id
"""

STATUS_TRANSITIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM charge_updates),
o AS (
    SELECT status AS to_status,
           lag(status) OVER (PARTITION BY charge_id ORDER BY changed_at, status, paid_at NULLS FIRST) AS from_status
    FROM u
)
SELECT from_status, to_status, COUNT(*) AS transitions FROM o WHERE from_status IS NOT NULL GROUP BY ALL
"""

# Text normalization in DuckDB: strip_accents stands in for the canonical
# decomposition without combining marks; both agree on the source tables.
_NORMALIZED_SQL = r"trim(regexp_replace(lower(strip_accents({})), '\s+', ' ', 'g'))"

NAMESAKE_GROUPS_SQL = f"""
WITH m AS (
    SELECT merchant_id, merchant_name, {_NORMALIZED_SQL.format('merchant_name')} AS normalized_name
    FROM merchants WHERE merchant_name IS NOT NULL
)
SELECT normalized_name, COUNT(*) AS merchants, list_sort(list(merchant_id)) AS merchant_ids,
       list_sort(list(DISTINCT merchant_name)) AS names,
       COUNT(*) > COUNT(DISTINCT merchant_name) AS exact_namesakes
FROM m GROUP BY normalized_name HAVING COUNT(*) >= 2
"""

MESSAGE_SEARCH_SQL = f"""
SELECT charge_id, merchant_id, created_at, status, payer_message FROM charges
WHERE payer_message IS NOT NULL AND contains({_NORMALIZED_SQL.format('payer_message')}, 'pedido')
"""
