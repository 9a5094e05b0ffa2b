"""Chart reports: rankings and volumes of settled transactions.

Each report filters the transactions at the scan, aggregates them by
merchant account, attaches merchant attributes and balance-row repetition to
the per-merchant rows, and then groups by the chart's key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.formatting import direction_label, format_currency, share_label
from pixledger.functions.money import total
from pixledger.operators.filters import Filters
from pixledger.operators.ledger import attach_merchants, transactions, with_ledger
from pixledger.schemas import MONEY_SUM, SETTLED
from pixledger.sources.tables import Sources

TOP_K = 5


def settled_by(sources: Sources, f: Filters, keys: list[str], *, period: str = "month") -> DataFrame:
    """Settled amount per merchant and ``keys``, filtered as the charts are.

    ``period`` is ``month`` (event year and month), ``year`` or ``all``.
    Output: ``keys``, merchant_name, amount (sum, possibly null).
    """
    event = {"month": f.event_month(), "year": f.event_year(), "all": None}[period]
    tx = transactions(sources, directions=f.directions(), statuses=SETTLED, event=event)
    tx = tx.withColumns({"day": F.dayofmonth("event_date"), "month": F.month("event_date"),
                         "year": F.year("event_date")})
    per_merchant = tx.groupBy("merchant_id", *keys).agg(F.sum("amount").alias("amount"))
    return attach_merchants(
        per_merchant, sources, repeated=["amount"],
        name=f.merchant_name, merchant_statuses=f.merchant_statuses(),
    )


def top_merchants(sources: Sources, f: Filters, k: int = TOP_K) -> DataFrame:
    """The ``k`` merchant names with the largest settled amount in the month.

    Namesakes merge and null names drop; ties go to the smaller name. Planned
    as a take-ordered of ``k`` rows, so only ``k`` rows per task move.
    """
    by_name = (
        settled_by(sources, f, [])
        .where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name").agg(total("amount").alias("amount"))
    )
    top = by_name.orderBy(F.desc("amount"), F.asc("merchant_name")).limit(k)
    # The window below sees only the k rows kept by the limit.
    order = Window.orderBy(F.desc("amount"), F.asc("merchant_name"))
    return top.select(
        F.row_number().over(order).cast(T.IntegerType()).alias("rank"),
        "merchant_name",
        F.col("amount").cast(MONEY_SUM).alias("amount"),
        format_currency("amount").alias("amount_label"),
    )


def top_merchant_share(sources: Sources, f: Filters, k: int = TOP_K) -> DataFrame:
    """Each of the top ``k`` names as a share of those ``k`` together."""
    top = top_merchants(sources, f, k)
    together = F.sum("amount").over(Window.partitionBy())
    return top.select(
        "rank", "merchant_name",
        F.try_divide(F.col("amount").cast(T.DoubleType()), together.cast(T.DoubleType()))
        .alias("share"),
        share_label("merchant_name").alias("label"),
    )


def daily_volume(sources: Sources, f: Filters) -> DataFrame:
    """Settled amount per day of the chosen month; idle days are absent."""
    rows = settled_by(sources, f, ["day"])
    return rows.groupBy("day").agg(total("amount").alias("amount")).select(
        F.col("day").cast(T.IntegerType()).alias("day"), "amount",
        format_currency("amount").alias("amount_label"),
    )


def monthly_volume(sources: Sources, f: Filters) -> DataFrame:
    """Settled amount per month of the chosen year; idle months are absent."""
    rows = settled_by(sources, f, ["month"], period="year")
    return rows.groupBy("month").agg(total("amount").alias("amount")).select(
        F.col("month").cast(T.IntegerType()).alias("month"), "amount",
        format_currency("amount").alias("amount_label"),
    )


def direction_volume(sources: Sources, f: Filters) -> DataFrame:
    """The year's settled amount, cash-in against cash-out."""
    rows = settled_by(sources, f, ["direction"], period="year")
    return rows.groupBy("direction").agg(total("amount").alias("amount")).select(
        "direction", direction_label("direction").alias("direction_label"), "amount",
        format_currency("amount").alias("amount_label"),
    )


def merchant_monthly_volume(sources: Sources, f: Filters) -> DataFrame:
    """Amount per month and merchant name in the year, with a total per month.

    Any status counts (null included) and the merchant name filter does not
    apply. Month totals include merchants without a name; detail rows do not.
    Both levels come from one aggregation with grouping sets.
    """
    tx = transactions(sources, directions=f.directions(), event=f.event_year())
    per_merchant = (tx.withColumn("month", F.month("event_date"))
                    .groupBy("merchant_id", "month").agg(F.sum("amount").alias("amount")))
    rows = attach_merchants(per_merchant, sources, repeated=["amount"],
                            merchant_statuses=f.merchant_statuses())
    grouped = rows.groupingSets([["month", "merchant_name"], ["month"]], "month", "merchant_name").agg(
        total("amount").alias("amount"),
        F.grouping("merchant_name").alias("g"),
    )
    return grouped.where((F.col("g") == 1) | F.col("merchant_name").isNotNull()).select(
        F.col("month").cast(T.IntegerType()).alias("month"),
        F.when(F.col("g") == 0, F.col("merchant_name")).alias("merchant_name"),
        (F.col("g") == 1).alias("is_total"),
        "amount",
    )


def year_over_year_volume(sources: Sources, year: int, as_of: dt.date) -> DataFrame:
    """Each month of ``year`` against the same month a year earlier.

    Counts as the monthly chart does with default filters; exactly 12 rows.
    """
    f = Filters(year=year, month=1, as_of=as_of)
    tx = transactions(sources, statuses=SETTLED, event=(dt.date(year - 1, 1, 1), dt.date(year + 1, 1, 1)))
    tx = tx.withColumns({"month": F.month("event_date"), "year": F.year("event_date")})
    per_merchant = tx.groupBy("merchant_id", "year", "month").agg(F.sum("amount").alias("amount"))
    rows = attach_merchants(per_merchant, sources, repeated=["amount"],
                            merchant_statuses=f.merchant_statuses())
    monthly = rows.groupBy("month").agg(
        total(F.when(F.col("year") == year, F.col("amount"))).alias("amount_current"),
        total(F.when(F.col("year") == year - 1, F.col("amount"))).alias("amount_previous"),
    )
    calendar = rows.sparkSession.range(1, 13).select(F.col("id").cast(T.IntegerType()).alias("month"))
    zero = F.lit(0).cast(MONEY_SUM)
    # At most twelve monthly rows: broadcast them to the calendar.
    joined = calendar.join(F.broadcast(monthly), "month", "left")
    current = F.coalesce("amount_current", zero).cast(MONEY_SUM)
    previous = F.coalesce("amount_previous", zero).cast(MONEY_SUM)
    return joined.select(
        "month", current.alias("amount_current"), previous.alias("amount_previous"),
        F.when(previous != 0, current.cast("double") / previous.cast("double") - 1).alias("growth"),
    )


def monthly_merchant_rank(sources: Sources, k: int = TOP_K) -> DataFrame:
    """Top ``k`` names by settled amount for every event month of history.

    The rank filter is planned as a window group limit, so each task keeps
    only its ``k`` best rows per month before the final ranking.
    """
    f = Filters(year=0, month=1, as_of=dt.date(1970, 1, 1))
    tx = transactions(sources, statuses=SETTLED)
    tx = tx.withColumns({"month": F.month("event_date"), "year": F.year("event_date")})
    per_merchant = (tx.where(F.col("event_date").isNotNull())
                    .groupBy("merchant_id", "year", "month").agg(F.sum("amount").alias("amount")))
    rows = attach_merchants(per_merchant, sources, repeated=["amount"],
                            merchant_statuses=f.merchant_statuses())
    by_name = (rows.where(F.col("merchant_name").isNotNull())
               .groupBy("year", "month", "merchant_name").agg(total("amount").alias("amount")))
    order = Window.partitionBy("year", "month").orderBy(F.desc("amount"), F.asc("merchant_name"))
    ranked = by_name.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("year").cast(T.IntegerType()).alias("year"),
        F.col("month").cast(T.IntegerType()).alias("month"),
        F.col("rank").cast(T.IntegerType()).alias("rank"),
        "merchant_name", "amount",
    )


def gap_filled_daily_volume(sources: Sources, start: dt.date, end: dt.date) -> DataFrame:
    """Settled count and amount for every calendar day from start to end.

    The calendar is generated with ``sequence`` over the requested range only,
    so its size is bounded by the range, not by the data.
    """
    f = Filters(year=start.year, month=start.month, as_of=start)
    tx = transactions(sources, statuses=SETTLED, event=(start, end + dt.timedelta(days=1)))
    per_merchant = tx.groupBy("merchant_id", "event_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))
    rows = attach_merchants(per_merchant, sources, repeated=["transactions", "amount"],
                            merchant_statuses=f.merchant_statuses())
    daily = rows.groupBy("event_date").agg(
        F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount"))
    spark = rows.sparkSession
    if end < start:  # an empty range has no calendar days
        calendar = spark.createDataFrame([], "event_date date")
    else:
        calendar = spark.range(1).select(
            F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("event_date"))
    # One row per day of the range at most: broadcast to the calendar.
    return calendar.join(F.broadcast(daily), "event_date", "left").select(
        "event_date",
        F.coalesce("transactions", F.lit(0)).cast(T.LongType()).alias("transactions"),
        F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount"),
    )


# Reference SQL for the defaults: year 2024, month 6, both directions, any
# merchant, merchant status active or inactive.
_SETTLED_MONTH = """
    status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')
    AND year = 2024 AND month = 6
    AND merchant_status IN ('ATIVO', 'INATIVO')
"""
_SETTLED_YEAR = """
    status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')
    AND year = 2024
    AND merchant_status IN ('ATIVO', 'INATIVO')
"""


def _label_sql(col: str) -> str:
    return (f"(CASE WHEN {col} < 0 THEN '-' ELSE '' END) || '$' || "
            f"format('{{:,.2f}}', abs({col}))")


TOP_MERCHANTS_SQL = with_ledger(f"""
, ranked AS (
    SELECT merchant_name, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
    FROM ledger WHERE {_SETTLED_MONTH} AND merchant_name IS NOT NULL
    GROUP BY merchant_name
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, merchant_name) AS INTEGER) AS rank,
       merchant_name, amount, {_label_sql('amount')} AS amount_label
FROM ranked ORDER BY amount DESC, merchant_name LIMIT 5
""")

TOP_MERCHANT_SHARE_SQL = f"""
WITH top AS ({TOP_MERCHANTS_SQL})
SELECT rank, merchant_name,
       CASE WHEN SUM(amount) OVER () = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER () AS DOUBLE) END AS share,
       merchant_name || ' - ' || merchant_name AS label
FROM top
"""

DAILY_VOLUME_SQL = with_ledger(f"""
SELECT day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount,
       {_label_sql('CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2))')} AS amount_label
FROM ledger WHERE {_SETTLED_MONTH}
GROUP BY day
""")

MONTHLY_VOLUME_SQL = with_ledger(f"""
SELECT month, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount,
       {_label_sql('CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2))')} AS amount_label
FROM ledger WHERE {_SETTLED_YEAR}
GROUP BY month
""")

DIRECTION_VOLUME_SQL = with_ledger(f"""
SELECT direction,
       CASE direction WHEN 'PIX_IN' THEN 'CASH-IN' WHEN 'PIX_OUT' THEN 'CASH-OUT' END AS direction_label,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount,
       {_label_sql('CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2))')} AS amount_label
FROM ledger WHERE {_SETTLED_YEAR}
GROUP BY direction
""")

MERCHANT_MONTHLY_VOLUME_SQL = with_ledger("""
, kept AS (
    SELECT * FROM ledger
    WHERE year = 2024 AND merchant_status IN ('ATIVO', 'INATIVO')
)
SELECT month, merchant_name, FALSE AS is_total,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM kept WHERE merchant_name IS NOT NULL GROUP BY month, merchant_name
UNION ALL
SELECT month, CAST(NULL AS VARCHAR), TRUE, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2))
FROM kept GROUP BY month
""")

YEAR_OVER_YEAR_VOLUME_SQL = with_ledger("""
, monthly AS (
    SELECT year, month, SUM(amount) AS amount FROM ledger
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')
      AND merchant_status IN ('ATIVO', 'INATIVO') AND year IN (2023, 2024)
    GROUP BY year, month
), cal AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT cal.month,
       CAST(COALESCE(c.amount, 0) AS DECIMAL(28,2)) AS amount_current,
       CAST(COALESCE(p.amount, 0) AS DECIMAL(28,2)) AS amount_previous,
       CASE WHEN COALESCE(p.amount, 0) = 0 THEN NULL
            ELSE CAST(COALESCE(c.amount, 0) AS DOUBLE) / CAST(p.amount AS DOUBLE) - 1 END AS growth
FROM cal
LEFT JOIN monthly c ON c.month = cal.month AND c.year = 2024
LEFT JOIN monthly p ON p.month = cal.month AND p.year = 2023
""")

MONTHLY_MERCHANT_RANK_SQL = with_ledger("""
, by_name AS (
    SELECT year, month, merchant_name, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
    FROM ledger
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')
      AND merchant_status IN ('ATIVO', 'INATIVO')
      AND event_date IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY year, month, merchant_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY amount DESC, merchant_name) AS rank
    FROM by_name
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, merchant_name, amount
FROM ranked WHERE rank <= 5
""")

GAP_FILLED_DAILY_VOLUME_SQL = with_ledger("""
, cal AS (
    SELECT CAST(d AS DATE) AS event_date
    FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) t(d)
), daily AS (
    SELECT event_date, COUNT(*) AS transactions, SUM(amount) AS amount FROM ledger
    WHERE status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')
      AND merchant_status IN ('ATIVO', 'INATIVO')
    GROUP BY event_date
)
SELECT cal.event_date, CAST(COALESCE(transactions, 0) AS BIGINT) AS transactions,
       CAST(COALESCE(amount, 0) AS DECIMAL(28,2)) AS amount
FROM cal LEFT JOIN daily USING (event_date)
""")
