"""The transaction ledger: charges and withdrawals in one shape.

Cash-in rows come from charges, dated by payment; cash-out rows come from
withdrawals, dated by request. Both carry their creation date too, so reports
by creation period need no second query. Merchants are attached by an inner
join (unknown or null merchants drop) and stored balances by a left join: a
merchant with n balance rows repeats each of its transactions n times.

Reports do not join every transaction to the dimensions. They first aggregate
the filtered transactions by ``merchant_id`` (partial aggregation runs before
the shuffle, so a merchant holding a third of all rows costs one row per
task), then attach merchant attributes and the balance-row multiplicity to
those per-merchant rows, and only then group by merchant name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.dates import wall_clock
from pixledger.schemas import DIRECTIONS, LEDGER_COLUMNS, PIX_IN, PIX_OUT
from pixledger.sources.tables import Sources

TRANSACTION_COLUMNS = (
    "charge_id", "merchant_id", "direction", "status", "event_date", "created_date",
    "amount", "fee", "net",
)

DateRange = tuple[dt.date, dt.date]


def _in_range(ts: Column, bounds: DateRange | None) -> Column | None:
    """``ts`` within the half-open date range, as a raw timestamp predicate."""
    if bounds is None:
        return None
    start, end = bounds
    return (ts >= wall_clock(start)) & (ts < wall_clock(end))


def _status_in(status: Column, statuses: Sequence[str] | None) -> Column | None:
    if statuses is None:
        return None
    return status.isin(list(statuses))


def _where_all(df: DataFrame, *predicates: Column | None) -> DataFrame:
    for p in predicates:
        if p is not None:
            df = df.where(p)
    return df


def cash_in(charges: DataFrame) -> DataFrame:
    """Charges as ledger transactions: direction PIX_IN, dated by payment."""
    return charges.select(
        "charge_id", "merchant_id", F.lit(PIX_IN).alias("direction"), "status",
        F.to_date("paid_at").alias("event_date"),
        F.to_date("created_at").alias("created_date"),
        "amount", "fee", "net",
    )


def cash_out(withdrawals: DataFrame) -> DataFrame:
    """Withdrawals as ledger transactions: direction PIX_OUT, dated by request."""
    requested = F.to_date("requested_at")
    return withdrawals.select(
        F.lit(None).cast(T.LongType()).alias("charge_id"), "merchant_id",
        F.lit(PIX_OUT).alias("direction"), "status",
        requested.alias("event_date"), requested.alias("created_date"),
        "amount", "fee", "net",
    )


def transactions(
    sources: Sources,
    *,
    directions: Iterable[str] = DIRECTIONS,
    statuses: Sequence[str] | None = None,
    charge_statuses: Sequence[str] | None = None,
    withdrawal_statuses: Sequence[str] | None = None,
    non_null_status: bool = False,
    event: DateRange | None = None,
    event_day: dt.date | None = None,
    created: DateRange | None = None,
) -> DataFrame:
    """Union of cash-in and cash-out rows, filtered at the source scans.

    Every predicate is written on the raw source columns of its branch, so
    that Parquet row groups outside a period or status set are skipped.
    """
    directions = tuple(directions)
    if event_day is not None:
        event = (event_day, event_day + dt.timedelta(days=1))
    branches = []
    if PIX_IN in directions:
        c = sources.charges
        c = _where_all(
            c,
            _status_in(c.status, statuses),
            _status_in(c.status, charge_statuses),
            c.status.isNotNull() if non_null_status else None,
            _in_range(c.paid_at, event),
            _in_range(c.created_at, created),
        )
        branches.append(cash_in(c))
    if PIX_OUT in directions:
        w = sources.withdrawals
        w = _where_all(
            w,
            _status_in(w.status, statuses),
            _status_in(w.status, withdrawal_statuses),
            w.status.isNotNull() if non_null_status else None,
            _in_range(w.requested_at, event),
            _in_range(w.requested_at, created),
        )
        branches.append(cash_out(w))
    if not branches:
        raise ValueError("no direction selected")
    result = branches[0]
    for other in branches[1:]:
        result = result.unionByName(other)
    return result


def with_date_parts(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({
        "day": F.dayofmonth(d), "month": F.month(d), "year": F.year(d),
    })


# Tasks that share the transactions of one merchant in a row-by-row join.
MERCHANT_SHARES = 16


def join_accounts(tx: DataFrame, accounts: DataFrame, deal_by: Sequence[str] = ("charge_id", "created_date")) -> DataFrame:
    """Transactions with the columns of their merchant's rows in ``accounts``.

    A busy merchant's transactions are dealt to several shares by the columns
    ``deal_by``, and the far smaller ``accounts`` is repeated for each, so no
    task gets them all.
    """
    dealt = tx.withColumn("_share", F.pmod(F.xxhash64(*deal_by), F.lit(MERCHANT_SHARES)).cast("int"))
    repeated = accounts.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(MERCHANT_SHARES - 1))))
    return dealt.join(repeated, ["merchant_id", "_share"]).drop("_share")


def build_ledger(sources: Sources, **scan) -> DataFrame:
    """One row per transaction with merchant attributes and stored balance.

    Keyword arguments are passed to :func:`transactions` to restrict the scan.
    """
    accounts = sources.merchants.join(sources.balances, "merchant_id", "left")
    return with_date_parts(join_accounts(transactions(sources, **scan), accounts)).select(*LEDGER_COLUMNS)


def merchant_view(
    sources: Sources,
    *,
    name: str | None = None,
    merchant_statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Merchants restricted by exact name and status, when given."""
    m = sources.merchants
    if name is not None:
        m = m.where(F.col("merchant_name") == F.lit(name))
    if merchant_statuses is not None:
        m = m.where(F.col("merchant_status").isin(list(merchant_statuses)))
    return m


def balance_copies(sources: Sources) -> DataFrame:
    """Number of balance rows per merchant: how often the ledger repeats it."""
    return sources.balances.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("copies"))


def attach_merchants(
    per_merchant: DataFrame,
    sources: Sources,
    *,
    repeated: Sequence[str] = (),
    name: str | None = None,
    merchant_statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Join per-merchant aggregates to merchants and repeat them per balance row.

    ``repeated`` names additive measures (sums and counts): each is multiplied
    by the merchant's number of balance rows (one when it has none), exactly
    as if every transaction had been joined to every balance row.
    """
    merchants = merchant_view(sources, name=name, merchant_statuses=merchant_statuses)
    joined = per_merchant.join(merchants, "merchant_id", "inner")
    if not repeated:
        return joined
    joined = joined.join(balance_copies(sources), "merchant_id", "left")
    factor = F.coalesce(F.col("copies"), F.lit(1))
    return joined.withColumns({c: F.col(c) * factor for c in repeated}).drop("copies")


# Reference SQL of the ledger (DuckDB dialect, over tables registered under
# their source names). Other reference queries build on it as a CTE.
LEDGER_SQL = """
WITH tx AS (
    SELECT charge_id, merchant_id, 'PIX_IN' AS direction, status,
           CAST(paid_at AS DATE) AS event_date, CAST(created_at AS DATE) AS created_date,
           amount, fee, net
    FROM charges
    UNION ALL
    SELECT CAST(NULL AS BIGINT), merchant_id, 'PIX_OUT', status,
           CAST(requested_at AS DATE), CAST(requested_at AS DATE), amount, fee, net
    FROM withdrawals
)
SELECT tx.charge_id, tx.merchant_id, m.merchant_name, m.merchant_status, tx.direction,
       tx.status, tx.event_date,
       CAST(day(tx.event_date) AS INTEGER) AS day,
       CAST(month(tx.event_date) AS INTEGER) AS month,
       CAST(year(tx.event_date) AS INTEGER) AS year,
       tx.created_date, tx.amount, tx.fee, tx.net, b.balance
FROM tx
JOIN merchants m ON m.merchant_id = tx.merchant_id
LEFT JOIN balances b ON b.merchant_id = tx.merchant_id
"""


def with_ledger(sql: str) -> str:
    """Prefix a reference query with the ledger as a CTE named ``ledger``."""
    return f"WITH ledger AS ({LEDGER_SQL})\n{sql}"
