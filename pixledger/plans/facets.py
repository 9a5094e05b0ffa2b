"""Values offered by the report screen's selectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.dates import year_range
from pixledger.functions.formatting import month_label
from pixledger.operators.ledger import attach_merchants, join_accounts, transactions, with_ledger
from pixledger.schemas import MERCHANT_STATUSES
from pixledger.sources.tables import Sources


def _ledger_keys(sources: Sources, keys: list[str], **scan) -> DataFrame:
    """Distinct ``keys`` of ledger rows whose merchant exists.

    Balance rows only repeat ledger rows, so they cannot change a set of
    distinct values and are not joined. Distinct keys are reduced per
    merchant before the merchant join.
    """
    tx = transactions(sources, **scan)
    per_merchant = tx.select("merchant_id", *keys).distinct()
    return attach_merchants(per_merchant, sources)


def available_years(sources: Sources) -> DataFrame:
    """Event years with ledger rows; shown newest first."""
    years = _ledger_keys(sources, ["event_date"]).select(F.year("event_date").alias("year"))
    return (years.where(F.col("year").isNotNull()).distinct()
            .select(F.col("year").cast(T.IntegerType()).alias("year")))


def available_months(sources: Sources, year: int, as_of: dt.date) -> DataFrame:
    """Months of ``year`` with ledger rows, labelled, with the preselected one.

    In ``as_of``'s year the month of ``as_of`` is preselected (if listed);
    in any other year the earliest listed month is.
    """
    months = (_ledger_keys(sources, ["event_date"], event=year_range(year))
              .select(F.month("event_date").cast(T.IntegerType()).alias("month"))
              .where(F.col("month").isNotNull()).distinct())
    if year == as_of.year:
        default = F.col("month") == F.lit(as_of.month)
    else:
        # The window sees at most twelve rows, one per month.
        default = F.col("month") == F.min("month").over(Window.partitionBy())
    return months.select("month", month_label("month").alias("label"), default.alias("is_default"))


def available_merchants(sources: Sources, merchant_status: str | None = None) -> DataFrame:
    """Names of merchants with any ledger row, optionally only active or inactive."""
    statuses = (merchant_status,) if merchant_status in MERCHANT_STATUSES else None
    ids = transactions(sources).select("merchant_id").distinct()
    named = attach_merchants(ids, sources, merchant_statuses=statuses)
    return named.where(F.col("merchant_name").isNotNull()).select("merchant_name").distinct()


def available_statuses(sources: Sources) -> DataFrame:
    """Distinct non-null transaction statuses of the ledger, both directions."""
    keys = _ledger_keys(sources, ["status"])
    return keys.where(F.col("status").isNotNull()).select("status").distinct()


def creation_calendar(sources: Sources) -> DataFrame:
    """Creation day, month and year of every ledger transaction.

    Creation dates sit on the ledger row itself (charge creation or
    withdrawal request), so no second query has to be matched to it.
    """
    tx = transactions(sources).select("charge_id", "merchant_id", "direction", "created_date")
    balances = sources.balances.select("merchant_id")
    accounts = sources.merchants.select("merchant_id").join(balances, "merchant_id", "left")
    return join_accounts(tx, accounts).select(
        "charge_id", "merchant_id", "direction", "created_date",
        F.dayofmonth("created_date").alias("created_day"),
        F.month("created_date").alias("created_month"),
        F.year("created_date").alias("created_year"))


AVAILABLE_YEARS_SQL = with_ledger("SELECT DISTINCT year FROM ledger WHERE year IS NOT NULL")

AVAILABLE_MONTHS_SQL = with_ledger("""
SELECT DISTINCT month,
       ['JAN','FEV','MAR','ABR','MAI','JUN','JUL','AGO','SET','OUT','NOV','DEZ'][month] AS label,
       month = 6 AS is_default
FROM ledger WHERE year = 2024 AND month IS NOT NULL
""")

AVAILABLE_MERCHANTS_SQL = with_ledger(
    "SELECT DISTINCT merchant_name FROM ledger WHERE merchant_name IS NOT NULL")

AVAILABLE_STATUSES_SQL = with_ledger(
    "SELECT DISTINCT status FROM ledger WHERE status IS NOT NULL")

CREATION_CALENDAR_SQL = with_ledger("""
SELECT charge_id, merchant_id, direction, created_date,
       CAST(day(created_date) AS INTEGER) AS created_day,
       CAST(month(created_date) AS INTEGER) AS created_month,
       CAST(year(created_date) AS INTEGER) AS created_year
FROM ledger
""")
