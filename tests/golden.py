"""A small hand-made set of source rows with known figures.

Merchants 1 and 4 share a name, 5 has an unlisted status and 6 has no
transactions; merchant 3 has no balance. Charges include one paid the month
after creation, a null amount, an orphan (merchant 99) and a null status.
Withdrawals include two on one day, one in the afternoon of the month's
last day, and one failed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from pixledger.schemas import BALANCES, CHARGES, CHARGE_UPDATES, MERCHANTS, WITHDRAWALS
from pixledger.sources.tables import Sources

AS_OF = dt.date(2024, 3, 15)


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def money(text: str | None) -> Decimal | None:
    return Decimal(text) if text else None


MERCHANT_ROWS = [
    (1, "Alfa", "ATIVO"),
    (2, "Beta", "INATIVO"),
    (3, "Gama", "ATIVO"),
    (4, "Alfa", "ATIVO"),
    (5, "Delta", "SUSPENSO"),
    (6, "Eco", "ATIVO"),
]

BALANCE_ROWS = [(1, "1000.00"), (2, "250.50"), (4, "70.00"), (5, "30.00"), (6, "999.00")]

CHARGE_ROWS = [
    (1, "2024-02-28 10:00:00", "2024-02-28 10:05:00", "CONCLUIDO", "1000.00", "10.00", "990.00"),
    (1, "2024-02-29 23:50:00", "2024-03-01 00:10:00", "CONCLUIDA", "200.00", "2.00", "198.00"),
    (4, "2024-03-15 09:00:00", "2024-03-15 09:01:00", "CONCLUIDO", "300.00", "3.00", "297.00"),
    (2, "2024-03-15 11:00:00", "2024-03-15 11:02:00", "CONCLUIDO", "500.00", "5.00", "495.00"),
    (1, "2024-03-10 08:00:00", None, "ATIVA", "80.00", "0.80", "79.20"),
    (3, "2024-03-11 08:00:00", None, "CANCELADO", "60.00", "0.60", "59.40"),
    (3, "2024-03-12 08:00:00", "2024-03-12 08:01:00", "CONCLUIDO", None, None, None),
    (3, "2024-03-12 09:00:00", "2024-03-12 09:01:00", "CONCLUIDO", "100.00", "1.00", "99.00"),
    (5, "2024-03-05 09:00:00", "2024-03-05 09:01:00", "CONCLUIDO", "40.00", "0.40", "39.60"),
    (99, "2024-03-06 09:00:00", "2024-03-06 09:01:00", "CONCLUIDO", "7000.00", "70.00", "6930.00"),
    (2, "2023-12-31 23:00:00", "2023-12-31 23:59:00", "CONCLUIDO", "1234567.89", "0.89", "1234567.00"),
    (1, "2024-03-13 08:00:00", None, None, "5.00", "0.05", "4.95"),
]

WITHDRAWAL_ROWS = [
    (1, "2024-03-01 12:00:00", "executed", "100.00", "1.00", "101.00"),
    (1, "2024-03-01 18:00:00", "processing", "50.00", "1.00", "51.00"),
    (2, "2024-03-31 15:00:00", "executed", "150.00", "2.00", "152.00"),
    (3, "2024-03-20 10:00:00", "failed", "25.00", "1.00", "26.00"),
]


def golden_sources(spark: SparkSession, *, merchants=None, balances=None, charges=None, withdrawals=None,
                   updates=None) -> Sources:
    """The golden tables as typed DataFrames; any table can be replaced."""
    m = spark.createDataFrame(merchants if merchants is not None else MERCHANT_ROWS, MERCHANTS)
    b = spark.createDataFrame(
        [(i, money(v)) for i, v in (balances if balances is not None else BALANCE_ROWS)], BALANCES)
    c_rows = charges if charges is not None else CHARGE_ROWS
    c = spark.createDataFrame(
        [(1000 + n, mid, ts(cr), ts(pa), st, money(a), money(f), money(ne), f"tx{n:030d}", None)
         for n, (mid, cr, pa, st, a, f, ne) in enumerate(c_rows)], CHARGES)
    w = spark.createDataFrame(
        [(mid, ts(rq), st, money(a), money(f), money(ne))
         for mid, rq, st, a, f, ne in (withdrawals if withdrawals is not None else WITHDRAWAL_ROWS)],
        WITHDRAWALS)
    u = spark.createDataFrame([(cid, ts(at), st, ts(pa)) for cid, at, st, pa in (updates or [])], CHARGE_UPDATES)
    return Sources(merchants=m, balances=b, charges=c, withdrawals=w, charge_updates=u)
