"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.schemas import AVERAGE, MONEY_SUM


def zero(dtype: T.DecimalType = MONEY_SUM) -> Column:
    return F.lit(Decimal("0.00")).cast(dtype)


def total(c: Column | str, dtype: T.DecimalType = MONEY_SUM) -> Column:
    """Sum that skips nulls and is 0.00 when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), zero(dtype)).cast(dtype)


def or_zero(c: Column | str, dtype: T.DecimalType = MONEY_SUM) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, zero(dtype)).cast(dtype)


def safe_average(amount: Column | str, count: Column | str) -> Column:
    """``amount / count`` rounded half up to cents; 0.00 when count is 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    count = F.col(count) if isinstance(count, str) else count
    ratio = F.try_divide(amount, count.cast(T.DecimalType(20, 0)))
    return F.coalesce(F.round(ratio, 2), zero(AVERAGE)).cast(AVERAGE)
