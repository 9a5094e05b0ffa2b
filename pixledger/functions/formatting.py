"""Text renderings of figures, as column expressions evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixledger.schemas import PIX_IN, PIX_OUT

# Month abbreviations shown in the month selector, January to December.
MONTH_LABELS = ("JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ")
# Selectors offer the current month as month 0.
CURRENT_MONTH_LABEL = "MÊS ATUAL"

# Labels of the two directions in charts.
DIRECTION_LABELS = {PIX_IN: "CASH-IN", PIX_OUT: "CASH-OUT"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_currency(amount: Column | str, symbol: str = "$") -> Column:
    """Chart label in US style: ``$1,234.50``; negatives as ``-$5.00``."""
    amount = _col(amount)
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit(symbol), F.format_number(F.abs(amount), 2))


def format_brl(value: Column | str, digits: int = 2) -> Column:
    """Brazilian number text: ``1.234.910,00`` for money, ``1.234`` for counts.

    The value is rounded half up first, then grouped; swapping the separators
    of the US grouping gives the Brazilian one.
    """
    value = _col(value)
    if digits:
        value = F.round(value, digits)
    return F.translate(F.format_number(value, digits), ",.", ".,")


def month_label(month: Column | str) -> Column:
    """``JAN`` ... ``DEZ`` for months 1 to 12, ``MÊS ATUAL`` for 0, the current month; null otherwise."""
    month = _col(month)
    labels = F.array(F.lit(CURRENT_MONTH_LABEL), *[F.lit(m) for m in MONTH_LABELS])
    return F.when(month.between(0, 12), F.get(labels, month))


def direction_label(direction: Column | str) -> Column:
    """``CASH-IN`` for cash-in, ``CASH-OUT`` for cash-out, null otherwise."""
    direction = _col(direction)
    return (F.when(direction == PIX_IN, F.lit(DIRECTION_LABELS[PIX_IN]))
            .when(direction == PIX_OUT, F.lit(DIRECTION_LABELS[PIX_OUT])))


def share_label(name: Column | str) -> Column:
    """Pie-chart label: the merchant name twice, joined by `` - ``."""
    name = _col(name)
    return F.concat(name, F.lit(" - "), name)


def format_date_br(date: Column | str) -> Column:
    """Day-first date text, ``dd/MM/yyyy``."""
    return F.date_format(_col(date), "dd/MM/yyyy")
