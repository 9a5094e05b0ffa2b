"""Daily settled flows per merchant name and their running balance.

Cash-in counts charges settled as CONCLUIDO or CONCLUIDA, dated by payment;
cash-out counts withdrawals executed or processing, dated by request. Flows
are aggregated per merchant account and day before the join to merchants,
then per name and day; the running balance is a window over those daily rows
only, so a window partition holds at most one row per day however large the
merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.money import or_zero, safe_average
from pixledger.operators.ledger import merchant_view, transactions
from pixledger.schemas import BALANCE_SUM, PIX_IN, PIX_OUT, SETTLED_CHARGE, SETTLED_WITHDRAWAL
from pixledger.sources.tables import Sources

FLOW_COLUMNS = (
    "merchant_name", "event_date",
    "amount_in", "count_in", "fee_in", "net_in",
    "amount_out", "count_out", "fee_out", "net_out",
)

STATEMENT_COLUMNS = (
    "merchant_name", "event_date",
    "amount_in", "count_in", "fee_in", "net_in", "avg_ticket_in",
    "amount_out", "count_out", "fee_out", "net_out", "avg_ticket_out",
    "running_balance",
)


def settled_flows(sources: Sources, directions: tuple[str, ...] = (PIX_IN, PIX_OUT)) -> DataFrame:
    """Settled cash-in and cash-out rows of the statement."""
    tx = transactions(sources, charge_statuses=SETTLED_CHARGE,
                      withdrawal_statuses=SETTLED_WITHDRAWAL, directions=directions)
    return tx


def flow_partials() -> list:
    """Conditional sums and counts of each direction."""
    is_in = F.col("direction") == PIX_IN
    is_out = F.col("direction") == PIX_OUT
    return [
        F.sum(F.when(is_in, F.col("amount"))).alias("amount_in"),
        F.count(F.when(is_in, F.lit(1))).alias("count_in"),
        F.sum(F.when(is_in, F.col("fee"))).alias("fee_in"),
        F.sum(F.when(is_in, F.col("net"))).alias("net_in"),
        F.sum(F.when(is_out, F.col("amount"))).alias("amount_out"),
        F.count(F.when(is_out, F.lit(1))).alias("count_out"),
        F.sum(F.when(is_out, F.col("fee"))).alias("fee_out"),
        F.sum(F.when(is_out, F.col("net"))).alias("net_out"),
    ]


def merge_partials() -> list:
    """Re-aggregation of :func:`flow_partials` output."""
    out = []
    for side in ("in", "out"):
        for m in ("amount", "fee", "net"):
            out.append(F.sum(f"{m}_{side}").alias(f"{m}_{side}"))
        out.append(F.sum(f"count_{side}").alias(f"count_{side}"))
    return out


def finish_flows(df: DataFrame) -> DataFrame:
    """Zero-fill and type the measures of a flows frame."""
    cols = {}
    for side in ("in", "out"):
        for m in ("amount", "fee", "net"):
            cols[f"{m}_{side}"] = or_zero(f"{m}_{side}")
        cols[f"count_{side}"] = F.coalesce(F.col(f"count_{side}"), F.lit(0)).cast(T.LongType())
    return df.withColumns(cols)


def daily_flows(sources: Sources, merchant: str | None = None,
                directions: tuple[str, ...] = (PIX_IN, PIX_OUT)) -> DataFrame:
    """Per merchant name and day: settled amount, count, fee and net each way.

    Null names form one group and a null date its own row. With
    ``merchant``, only that exact name is kept; the filter is applied to
    merchants before the join.
    """
    tx = settled_flows(sources, directions)
    per_merchant = tx.groupBy("merchant_id", "event_date").agg(*flow_partials())
    merchants = merchant_view(sources, name=merchant).select("merchant_id", "merchant_name")
    named = per_merchant.join(merchants, "merchant_id", "inner")
    # Namesake accounts merge here. The merge aggregates partially before its
    # shuffle, so even a name shared by very many accounts reaches the
    # balance window as one row per day.
    daily = named.groupBy("merchant_name", "event_date").agg(*merge_partials())
    return finish_flows(daily).select(*FLOW_COLUMNS)


def with_running_balance(flows: DataFrame, keys: tuple[str, ...] = ("merchant_name",)) -> DataFrame:
    """Add average tickets and the running balance over all of a key's days.

    The balance sums ``net_in - net_out`` from the first day up to and
    including each day, the null-date row first. ``keys`` name the statement
    owner: the merchant name, or the account id and its name.
    """
    order = (Window.partitionBy(keys[0])
             .orderBy(F.col("event_date").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    delta = F.col("net_in") - F.col("net_out")
    return flows.select(
        *keys, "event_date",
        "amount_in", "count_in", "fee_in", "net_in",
        safe_average("amount_in", "count_in").alias("avg_ticket_in"),
        "amount_out", "count_out", "fee_out", "net_out",
        safe_average("amount_out", "count_out").alias("avg_ticket_out"),
        F.sum(delta).over(order).cast(BALANCE_SUM).alias("running_balance"),
    )
