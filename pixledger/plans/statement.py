"""The daily account statement and the reports derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.formatting import format_brl, format_date_br
from pixledger.functions.money import safe_average
from pixledger.operators.flows import daily_flows, finish_flows, flow_partials, settled_flows, with_running_balance
from pixledger.operators.ledger import transactions, merchant_view
from pixledger.schemas import BALANCE_SUM, PIX_IN, PIX_OUT, SETTLED_CHARGE, SETTLED_WITHDRAWAL
from pixledger.sources.tables import Sources
from pixledger.operators.numbering import number_rows


def average_sql(total: str, count: str) -> str:
    """Reference SQL of ``total / count`` rounded half up to cents, 0 if count is 0.

    Computed in integer cents so that no binary fraction decides a tie.
    """
    cents = f"CAST({total} * 100 AS HUGEINT)"
    neg = f"CAST(-{total} * 100 AS HUGEINT)"
    return (f"(CASE WHEN {count} = 0 THEN CAST(0 AS DECIMAL(38,2)) "
            f"WHEN {total} >= 0 THEN CAST(({cents} * 2 + {count}) // (2 * {count}) AS DECIMAL(38,0)) * 0.01 "
            f"ELSE -CAST(({neg} * 2 + {count}) // (2 * {count}) AS DECIMAL(38,0)) * 0.01 END)")


def daily_statement(sources: Sources, merchant: str | None = None) -> DataFrame:
    """Full-history statement: settled flows per name and day, running balance.

    A merchant filter keeps only that name; since the balance window is
    partitioned by name, filtering first changes no balance.
    """
    return with_running_balance(daily_flows(sources, merchant))


def _positions(rows: DataFrame) -> DataFrame:
    """Number rows 1, 2, ... by date descending, then name ascending, nulls last."""
    order = [F.col("event_date").desc(), F.col("merchant_name").asc_nulls_last()]
    numbered = number_rows(rows, order)
    return numbered.select(*rows.columns, F.col("position").cast(T.IntegerType()).alias("position"))


def statement_period(sources: Sources, start: dt.date, end: dt.date,
                     merchant: str | None = None) -> DataFrame:
    """Statement rows from ``start`` to ``end`` inclusive, newest first.

    The date filter runs after the balance window, so balances include all
    earlier history.
    """
    full = daily_statement(sources, merchant)
    rows = full.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    # Numbering materializes the sorted period rows once, so the history
    # behind them is aggregated only once.
    return _positions(rows)


# Lines of a rendered statement row: label and the column shown, in order.
STATEMENT_LINES = (
    ("Empresa:", "name"),
    ("Cash-In:", "date"),
    ("Recebido Cash-In", "amount_in"),
    ("Qtd. Cash-In", "count_in"),
    ("Taxa Cash-In", "fee_in"),
    ("Menos a Taxa Cash-In", "net_in"),
    ("Ticket Médio Cash-In", "avg_ticket_in"),
    ("Cash-Out:", "empty"),
    ("Pago Cash-Out", "amount_out"),
    ("Qtd. Cash-Out", "count_out"),
    ("Taxa Cash-Out", "fee_out"),
    ("Mais a Taxa Cash-Out", "net_out"),
    ("Ticket Médio Cash-Out", "avg_ticket_out"),
    ("Saldo Acumulado", "running_balance"),
    ("-" * 20, "rule"),
)


def _line_value(kind: str):
    if kind == "name":
        return F.coalesce(F.col("merchant_name"), F.lit(""))
    if kind == "date":
        return format_date_br("event_date")
    if kind == "empty":
        return F.lit("")
    if kind == "rule":
        return F.lit("-" * 10)
    if kind.startswith("count_"):
        return format_brl(kind, 0)
    return format_brl(kind, 2)


def statement_lines(period: DataFrame) -> DataFrame:
    """Render each statement row as 15 labelled text lines.

    The lines are built as an array of structs and exploded, which stays in
    the JVM and keeps each row's lines in its own task.
    """
    lines = F.array(*[
        F.struct(F.lit(label).alias("label"), _line_value(kind).alias("value"),
                 F.lit(kind == "running_balance").alias("is_balance"))
        for label, kind in STATEMENT_LINES
    ])
    exploded = period.select("merchant_name", "event_date", "position",
                             F.posexplode(lines).alias("pos", "line"))
    return exploded.select(
        "merchant_name", "event_date", "position",
        (F.col("pos") + 1).cast(T.IntegerType()).alias("line_no"),
        F.col("line.label").alias("label"),
        F.col("line.value").alias("value"),
        F.col("line.is_balance").alias("is_balance"),
    )


def statement_merchants(sources: Sources) -> DataFrame:
    """Names with any statement row over all history, whatever the range."""
    tx = transactions(sources, charge_statuses=SETTLED_CHARGE,
                      withdrawal_statuses=SETTLED_WITHDRAWAL)
    ids = tx.select("merchant_id").distinct()
    named = ids.join(merchant_view(sources), "merchant_id", "inner")
    return named.where(F.col("merchant_name").isNotNull()).select("merchant_name").distinct()


def month_end_balances(sources: Sources) -> DataFrame:
    """Closing running balance of each name in each month it was active.

    The balance at a month's last active day is the sum of every earlier
    day's net, so it is a running sum over monthly totals: the window runs
    over one row per name and month (the null-date row first), not per day.
    """
    flows = daily_flows(sources).withColumns({
        "year": F.year("event_date").cast(T.IntegerType()),
        "month": F.month("event_date").cast(T.IntegerType()),
        "_delta": F.col("net_in") - F.col("net_out")})
    monthly = flows.groupBy("merchant_name", "year", "month").agg(
        F.sum("_delta").alias("_delta"), F.max("event_date").alias("last_date"))
    order = (Window.partitionBy("merchant_name")
             .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = monthly.withColumn("running_balance", F.sum("_delta").over(order).cast(BALANCE_SUM))
    return closing.where(F.col("last_date").isNotNull()).select(
        "merchant_name", "year", "month", "last_date", "running_balance")


def negative_balance_days(sources: Sources) -> DataFrame:
    """Statement days whose running balance is below zero."""
    return daily_statement(sources).where(F.col("running_balance") < 0).select(
        "merchant_name", "event_date", "net_in", "net_out", "running_balance")


def _statement_sql(where: str = "") -> str:
    return f"""
WITH tx AS (
    SELECT merchant_id, 'PIX_IN' AS direction, CAST(paid_at AS DATE) AS event_date, amount, fee, net
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT merchant_id, 'PIX_OUT', CAST(requested_at AS DATE), amount, fee, net
    FROM withdrawals WHERE status IN ('executed', 'processing')
), daily AS (
    SELECT m.merchant_name, tx.event_date,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_in,
        COUNT(CASE WHEN direction = 'PIX_IN' THEN 1 END) AS count_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN fee END), 0) AS DECIMAL(28,2)) AS fee_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)) AS net_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_out,
        COUNT(CASE WHEN direction = 'PIX_OUT' THEN 1 END) AS count_out,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN fee END), 0) AS DECIMAL(28,2)) AS fee_out,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2)) AS net_out
    FROM tx JOIN merchants m ON m.merchant_id = tx.merchant_id
    {where}
    GROUP BY m.merchant_name, tx.event_date
), statement AS (
    SELECT merchant_name, event_date, amount_in, count_in, fee_in, net_in,
        CAST({average_sql('amount_in', 'count_in')} AS DECIMAL(38,2)) AS avg_ticket_in,
        amount_out, count_out, fee_out, net_out,
        CAST({average_sql('amount_out', 'count_out')} AS DECIMAL(38,2)) AS avg_ticket_out,
        CAST(SUM(net_in - net_out) OVER (PARTITION BY merchant_name ORDER BY event_date NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
    FROM daily
)
"""


DAILY_STATEMENT_SQL = _statement_sql() + "SELECT * FROM statement"

STATEMENT_PERIOD_SQL = _statement_sql() + """
SELECT *, CAST(row_number() OVER (ORDER BY event_date DESC, merchant_name ASC NULLS LAST) AS INTEGER) AS position
FROM statement WHERE event_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""

STATEMENT_MERCHANTS_SQL = _statement_sql() + """
SELECT DISTINCT merchant_name FROM statement WHERE merchant_name IS NOT NULL
"""

MONTH_END_BALANCES_SQL = _statement_sql() + """
, dated AS (
    SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month
    FROM statement WHERE event_date IS NOT NULL
)
SELECT merchant_name, year, month, MAX(event_date) AS last_date,
       arg_max(running_balance, event_date) AS running_balance
FROM dated GROUP BY merchant_name, year, month
"""

NEGATIVE_BALANCE_DAYS_SQL = _statement_sql() + """
SELECT merchant_name, event_date, net_in, net_out, running_balance
FROM statement WHERE running_balance < 0
"""


def _brl_sql(value: str, digits: int) -> str:
    if digits == 0:
        return f"translate(format('{{:,}}', CAST({value} AS BIGINT)), ',', '.')"
    return f"translate(format('{{:,.{digits}f}}', {value}), ',.', '.,')"


_LINE_SQL = (
    ("Empresa:", "COALESCE(merchant_name, '')", False),
    ("Cash-In:", "strftime(event_date, '%d/%m/%Y')", False),
    ("Recebido Cash-In", _brl_sql("amount_in", 2), False),
    ("Qtd. Cash-In", _brl_sql("count_in", 0), False),
    ("Taxa Cash-In", _brl_sql("fee_in", 2), False),
    ("Menos a Taxa Cash-In", _brl_sql("net_in", 2), False),
    ("Ticket Médio Cash-In", _brl_sql("avg_ticket_in", 2), False),
    ("Cash-Out:", "''", False),
    ("Pago Cash-Out", _brl_sql("amount_out", 2), False),
    ("Qtd. Cash-Out", _brl_sql("count_out", 0), False),
    ("Taxa Cash-Out", _brl_sql("fee_out", 2), False),
    ("Mais a Taxa Cash-Out", _brl_sql("net_out", 2), False),
    ("Ticket Médio Cash-Out", _brl_sql("avg_ticket_out", 2), False),
    ("Saldo Acumulado", _brl_sql("running_balance", 2), True),
    ("-" * 20, "'" + "-" * 10 + "'", False),
)

STATEMENT_LINES_SQL = f"""
WITH period AS ({STATEMENT_PERIOD_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT merchant_name, event_date, position, {n} AS line_no, '{label}' AS label, "
    f"{value} AS value, {str(flag).upper()} AS is_balance FROM period"
    for n, (label, value, flag) in enumerate(_LINE_SQL, start=1))


def _one_side(sources: Sources, side: str) -> DataFrame:
    flows = daily_flows(sources, directions=(PIX_IN if side == "in" else PIX_OUT,))
    count = F.col(f"count_{side}")
    rows = flows.where(count > 0)
    return rows.select(
        "merchant_name", "event_date", F.col(f"amount_{side}").alias("amount"), count.alias("count"),
        F.col(f"fee_{side}").alias("fee"), F.col(f"net_{side}").alias("net"),
        safe_average(f"amount_{side}", f"count_{side}").alias("avg_ticket"))


def daily_cash_in(sources: Sources) -> DataFrame:
    """Settled cash-in per merchant name and payment day, on its own."""
    return _one_side(sources, "in")


def daily_cash_out(sources: Sources) -> DataFrame:
    """Settled cash-out per merchant name and request day, on its own."""
    return _one_side(sources, "out")


def _one_side_sql(side: str) -> str:
    return _statement_sql() + f"""
SELECT merchant_name, event_date, amount_{side} AS amount, count_{side} AS count, fee_{side} AS fee,
       net_{side} AS net, avg_ticket_{side} AS avg_ticket
FROM statement WHERE count_{side} > 0
"""


DAILY_CASH_IN_SQL = _one_side_sql("in")
DAILY_CASH_OUT_SQL = _one_side_sql("out")


def merchant_statement_by_account(sources: Sources) -> DataFrame:
    """The full-history daily statement per merchant account instead of per name.

    Reports merge namesakes; this statement keeps every account apart, for
    reviewing the accounts behind a merged name. Flows are aggregated per
    account and day (partially in every task) before the balance window,
    which then sees one row per day of an account.
    """
    tx = settled_flows(sources)
    per_account = tx.groupBy("merchant_id", "event_date").agg(*flow_partials())
    named = per_account.join(sources.merchants.select("merchant_id", "merchant_name"), "merchant_id")
    return with_running_balance(finish_flows(named), ("merchant_id", "merchant_name"))


MERCHANT_STATEMENT_BY_ACCOUNT_SQL = """
WITH tx AS (
    SELECT merchant_id, 'PIX_IN' AS direction, CAST(paid_at AS DATE) AS event_date, amount, fee, net
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT merchant_id, 'PIX_OUT', CAST(requested_at AS DATE), amount, fee, net
    FROM withdrawals WHERE status IN ('executed', 'processing')
), daily AS (
    SELECT m.merchant_id, m.merchant_name, tx.event_date,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_in,
        COUNT(CASE WHEN direction = 'PIX_IN' THEN 1 END) AS count_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN fee END), 0) AS DECIMAL(28,2)) AS fee_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)) AS net_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_out,
        COUNT(CASE WHEN direction = 'PIX_OUT' THEN 1 END) AS count_out,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN fee END), 0) AS DECIMAL(28,2)) AS fee_out,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2)) AS net_out
    FROM tx JOIN merchants m ON m.merchant_id = tx.merchant_id
    GROUP BY m.merchant_id, m.merchant_name, tx.event_date
)
""" + f"""
SELECT merchant_id, merchant_name, event_date, amount_in, count_in, fee_in, net_in,
       CAST({average_sql('amount_in', 'count_in')} AS DECIMAL(38,2)) AS avg_ticket_in,
       amount_out, count_out, fee_out, net_out,
       CAST({average_sql('amount_out', 'count_out')} AS DECIMAL(38,2)) AS avg_ticket_out,
       CAST(SUM(net_in - net_out) OVER (PARTITION BY merchant_id ORDER BY event_date NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM daily
"""
