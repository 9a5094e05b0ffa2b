"""KPI cards: one-row figures of the report screen.

A card is a predicate on transaction rows, a predicate on merchant
attributes and a set of measures. Cards are computed as conditional
aggregates: transactions are aggregated per merchant account with one column
per card and measure, the per-merchant rows are joined to merchants (and
repeated per balance row), and a final global aggregate applies each card's
merchant predicate. A single card prunes its scan to its own period;
``kpi_cards`` computes every card from one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.money import or_zero, safe_average, zero
from pixledger.operators.filters import Filters
from pixledger.operators.ledger import attach_merchants, transactions, with_ledger
from pixledger.schemas import EXPIRED, MONEY_SUM, OPEN, PIX_IN, SETTLED
from pixledger.sources.tables import Sources
from pixledger.plans.statement import average_sql


@dataclass(frozen=True)
class Card:
    """One KPI card.

    ``fact`` selects transaction rows; ``merchant_status`` and ``by_name``
    say whether the card applies the merchant-status and merchant-name
    filters. ``count_amounts`` counts rows with a non-null amount instead of
    all rows. ``named_sums`` restricts sums to merchants with a name.
    """

    prefix: str
    fact: Column
    sums: tuple[str, ...]
    merchant_status: bool = True
    by_name: bool = True
    count_amounts: bool = False
    named_sums: bool = False


def _settled_month(f: Filters) -> Column:
    start, end = f.event_month()
    d = F.col("event_date")
    return (F.col("status").isin(list(SETTLED)) & (d >= F.lit(start)) & (d < F.lit(end))
            & F.col("direction").isin(list(f.directions())))


def _created_month(f: Filters) -> Column:
    start, end = f.event_month()
    d = F.col("created_date")
    chosen = f.status_choice()
    status_ok = F.col("status").isin(list(chosen)) if chosen is not None else F.col("status").isNotNull()
    return (status_ok & (d >= F.lit(start)) & (d < F.lit(end))
            & F.col("direction").isin(list(f.directions())))


def settled_card(f: Filters) -> Card:
    return Card("settled", _settled_month(f), ("amount", "fee", "net"))


def today_card(f: Filters) -> Card:
    fact = (F.col("status").isin(list(SETTLED)) & (F.col("event_date") == F.lit(f.as_of))
            & (F.col("direction") == PIX_IN))
    return Card("today", fact, ("amount",), named_sums=True)


def created_card(f: Filters) -> Card:
    return Card("created", _created_month(f), ("amount",), count_amounts=True)


def open_card(f: Filters) -> Card:
    return Card("open", _created_month(f) & (F.col("status") == OPEN), ("amount",))


def expired_card(f: Filters) -> Card:
    return Card("expired", _created_month(f) & (F.col("status") == EXPIRED), ("amount",))


def lifetime_card(f: Filters) -> Card:
    fact = F.col("status").isin(list(SETTLED)) & F.col("direction").isin(list(f.directions()))
    return Card("lifetime", fact, ("fee",), merchant_status=False)


def _per_merchant_cards(tx: DataFrame, cards: list[Card], extra: dict[str, Column] | None = None) -> DataFrame:
    partials: dict[str, Column] = {}
    for card in cards:
        counted = F.col("amount") if card.count_amounts else F.lit(1)
        partials[f"{card.prefix}__n"] = F.count(F.when(card.fact, counted))
        for m in card.sums:
            partials[f"{card.prefix}__{m}"] = F.sum(F.when(card.fact, F.col(m)))
    partials.update(extra or {})
    return tx.groupBy("merchant_id").agg(*[c.alias(n) for n, c in partials.items()])


def _figures(rows: DataFrame, cards: list[Card], name_ok: Column, status_ok: Column) -> DataFrame:
    figures = []
    for card in cards:
        keep = name_ok
        if card.merchant_status:
            keep = keep & status_ok
        n = F.coalesce(F.sum(F.when(keep, F.col(f"{card.prefix}__n"))), F.lit(0))
        figures.append(n.cast(T.LongType()).alias(f"{card.prefix}_transactions"))
        for m in card.sums:
            keep_sum = keep & F.col("merchant_name").isNotNull() if card.named_sums else keep
            s = F.coalesce(F.sum(F.when(keep_sum, F.col(f"{card.prefix}__{m}"))), zero())
            figures.append(s.cast(MONEY_SUM).alias(f"{card.prefix}_{m}"))
    return rows.agg(*figures)


def _card_columns(cards: list[Card]) -> list[str]:
    return [f"{c.prefix}__n" for c in cards] + [f"{c.prefix}__{m}" for c in cards for m in c.sums]


def card_figures(tx: DataFrame, sources: Sources, f: Filters, cards: list[Card]) -> DataFrame:
    """One row with ``<prefix>_transactions`` and ``<prefix>_<measure>`` per card."""
    per_merchant = _per_merchant_cards(tx, cards)
    if len(cards) == 1:
        # One card: its merchant filters become filters on the merchants
        # scan, so they are pushed down and shrink the join.
        statuses = f.merchant_statuses() if cards[0].merchant_status else None
        rows = attach_merchants(per_merchant, sources, repeated=_card_columns(cards),
                                name=f.merchant_name, merchant_statuses=statuses)
        return _figures(rows, cards, F.lit(True), F.lit(True))
    rows = attach_merchants(per_merchant, sources, repeated=_card_columns(cards))
    name_ok = F.col("merchant_name") == F.lit(f.merchant_name) if f.merchant_name is not None else F.lit(True)
    status_ok = F.col("merchant_status").isin(list(f.merchant_statuses()))
    return _figures(rows, cards, name_ok, status_ok)


def _one_card(sources: Sources, f: Filters, card: Card, **scan) -> DataFrame:
    tx = transactions(sources, **scan)
    return card_figures(tx, sources, f, [card])


def settled_total(sources: Sources, f: Filters) -> DataFrame:
    """Count and amount of the month's settled transactions."""
    r = _one_card(sources, f, settled_card(f), statuses=SETTLED, event=f.event_month(),
                  directions=f.directions())
    return r.select(F.col("settled_transactions").alias("transactions"),
                    F.col("settled_amount").alias("amount"))


def net_total(sources: Sources, f: Filters) -> DataFrame:
    """Count and stored net of the month's settled transactions."""
    r = _one_card(sources, f, settled_card(f), statuses=SETTLED, event=f.event_month(),
                  directions=f.directions())
    return r.select(F.col("settled_transactions").alias("transactions"),
                    F.col("settled_net").alias("net"))


def fee_total(sources: Sources, f: Filters) -> DataFrame:
    """Count and fees of the month's settled transactions."""
    r = _one_card(sources, f, settled_card(f), statuses=SETTLED, event=f.event_month(),
                  directions=f.directions())
    return r.select(F.col("settled_transactions").alias("transactions"),
                    F.col("settled_fee").alias("fee"))


def average_ticket(sources: Sources, f: Filters) -> DataFrame:
    """Mean settled amount of the month over rows with a non-null amount."""
    card = Card("avg", _settled_month(f), ("amount",), count_amounts=True)
    r = _one_card(sources, f, card, statuses=SETTLED, event=f.event_month(),
                  directions=f.directions())
    return r.select(safe_average("avg_amount", "avg_transactions").alias("average_ticket"),
                    F.col("avg_transactions").alias("amounts"))


def today_cash_in(sources: Sources, f: Filters) -> DataFrame:
    """Count and amount of settled charges paid on ``as_of``."""
    r = _one_card(sources, f, today_card(f), statuses=SETTLED, event_day=f.as_of,
                  directions=(PIX_IN,))
    return r.select(F.col("today_transactions").alias("transactions"),
                    F.col("today_amount").alias("amount"))


def created_total(sources: Sources, f: Filters) -> DataFrame:
    """Count of non-null amounts and amount of everything created in the month."""
    r = _one_card(sources, f, created_card(f), statuses=f.status_choice(), non_null_status=True,
                  created=f.event_month(), directions=f.directions())
    return r.select(F.col("created_transactions").alias("transactions"),
                    F.col("created_amount").alias("amount"))


def open_total(sources: Sources, f: Filters) -> DataFrame:
    """Transactions created in the month whose status is still open."""
    r = _one_card(sources, f, open_card(f), statuses=(OPEN,), created=f.event_month(),
                  directions=f.directions())
    return r.select(F.col("open_transactions").alias("transactions"),
                    F.col("open_amount").alias("amount"))


def expired_total(sources: Sources, f: Filters) -> DataFrame:
    """Transactions created in the month that expired unpaid."""
    r = _one_card(sources, f, expired_card(f), statuses=(EXPIRED,), created=f.event_month(),
                  directions=f.directions())
    return r.select(F.col("expired_transactions").alias("transactions"),
                    F.col("expired_amount").alias("amount"))


def lifetime_fees(sources: Sources, f: Filters) -> DataFrame:
    """Count and fees of settled transactions over all history."""
    r = _one_card(sources, f, lifetime_card(f), statuses=SETTLED, directions=f.directions())
    return r.select(F.col("lifetime_transactions").alias("transactions"),
                    F.col("lifetime_fee").alias("fee"))


def balance_contributions(sources: Sources, merchant: str | None = None) -> DataFrame:
    """One stored balance per merchant name that has settled transactions.

    A name's balance is that of its lowest merchant id; of several balance
    rows the smallest non-null one. Null names form one group.
    """
    settled = transactions(sources, statuses=SETTLED).select("merchant_id").distinct()
    named = attach_merchants(settled, sources, name=merchant)
    lowest = named.groupBy("merchant_name").agg(F.min("merchant_id").alias("merchant_id"))
    smallest = sources.balances.groupBy("merchant_id").agg(F.min("balance").alias("balance"))
    return lowest.join(smallest, "merchant_id", "left")


def total_balance(sources: Sources, f: Filters) -> DataFrame:
    """Sum of stored balances, once per merchant name with settled activity."""
    return balance_contributions(sources, f.merchant_name).agg(
        F.coalesce(F.sum("balance"), zero()).cast(MONEY_SUM).alias("total_balance"),
        F.count(F.lit(1)).alias("names"),
    )


def kpi_cards(sources: Sources, f: Filters) -> DataFrame:
    """Every card for one set of filter choices, from one transaction scan.

    One chain of aggregates: per merchant account (one column per card and a
    flag for settled activity), per merchant name (each card's merchant
    filters applied, plus the lowest account id with settled activity, whose
    stored balance the balance card counts), then one global row.
    """
    cards = [settled_card(f), Card("avg", _settled_month(f), ("amount",), count_amounts=True),
             today_card(f), created_card(f), open_card(f), expired_card(f), lifetime_card(f)]
    settled_any = F.count(F.when(F.col("status").isin(list(SETTLED)), 1))
    per_merchant = _per_merchant_cards(transactions(sources), cards, {"_settled_any": settled_any})
    rows = attach_merchants(per_merchant, sources, repeated=_card_columns(cards))
    name_ok = F.col("merchant_name") == F.lit(f.merchant_name) if f.merchant_name is not None else F.lit(True)
    status_ok = F.col("merchant_status").isin(list(f.merchant_statuses()))

    per_name = []
    for card in cards:
        keep = name_ok & status_ok if card.merchant_status else name_ok
        per_name.append(F.sum(F.when(keep, F.col(f"{card.prefix}__n"))).alias(f"{card.prefix}__n"))
        for m in card.sums:
            keep_sum = keep & F.col("merchant_name").isNotNull() if card.named_sums else keep
            per_name.append(F.sum(F.when(keep_sum, F.col(f"{card.prefix}__{m}"))).alias(f"{card.prefix}__{m}"))
    holder = F.min(F.when((F.col("_settled_any") > 0) & name_ok, F.col("merchant_id")))
    names = rows.groupBy("merchant_name").agg(*per_name, holder.alias("merchant_id"))
    smallest = sources.balances.groupBy("merchant_id").agg(F.min("balance").alias("_balance"))
    names = names.join(smallest, "merchant_id", "left")

    figures = []
    for card in cards:
        n = F.coalesce(F.sum(f"{card.prefix}__n"), F.lit(0)).cast(T.LongType())
        figures.append(n.alias(f"{card.prefix}_transactions"))
        for m in card.sums:
            figures.append(or_zero(F.sum(f"{card.prefix}__{m}")).alias(f"{card.prefix}_{m}"))
    figures.append(or_zero(F.sum("_balance")).alias("total_balance"))
    one = names.agg(*figures)
    return one.select(
        "settled_transactions",
        F.col("settled_amount"),
        F.col("settled_net").alias("net"),
        F.col("settled_fee").alias("fees"),
        safe_average("avg_amount", "avg_transactions").alias("average_ticket"),
        "total_balance",
        "today_transactions", F.col("today_amount"),
        "created_transactions", F.col("created_amount"),
        "open_transactions", F.col("open_amount"),
        "expired_transactions", F.col("expired_amount"),
        "lifetime_transactions", F.col("lifetime_fee").alias("lifetime_fees"),
    )


_MONTH = "year = 2024 AND month = 6"
_CREATED = "created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01'"
_SETTLED = "status IN ('CONCLUIDO', 'CONCLUIDA', 'executed', 'processing')"
_MSTATUS = "merchant_status IN ('ATIVO', 'INATIVO')"

SETTLED_TOTAL_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM ledger WHERE {_SETTLED} AND {_MONTH} AND {_MSTATUS}
""")

NET_TOTAL_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(net), 0) AS DECIMAL(28,2)) AS net
FROM ledger WHERE {_SETTLED} AND {_MONTH} AND {_MSTATUS}
""")

FEE_TOTAL_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(fee), 0) AS DECIMAL(28,2)) AS fee
FROM ledger WHERE {_SETTLED} AND {_MONTH} AND {_MSTATUS}
""")

AVERAGE_TICKET_SQL = with_ledger(f"""
, t AS (
    SELECT SUM(amount) AS s, COUNT(amount) AS n
    FROM ledger WHERE {_SETTLED} AND {_MONTH} AND {_MSTATUS}
)
SELECT CAST({average_sql('s', 'n')} AS DECIMAL(38,2)) AS average_ticket, n AS amounts
FROM t
""")

TODAY_CASH_IN_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions,
       CAST(COALESCE(SUM(CASE WHEN merchant_name IS NOT NULL THEN amount END), 0) AS DECIMAL(28,2)) AS amount
FROM ledger
WHERE direction = 'PIX_IN' AND {_SETTLED} AND event_date = DATE '2024-06-15' AND {_MSTATUS}
""")

CREATED_TOTAL_SQL = with_ledger(f"""
SELECT COUNT(amount) AS transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM ledger WHERE {_CREATED} AND status IS NOT NULL AND {_MSTATUS}
""")

OPEN_TOTAL_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM ledger WHERE {_CREATED} AND status = 'ATIVA' AND {_MSTATUS}
""")

EXPIRED_TOTAL_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM ledger WHERE {_CREATED} AND status = 'CANCELADO' AND {_MSTATUS}
""")

LIFETIME_FEES_SQL = with_ledger(f"""
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(fee), 0) AS DECIMAL(28,2)) AS fee
FROM ledger WHERE {_SETTLED}
""")

TOTAL_BALANCE_SQL = with_ledger(f"""
, names AS (
    SELECT merchant_name, MIN(merchant_id) AS merchant_id FROM ledger WHERE {_SETTLED}
    GROUP BY merchant_name
), bal AS (SELECT merchant_id, MIN(balance) AS balance FROM balances GROUP BY merchant_id)
SELECT CAST(COALESCE(SUM(bal.balance), 0) AS DECIMAL(28,2)) AS total_balance,
       COUNT(*) AS names
FROM names LEFT JOIN bal USING (merchant_id)
""")

KPI_CARDS_SQL = f"""
SELECT s.transactions AS settled_transactions, s.amount AS settled_amount, n.net, f.fee AS fees,
       a.average_ticket, b.total_balance,
       t.transactions AS today_transactions, t.amount AS today_amount,
       c.transactions AS created_transactions, c.amount AS created_amount,
       o.transactions AS open_transactions, o.amount AS open_amount,
       e.transactions AS expired_transactions, e.amount AS expired_amount,
       l.transactions AS lifetime_transactions, l.fee AS lifetime_fees
FROM ({SETTLED_TOTAL_SQL}) s, ({NET_TOTAL_SQL}) n, ({FEE_TOTAL_SQL}) f,
     ({AVERAGE_TICKET_SQL}) a, ({TOTAL_BALANCE_SQL}) b, ({TODAY_CASH_IN_SQL}) t,
     ({CREATED_TOTAL_SQL}) c, ({OPEN_TOTAL_SQL}) o, ({EXPIRED_TOTAL_SQL}) e,
     ({LIFETIME_FEES_SQL}) l
"""
