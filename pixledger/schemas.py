"""Declared schemas of the source tables and the status vocabularies.

All assumptions about the source systems live here: column names, types and
which raw status values count as settled, open or expired. Statuses are
always compared exactly (case and trailing spaces make different values).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# A sum of money keeps two decimals and gains ten integer digits.
MONEY_SUM = T.DecimalType(28, 2)
AVERAGE = T.DecimalType(38, 2)
BALANCE_SUM = T.DecimalType(38, 2)

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_status", T.StringType()),
])

BALANCES = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("balance", MONEY),
])

CHARGES = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("fee", MONEY),
    T.StructField("net", MONEY),
    T.StructField("txid", T.StringType()),
    T.StructField("payer_message", T.StringType()),
])

WITHDRAWALS = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("fee", MONEY),
    T.StructField("net", MONEY),
])

CHARGE_UPDATES = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("paid_at", T.TimestampNTZType()),
])

# The payout register is kept apart from the ledger's sources.
PAYOUTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("executed_at", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

# Stored balances by date: each holds at the end of its day.
BALANCE_HISTORY = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("as_of_date", T.DateType()),
    T.StructField("balance", MONEY),
])

# Contracted tariffs; a merchant may hold several at once.
FEE_PLANS = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("rate", T.DecimalType(9, 6)),
    T.StructField("fixed_fee", MONEY),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

# What a merchant's net was in a month when it was closed, and what the month learned of earlier ones.
CLOSING = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("charges", T.LongType()),
    T.StructField("net", MONEY_SUM),
    T.StructField("adjusted_charges", T.LongType()),
    T.StructField("adjustment", T.DecimalType(29, 2)),
])

# Withdrawals of the export matched to requests of the payout register.
REPAIRED_WITHDRAWALS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("executed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("fee", MONEY),
    T.StructField("net", MONEY),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "balances": BALANCES,
    "charges": CHARGES,
    "withdrawals": WITHDRAWALS,
    "charge_updates": CHARGE_UPDATES,
}

# Directions of money movement as the ledger tags them.
PIX_IN = "PIX_IN"
PIX_OUT = "PIX_OUT"
DIRECTIONS = (PIX_IN, PIX_OUT)

# Statuses the reports count as settled, whatever the direction of the row.
SETTLED = ("CONCLUIDO", "CONCLUIDA", "executed", "processing")
# The statement counts settled charges and settled withdrawals separately.
SETTLED_CHARGE = ("CONCLUIDO", "CONCLUIDA")
SETTLED_WITHDRAWAL = ("executed", "processing")
# Known charge statuses: settled, open and expired.
OPEN = "ATIVA"
EXPIRED = "CANCELADO"
CHARGE_STATUSES = ("CONCLUIDO", "CONCLUIDA", "ATIVA", "CANCELADO")
# Withdrawals still waiting to be paid out.
WITHDRAWAL_IN_FLIGHT = ("processing", "pending")

# Merchant account statuses the report filters offer.
ACTIVE = "ATIVO"
INACTIVE = "INATIVO"
MERCHANT_STATUSES = (ACTIVE, INACTIVE)

# The ledger: one row per transaction with merchant and stored balance.
LEDGER = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_status", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("fee", MONEY),
    T.StructField("net", MONEY),
    T.StructField("balance", MONEY),
])
LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)
