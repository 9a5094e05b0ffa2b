"""Streaming versions of the settled-flow figures.

Every job reads its facts as streams (new Parquet files landing in a folder),
joins static dimension tables where the figure needs them, and keeps its
aggregate in checkpointed state. Results go to a keyed table (see
``keyed_table``) through ``foreachBatch``. No watermark is used unless the
job says so: late rows, however old, update their own key and nothing is
dropped; state then holds one row per key.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pixledger.functions.dates import seconds_between, wall_clock
from pixledger.functions.money import or_zero
from pixledger.operators.flows import FLOW_COLUMNS
from pixledger.operators.ledger import join_accounts
from pixledger.schemas import (MERCHANT_STATUSES, MONEY, MONEY_SUM, PAYOUTS, PIX_IN, PIX_OUT, SETTLED, SETTLED_CHARGE,
                               SETTLED_WITHDRAWAL, SOURCE_SCHEMAS)
from pixledger.streaming.keyed_table import batch_writer, read_latest


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: the folder itself, or a pattern for one file.

    File streams watch folders or glob patterns. A table stored as a single
    file is watched through a pattern that matches exactly that file.
    """
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(glob.escape(head), glob.escape(name[:-1]) + f"[{name[-1]}]")
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream of a source table under its declared schema."""
    reader = spark.readStream.schema(PAYOUTS if table == "payouts" else SOURCE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(path))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(agg: DataFrame, name: str, checkpoint: str, table: str, keys: Sequence[str], trigger: dict,
           mode: str = "update") -> StreamingQuery:
    """Start a stream into a keyed table, with its state on disk unless the session names another store."""
    conf = agg.sparkSession.conf
    chosen = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, chosen or ROCKSDB)
    try:  # a started stream keeps a copy of the session's settings
        return (agg.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(batch_writer(table, keys)).trigger(**trigger).start())
    finally:
        if chosen is None:
            conf.unset(STATE_STORE)


# ---- settled flows per merchant name and day --------------------------------

FLOWS_KEYS = ["merchant_name", "event_date"]
FLOWS_SCHEMA = T.StructType([
    T.StructField("merchant_name", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("amount_in", MONEY_SUM), T.StructField("count_in", T.LongType()),
    T.StructField("fee_in", MONEY_SUM), T.StructField("net_in", MONEY_SUM),
    T.StructField("amount_out", MONEY_SUM), T.StructField("count_out", T.LongType()),
    T.StructField("fee_out", MONEY_SUM), T.StructField("net_out", MONEY_SUM),
])


def settled_flow_rows(charges: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Settled cash-in and cash-out stream rows in one shape."""
    c = charges.where(F.col("status").isin(list(SETTLED_CHARGE))).select(
        "merchant_id", F.lit(PIX_IN).alias("direction"), F.to_date("paid_at").alias("event_date"),
        "amount", "fee", "net")
    w = withdrawals.where(F.col("status").isin(list(SETTLED_WITHDRAWAL))).select(
        "merchant_id", F.lit(PIX_OUT).alias("direction"), F.to_date("requested_at").alias("event_date"),
        "amount", "fee", "net")
    return c.unionByName(w)


def daily_flows_stream(charges: DataFrame, withdrawals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Streaming aggregate of settled flows per merchant name and day."""
    rows = join_accounts(settled_flow_rows(charges, withdrawals), merchants.select("merchant_id", "merchant_name"),
                         deal_by=("event_date", "amount", "net"))
    is_in, is_out = F.col("direction") == PIX_IN, F.col("direction") == PIX_OUT
    agg = rows.groupBy("merchant_name", "event_date").agg(
        F.sum(F.when(is_in, F.col("amount"))).alias("amount_in"),
        F.count(F.when(is_in, 1)).alias("count_in"),
        F.sum(F.when(is_in, F.col("fee"))).alias("fee_in"),
        F.sum(F.when(is_in, F.col("net"))).alias("net_in"),
        F.sum(F.when(is_out, F.col("amount"))).alias("amount_out"),
        F.count(F.when(is_out, 1)).alias("count_out"),
        F.sum(F.when(is_out, F.col("fee"))).alias("fee_out"),
        F.sum(F.when(is_out, F.col("net"))).alias("net_out"))
    return agg.select("merchant_name", "event_date",
                      *[or_zero(c).alias(c) if not c.startswith("count") else F.col(c)
                        for c in FLOW_COLUMNS[2:]])


def start_daily_flows(charges: DataFrame, withdrawals: DataFrame, merchants: DataFrame,
                      checkpoint: str, table: str, trigger: dict) -> StreamingQuery:
    return _start(daily_flows_stream(charges, withdrawals, merchants), "daily_flows", checkpoint, table, FLOWS_KEYS, trigger)


def read_daily_flows(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, FLOWS_KEYS, FLOWS_SCHEMA)


# ---- current status per charge ----------------------------------------------

STATUS_KEYS = ["charge_id"]
STATUS_SCHEMA = T.StructType([
    T.StructField("charge_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("paid_at", T.TimestampNTZType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("changes", T.LongType()),
])


def charge_status_stream(updates: DataFrame) -> DataFrame:
    """Latest change per charge and the number of change rows, as state.

    The winner is the maximum of (changed_at, status, paid_at), so a change
    arriving late never overwrites a newer one.
    """
    winner = F.max(F.struct("changed_at", "status", "paid_at"))
    agg = updates.groupBy("charge_id").agg(winner.alias("w"), F.count(F.lit(1)).alias("changes"))
    return agg.select("charge_id", F.col("w.status").alias("status"), F.col("w.paid_at").alias("paid_at"),
                      F.col("w.changed_at").alias("changed_at"), "changes")


def start_charge_status(updates: DataFrame, checkpoint: str, table: str, trigger: dict) -> StreamingQuery:
    return _start(charge_status_stream(updates), "charge_status", checkpoint, table, STATUS_KEYS, trigger)


def read_charge_status(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, STATUS_KEYS, STATUS_SCHEMA)


# ---- today's settled cash-in ---------------------------------------------------

TODAY_KEYS = []
TODAY_SCHEMA = T.StructType([
    T.StructField("transactions", T.LongType()), T.StructField("amount", MONEY_SUM),
])


def today_cash_in_stream(charges: DataFrame, merchants: DataFrame, balances: DataFrame, as_of: dt.date,
                         merchant_name: str | None = None, merchant_status: str | None = None) -> DataFrame:
    """Running count and amount of settled charges paid on ``as_of``.

    Each charge counts once per balance row of its merchant, as in the
    ledger; the amount covers merchants with a name only.
    """
    nxt = as_of + dt.timedelta(days=1)
    kept = charges.where(F.col("status").isin(list(SETTLED)) & (F.col("paid_at") >= wall_clock(as_of))
                         & (F.col("paid_at") < wall_clock(nxt)))
    m = merchants.where(F.col("merchant_status").isin(
        [merchant_status] if merchant_status in MERCHANT_STATUSES else list(MERCHANT_STATUSES)))
    if merchant_name is not None:
        m = m.where(F.col("merchant_name") == F.lit(merchant_name))
    copies = balances.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("copies"))
    accounts = m.join(copies, "merchant_id", "left").select(
        "merchant_id", "merchant_name", F.coalesce("copies", F.lit(1)).alias("copies"))
    rows = join_accounts(kept, accounts, deal_by=("charge_id",))
    agg = rows.agg(
        F.sum("copies").alias("transactions"),
        F.sum(F.when(F.col("merchant_name").isNotNull(), F.col("amount") * F.col("copies"))).alias("amount"))
    return agg.select(F.coalesce("transactions", F.lit(0)).cast(T.LongType()).alias("transactions"),
                      or_zero("amount").alias("amount"))


def start_today_cash_in(charges: DataFrame, merchants: DataFrame, balances: DataFrame, as_of: dt.date,
                        checkpoint: str, table: str, trigger: dict, **choices) -> StreamingQuery:
    agg = today_cash_in_stream(charges, merchants, balances, as_of, **choices)
    return _start(agg, "today_cash_in", checkpoint, table, TODAY_KEYS, trigger, mode="complete")


def read_today_cash_in(spark: SparkSession, table: str) -> DataFrame:
    # A stream that has seen no rows yet still reports one row of zeros.
    return read_latest(spark, table, TODAY_KEYS, TODAY_SCHEMA).agg(
        F.coalesce(F.max("transactions"), F.lit(0)).cast(T.LongType()).alias("transactions"), F.max("amount").alias("amount")
    ).select("transactions", or_zero("amount").alias("amount"))


# ---- hourly settled cash-in ------------------------------------------------------

HOURLY_KEYS = ["window_start"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("charges", T.LongType()),
    T.StructField("amount", MONEY_SUM),
])


def _settled_paid(charges: DataFrame) -> DataFrame:
    return charges.where(F.col("status").isin(list(SETTLED_CHARGE)) & F.col("paid_at").isNotNull())


def hourly_volume_stream(charges: DataFrame) -> DataFrame:
    """Settled cash-in per clock hour of payment; every late row counts."""
    # Put together from its parts: truncation would go through the session's time zone and its clock changes.
    paid = F.col("paid_at")
    hour = F.make_timestamp_ntz(F.year(paid), F.month(paid), F.day(paid), F.hour(paid), F.lit(0), F.lit(0))
    agg = _settled_paid(charges).groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("amount"))
    return agg.select("window_start", "charges", or_zero("amount").alias("amount"))


def start_hourly_volume(charges: DataFrame, checkpoint: str, table: str, trigger: dict) -> StreamingQuery:
    return _start(hourly_volume_stream(charges), "hourly_volume", checkpoint, table, HOURLY_KEYS, trigger)


def read_hourly_volume(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, HOURLY_KEYS, HOURLY_SCHEMA)


def hourly_volume_watermarked(charges: DataFrame, allowed_lateness: str = "2 hours") -> DataFrame:
    """Hourly settled cash-in with bounded state.

    An hour closes once the latest payment time seen passes its end by
    ``allowed_lateness``; it is then emitted once and its state dropped.
    Rows for a closed hour are ignored. Watermarks work on zoned timestamps,
    so each wall-clock payment time is carried over as the instant with the
    same microseconds since 1970 (as if it were UTC) and the window start
    carried back the same way: no time zone, session or process, shifts an
    hour.
    """
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    paid = _settled_paid(charges).withColumn(
        "paid_ts", F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {epoch}, paid_at)")))
    agg = (paid.withWatermark("paid_ts", allowed_lateness)
           .groupBy(F.window("paid_ts", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("amount")))
    start = F.expr(f"timestampadd(MICROSECOND, unix_micros(w.start), {epoch})")
    return agg.select(start.alias("window_start"), "charges", or_zero("amount").alias("amount"))


def start_hourly_volume_watermarked(charges: DataFrame, checkpoint: str, table: str, trigger: dict,
                                    allowed_lateness: str = "2 hours") -> StreamingQuery:
    agg = hourly_volume_watermarked(charges, allowed_lateness)
    return _start(agg, "hourly_volume_watermarked", checkpoint, table, HOURLY_KEYS, trigger, mode="append")


# ---- lifetime totals per merchant account ----------------------------------------

TOTALS_KEYS = ["merchant_id"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("count_in", T.LongType()), T.StructField("amount_in", MONEY_SUM),
    T.StructField("net_in", MONEY_SUM),
    T.StructField("count_out", T.LongType()), T.StructField("amount_out", MONEY_SUM),
    T.StructField("net_out", MONEY_SUM), T.StructField("net_position", T.DecimalType(29, 2)),
])


def merchant_totals_stream(charges: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Lifetime settled totals per merchant id; unknown and null ids kept."""
    rows = settled_flow_rows(charges, withdrawals)
    is_in, is_out = F.col("direction") == PIX_IN, F.col("direction") == PIX_OUT
    agg = rows.groupBy("merchant_id").agg(
        F.count(F.when(is_in, 1)).alias("count_in"),
        F.sum(F.when(is_in, F.col("amount"))).alias("amount_in"),
        F.sum(F.when(is_in, F.col("net"))).alias("net_in"),
        F.count(F.when(is_out, 1)).alias("count_out"),
        F.sum(F.when(is_out, F.col("amount"))).alias("amount_out"),
        F.sum(F.when(is_out, F.col("net"))).alias("net_out"))
    net_in, net_out = or_zero("net_in"), or_zero("net_out")
    return agg.select("merchant_id", "count_in", or_zero("amount_in").alias("amount_in"),
                      net_in.alias("net_in"), "count_out", or_zero("amount_out").alias("amount_out"),
                      net_out.alias("net_out"),
                      (net_in - net_out).cast(T.DecimalType(29, 2)).alias("net_position"))


def start_merchant_totals(charges: DataFrame, withdrawals: DataFrame, checkpoint: str, table: str,
                          trigger: dict) -> StreamingQuery:
    return _start(merchant_totals_stream(charges, withdrawals), "merchant_totals", checkpoint, table, TOTALS_KEYS, trigger)


def read_merchant_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, TOTALS_KEYS, TOTALS_SCHEMA)


# ---- waiting time until a charge was settled -----------------------------------------

DELAY_KEYS = ["charge_id"]
DELAY_SCHEMA = T.StructType([
    T.StructField("charge_id", T.LongType()), T.StructField("merchant_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("settled_at", T.TimestampNTZType()),
    T.StructField("delay_seconds", T.DoubleType()),
])


def payment_delay_stream(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Time from issuing each charge to the earliest change that settled it.

    Both streams meet in one aggregate by charge, whichever comes first. Its
    state keeps one short row for a charge, where a join of the two streams
    would keep every row of both, as a change may come any time later.
    """
    issued = charges.select("charge_id", F.struct("created_at", "merchant_id").alias("issued"))
    settled = updates.where(F.col("status").isin(list(SETTLED_CHARGE))).select("charge_id", F.col("changed_at").alias("settled_at"))
    met = issued.unionByName(settled, allowMissingColumns=True).groupBy("charge_id").agg(
        F.max("issued").alias("issued"), F.min("settled_at").alias("settled_at"))
    return (met.where(F.col("issued").isNotNull() & F.col("settled_at").isNotNull())
            .select("charge_id", "issued.merchant_id", "issued.created_at", "settled_at")
            .withColumn("delay_seconds", seconds_between("created_at", "settled_at")))


def start_payment_delay(charges: DataFrame, updates: DataFrame, checkpoint: str, table: str, trigger: dict) -> StreamingQuery:
    return _start(payment_delay_stream(charges, updates), "payment_delay", checkpoint, table, DELAY_KEYS, trigger)


def read_payment_delay(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, DELAY_KEYS, DELAY_SCHEMA)


# ---- payouts not made in time ----------------------------------------------------------

STUCK_KEYS = ["request_id"]
STUCK_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("merchant_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("amount", MONEY),
    T.StructField("alert_at", T.TimestampNTZType()),
])


def payout_events(payouts: DataFrame) -> DataFrame:
    """Two events of each row of the payout register, the request and the payment, or one if it wasn't paid."""
    request = F.struct(F.col("requested_at").alias("at"), F.lit(False).alias("paid"))
    payment = F.struct(F.col("executed_at").alias("at"), F.lit(True).alias("paid"))
    events = payouts.select("request_id", "merchant_id", "amount", F.explode(F.array(request, payment)).alias("event"))
    return events.select("request_id", "merchant_id", "amount", "event.*").where(F.col("at").isNotNull())


def stuck_payouts_stream(events: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Requests without a payment within ``limit_hours``, reported once, when an event after that time has come.

    ``events`` must arrive in order of time. Requests wait in the state of an
    outer join for their payments, and those still alone when the watermark
    passes their deadline come out. Watermarks count milliseconds of zoned time,
    so each wall-clock time is carried over as the instant as many milliseconds
    after 1970 as it has microseconds: nothing is rounded, and no time zone
    shifts a deadline. Payments stay in the state, since one may be stamped
    before its request.
    """
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    timed = events.withColumn("clock", F.timestamp_millis(F.expr(f"timestampdiff(MICROSECOND, {epoch}, at)"))).withWatermark("clock", "1 millisecond")
    requests = timed.where("NOT paid").select("request_id", "merchant_id", F.col("at").alias("requested_at"), "amount", F.col("clock").alias("asked"))
    payments = timed.where("paid").select(F.col("request_id").alias("paid_request"), F.col("clock").alias("paid"))
    in_time = F.expr(f"request_id = paid_request AND paid <= asked + INTERVAL {limit_hours * 1000} HOURS")
    late = requests.join(payments, in_time, "left_outer").where(F.col("paid_request").isNull())
    return late.select("request_id", "merchant_id", "requested_at", "amount",
                       F.expr(f"requested_at + INTERVAL {limit_hours} HOURS").alias("alert_at"))


def start_stuck_payouts(events: DataFrame, checkpoint: str, table: str, trigger: dict, limit_hours: int = 24) -> StreamingQuery:
    return _start(stuck_payouts_stream(events, limit_hours), "stuck_payouts", checkpoint, table, STUCK_KEYS, trigger, mode="append")


def read_stuck_payouts(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, STUCK_KEYS, STUCK_SCHEMA)


# Reference SQL of each stream's final result over the whole tables (DuckDB).
_FLOWS_SQL = """
WITH tx AS (
    SELECT merchant_id, 'PIX_IN' AS direction, CAST(paid_at AS DATE) AS event_date, amount, fee, net
    FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA')
    UNION ALL
    SELECT merchant_id, 'PIX_OUT', CAST(requested_at AS DATE), amount, fee, net
    FROM withdrawals WHERE status IN ('executed', 'processing')
)
"""

STREAM_DAILY_FLOWS_SQL = _FLOWS_SQL + """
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
GROUP BY m.merchant_name, tx.event_date
"""

STREAM_MERCHANT_TOTALS_SQL = _FLOWS_SQL + """
, t AS (
    SELECT merchant_id,
        COUNT(CASE WHEN direction = 'PIX_IN' THEN 1 END) AS count_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_in,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_IN' THEN net END), 0) AS DECIMAL(28,2)) AS net_in,
        COUNT(CASE WHEN direction = 'PIX_OUT' THEN 1 END) AS count_out,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN amount END), 0) AS DECIMAL(28,2)) AS amount_out,
        CAST(COALESCE(SUM(CASE WHEN direction = 'PIX_OUT' THEN net END), 0) AS DECIMAL(28,2)) AS net_out
    FROM tx GROUP BY merchant_id
)
SELECT *, CAST(net_in - net_out AS DECIMAL(29,2)) AS net_position FROM t
"""

STREAM_CHARGE_STATUS_SQL = """
SELECT charge_id, arg_max({'s': status, 'p': paid_at}, k).s AS status,
       arg_max({'s': status, 'p': paid_at}, k).p AS paid_at, MAX(changed_at) AS changed_at,
       COUNT(*) AS changes
FROM (SELECT *, (changed_at, status, COALESCE(paid_at, TIMESTAMP '0001-01-01')) AS k FROM charge_updates)
GROUP BY charge_id
"""

STREAM_HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', paid_at) AS window_start, COUNT(*) AS charges,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM charges WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL
GROUP BY 1
"""

STREAM_PAYMENT_DELAY_SQL = """
WITH settled AS (
    SELECT charge_id, MIN(changed_at) AS settled_at FROM charge_updates WHERE status IN ('CONCLUIDO', 'CONCLUIDA') GROUP BY charge_id
)
SELECT charge_id, merchant_id, created_at, settled_at, date_diff('microsecond', created_at, settled_at) / 1e6 AS delay_seconds
FROM charges JOIN settled USING (charge_id)
"""

STREAM_STUCK_PAYOUTS_SQL = """
SELECT request_id, merchant_id, requested_at, amount, requested_at + INTERVAL 24 HOUR AS alert_at
FROM payouts, (SELECT GREATEST(MAX(requested_at), MAX(executed_at)) AS latest FROM payouts)
WHERE requested_at + INTERVAL 24 HOUR < latest AND (executed_at IS NULL OR executed_at > requested_at + INTERVAL 24 HOUR)
"""
