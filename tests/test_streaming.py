"""Stream jobs: any batching, stops and restarts give the batch result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from pixledger.operators.flows import daily_flows
from pixledger.plans.changes import latest_changes
from pixledger.streaming import jobs as streams
from tests.golden import golden_sources, ts


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders' worth of files, one per part."""
    paths = []
    rows = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _drop_files(parts: list[str], inbox: str, which: range) -> None:
    """Move the data files of some parts into the watched folder."""
    for i in which:
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.replace(os.path.join(parts[i], name), os.path.join(inbox, f"{i:03d}-{name}"))


def _run(start, *args, **kw):
    q = start(*args, trigger={"availableNow": True}, **kw)
    q.awaitTermination()


def test_daily_flows_survive_restarts(spark, small_dir, scratch):
    from pixledger.sources.tables import read_parquet_sources
    src = read_parquet_sources(spark, small_dir)
    staged_c, staged_w = _split(src.charges, f"{scratch}/c", 5), _split(src.withdrawals, f"{scratch}/w", 3)
    inbox_c, inbox_w = f"{scratch}/in_c", f"{scratch}/in_w"
    os.makedirs(inbox_c)
    os.makedirs(inbox_w)
    checkpoint, table = f"{scratch}/ck", f"{scratch}/table"

    def run_once():
        c = streams.read_stream(spark, inbox_c, "charges", max_files=1)
        w = streams.read_stream(spark, inbox_w, "withdrawals", max_files=1)
        _run(streams.start_daily_flows, c, w, src.merchants, checkpoint, table)

    _drop_files(staged_c, inbox_c, range(0, 2))
    _drop_files(staged_w, inbox_w, range(0, 1))
    run_once()
    _drop_files(staged_c, inbox_c, range(2, 5))
    run_once()
    run_once()  # a restart with nothing new changes nothing
    _drop_files(staged_w, inbox_w, range(1, 3))
    run_once()
    got = streams.read_daily_flows(spark, table)
    want = daily_flows(src)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_charge_status_keeps_the_newest_change(spark, scratch):
    updates = [
        (1, "2024-01-02 10:00:00", "CONCLUIDA", "2024-01-02 09:00:00"),
        (1, "2024-01-03 10:00:00", "CANCELADO", None),
        (2, "2024-01-05 10:00:00", "ATIVA", None),
        (2, "2024-01-05 10:00:00", "ATIVA", None),
        (2, "2024-01-05 10:00:00", "CONCLUIDO", "2024-01-05 09:00:00"),
    ]
    late = [(1, "2024-01-01 10:00:00", "CONCLUIDO", "2024-01-01 09:00:00")]  # arrives last, is oldest
    src = golden_sources(spark, updates=updates)
    late_src = golden_sources(spark, updates=late)
    inbox, checkpoint, table = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/t"
    src.charge_updates.coalesce(1).write.parquet(inbox)
    _run(streams.start_charge_status, streams.read_stream(spark, inbox, "charge_updates"), checkpoint, table)
    late_src.charge_updates.coalesce(1).write.mode("append").parquet(inbox)
    _run(streams.start_charge_status, streams.read_stream(spark, inbox, "charge_updates"), checkpoint, table)
    got = {r.charge_id: (r.status, r.changes) for r in streams.read_charge_status(spark, table).collect()}
    assert got == {1: ("CANCELADO", 3), 2: ("CONCLUIDO", 3)}
    batch = {r.charge_id: (r.status, r.changes) for r in latest_changes(
        src.charge_updates.unionByName(late_src.charge_updates)).collect()}
    assert got == batch


def test_today_cash_in_stream_matches_the_card(spark, scratch):
    src = golden_sources(spark)
    inbox = f"{scratch}/in"
    src.charges.coalesce(1).write.parquet(inbox)
    _run(streams.start_today_cash_in, streams.read_stream(spark, inbox, "charges"), src.merchants, src.balances,
         dt.date(2024, 3, 15), f"{scratch}/ck", f"{scratch}/t")
    assert [tuple(r) for r in streams.read_today_cash_in(spark, f"{scratch}/t").collect()] == [(2, D("800.00"))]


def test_today_cash_in_stream_of_a_negative_day(spark, scratch):
    day = dt.date(2024, 3, 5)
    src = golden_sources(spark, charges=[(1, "2024-03-05 10:00:00", "2024-03-05 10:00:00", "CONCLUIDO", "-5.00", "0.00", "-5.00")])
    inbox = f"{scratch}/in"
    src.charges.write.parquet(inbox)
    _run(streams.start_today_cash_in, streams.read_stream(spark, inbox, "charges"), src.merchants, src.balances,
         day, f"{scratch}/c", f"{scratch}/t")
    assert [r.amount for r in streams.read_today_cash_in(spark, f"{scratch}/t").collect()] == [D("-5.00")]


def test_hours_follow_the_wall_clock_where_clocks_change(spark):
    src = golden_sources(spark, charges=[(1, "2024-03-10 02:30:00", "2024-03-10 02:30:00", "CONCLUIDO", "5.00", "0.00", "5.00")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day
    try:
        hour = streams.hourly_volume_stream(src.charges).select(F.col("window_start").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2024-03-10 02:00:00"


def test_today_cash_in_stream_before_any_row_is_zero(spark, scratch):
    assert [tuple(r) for r in streams.read_today_cash_in(spark, f"{scratch}/none").collect()] == [(0, D("0.00"))]


def test_watermarked_hours_drop_rows_that_come_too_late(spark, scratch):
    def charge(paid):
        return (1, paid, paid, "CONCLUIDO", "10.00", "0.10", "9.90")

    first = golden_sources(spark, charges=[charge("2024-01-01 10:15:00"), charge("2024-01-01 14:30:00")])
    late = golden_sources(spark, charges=[charge("2024-01-01 10:45:00"), charge("2024-01-01 14:40:00"),
                                          charge("2024-01-01 18:00:00")])
    inbox, checkpoint, table = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/t"
    first.charges.coalesce(1).write.parquet(inbox)
    _run(streams.start_hourly_volume_watermarked, streams.read_stream(spark, inbox, "charges"), checkpoint, table,
         allowed_lateness="1 hour")
    late.charges.coalesce(1).write.mode("append").parquet(inbox)
    _run(streams.start_hourly_volume_watermarked, streams.read_stream(spark, inbox, "charges"), checkpoint, table,
         allowed_lateness="1 hour")
    got = {r.window_start: r.charges for r in streams.read_hourly_volume(spark, table).collect()}
    # The 10:00 hour closed once 14:30 was seen, so the 10:45 row was dropped.
    assert got[ts("2024-01-01 10:00:00")] == 1
    assert got[ts("2024-01-01 14:00:00")] == 2


def _restartable_run(spark, scratch, src, start, tables):
    """Feed tables to a stream a few files at a time, stopping between runs."""
    staged = {t: _split(getattr(src, t), f"{scratch}/{t}", 4) for t in tables}
    inboxes = {t: f"{scratch}/in_{t}" for t in tables}
    for folder in inboxes.values():
        os.makedirs(folder)
    checkpoint, table = f"{scratch}/ck", f"{scratch}/table"
    for first, last in ((0, 1), (1, 3), (3, 4)):
        for t in tables:
            _drop_files(staged[t], inboxes[t], range(first, last))
        streams_in = [streams.read_stream(spark, inboxes[t], t, max_files=1) for t in tables]
        _run(start, *streams_in, checkpoint, table)
    return table


def test_merchant_totals_survive_restarts(spark, small_dir, scratch):
    from pixledger.sources.tables import read_parquet_sources
    from tests.oracle import assert_same
    src = read_parquet_sources(spark, small_dir)
    table = _restartable_run(spark, scratch, src, streams.start_merchant_totals, ["charges", "withdrawals"])
    assert_same(streams.read_merchant_totals(spark, table), small_dir, streams.STREAM_MERCHANT_TOTALS_SQL)


def test_hourly_volume_survives_restarts(spark, small_dir, scratch):
    from pixledger.sources.tables import read_parquet_sources
    from tests.oracle import assert_same
    src = read_parquet_sources(spark, small_dir)
    table = _restartable_run(spark, scratch, src, streams.start_hourly_volume, ["charges"])
    assert_same(streams.read_hourly_volume(spark, table), small_dir, streams.STREAM_HOURLY_VOLUME_SQL)


def test_payment_delay_in_any_order_of_arrival(spark, small_dir, scratch):
    from pixledger.sources.tables import read_parquet_sources
    src = read_parquet_sources(spark, small_dir)
    staged = {"c": _split(src.charges, f"{scratch}/c", 3), "u": _split(src.charge_updates, f"{scratch}/u", 3)}
    for name in staged:
        os.makedirs(f"{scratch}/in_{name}")
    for name, which in (("u", range(0, 2)), ("c", range(0, 3)), ("u", range(2, 3)), ("u", range(0))):
        _drop_files(staged[name], f"{scratch}/in_{name}", which)
        _run(streams.start_payment_delay, streams.read_stream(spark, f"{scratch}/in_c", "charges", max_files=1),
             streams.read_stream(spark, f"{scratch}/in_u", "charge_updates", max_files=1), f"{scratch}/ck", f"{scratch}/t")
    got = {r.charge_id: (r.merchant_id, r.created_at, r.settled_at, r.delay_seconds) for r in streams.read_payment_delay(spark, f"{scratch}/t").collect()}
    charges = {r.charge_id: r for r in src.charges.select("charge_id", "merchant_id", "created_at").collect()}
    settled: dict = {}
    for r in src.charge_updates.where("status IN ('CONCLUIDO', 'CONCLUIDA')").collect():
        settled[r.charge_id] = min(settled.get(r.charge_id, r.changed_at), r.changed_at)
    assert got == {k: (charges[k].merchant_id, charges[k].created_at, at, (at - charges[k].created_at) / dt.timedelta(seconds=1))
                   for k, at in settled.items() if k in charges}


def test_stuck_payouts_alert_once_and_only_after_the_deadline(spark, scratch):
    at = lambda hours, us=0: dt.datetime(2024, 3, 30) + dt.timedelta(hours=hours, microseconds=us)
    # Request, time of request, time of payment.
    rows = [(1, at(0), at(24)), (2, at(0), at(24, 1)), (3, at(1), None), (4, at(5), at(2)), (5, at(10), at(60)),
            (6, at(36), None), (7, at(35, 999_999), None), (8, at(50), None), (9, at(0), None)]
    events = sorted([(k, asked, False) for k, asked, _ in rows] + [(k, paid, True) for k, _, paid in rows if paid], key=lambda e: e[1])
    inbox, table, seen = f"{scratch}/in", f"{scratch}/t", []
    for first in range(0, len(events), 3):  # a restart after every three events
        new = [(k, k % 3, D(k), when, paid) for k, when, paid in events[first:first + 3]]
        made = spark.createDataFrame(new, "request_id long, merchant_id long, amount decimal(18,2), at timestamp_ntz, paid boolean")
        made.coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(made.schema).parquet(inbox)
        _run(streams.start_stuck_payouts, stream, f"{scratch}/ck", table)
        seen.append({r.request_id for r in streams.read_stuck_payouts(spark, table).collect()})
    late = {k: asked + dt.timedelta(hours=24) for k, asked, paid in rows
            if asked + dt.timedelta(hours=24) < events[-1][1] and not (paid and paid <= asked + dt.timedelta(hours=24))}
    assert {r.request_id: r.alert_at for r in streams.read_stuck_payouts(spark, table).collect()} == late
    assert set(late) == {2, 3, 5, 7, 9} and all(a <= b for a, b in zip(seen, seen[1:]))
    stored = spark.read.parquet(f"{table}/span=0")
    assert stored.count() == len(late)
