"""Ingest, snapshots, incremental refresh and CSV export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pixledger.operators.ledger import build_ledger
from pixledger.plans.changes import apply_charge_updates
from pixledger.plans.statement import statement_lines, statement_period
from pixledger.sources import charges_table, export, snapshot
from pixledger.sources.months import published_months
from pixledger.sources.tables import SchemaMismatch, conform, read_table
from pixledger.schemas import CHARGES
from tests.golden import golden_sources


def test_conform_rejects_missing_and_uncastable_columns(spark):
    src = golden_sources(spark)
    with pytest.raises(SchemaMismatch):
        conform(src.charges.drop("net"), CHARGES, "charges")
    with pytest.raises(SchemaMismatch):
        conform(src.charges.withColumn("amount", F.lit(True)), CHARGES, "charges")
    widened = src.charges.withColumn("merchant_id", F.col("merchant_id").cast("int"))
    assert conform(widened, CHARGES).schema == CHARGES


def test_snapshot_readers_see_only_published_versions(spark, scratch):
    src = golden_sources(spark)
    first = snapshot.refresh_snapshot(spark, src, scratch)
    current = snapshot.current_snapshot(spark, scratch)
    assert current.count() == 15
    assert current.where("event_date is null").count() == 3  # three unpaid charges
    # A half-written version that never got published is ignored.
    build_ledger(src).limit(3).write.parquet(os.path.join(scratch, "versions", "99999999-unfinished"))
    assert snapshot.current_snapshot(spark, scratch).count() == 15
    second = snapshot.refresh_snapshot(spark, src.replace(withdrawals=src.withdrawals.limit(0)), scratch)
    assert second != first and snapshot.current_snapshot(spark, scratch).count() == 11
    again = snapshot.current_snapshot(spark, scratch)
    assert again.exceptAll(build_ledger(src.replace(withdrawals=src.withdrawals.limit(0)))).count() == 0


def test_incremental_refresh_moves_charges_between_months(spark, scratch):
    updates = [
        (1001, "2024-03-02 00:00:00", "CANCELADO", None),  # paid 1 March -> unpaid
        (1004, "2024-04-01 00:00:00", "CONCLUIDO", "2024-04-01 00:00:00"),  # open -> paid in April
        (1004, "2024-03-20 00:00:00", "ATIVA", None),  # older, arrives later
    ]
    src = golden_sources(spark, updates=updates[:2])
    got = snapshot.incremental_ledger_refresh(spark, src, scratch)
    want = build_ledger(src.replace(charges=apply_charge_updates(src.charges, src.charge_updates)
                                    .drop("last_changed_at")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where("charge_id = 1004 and year = 2024 and month = 4").count() == 1
    # A late, older change and a rerun leave the newest change in force.
    src2 = golden_sources(spark, updates=updates)
    for _ in range(2):
        got = snapshot.incremental_ledger_refresh(spark, src2, scratch)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_export_round_trip(spark, scratch):
    merchants = [(1, 'Loja "Boa", Ltda', "ATIVO"), (2, " Espaço ", "ATIVO"), (3, None, "ATIVO")]
    charges = [(m, "2024-03-01 10:00:00", "2024-03-01 10:00:00", "CONCLUIDO", "1234.50", "1.00", "1233.50")
               for m in (1, 2, 3)]
    src = golden_sources(spark, merchants=merchants, balances=[], charges=charges, withdrawals=[])
    lines = statement_lines(statement_period(src, dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    path = export.export_path(scratch, dt.date(2024, 3, 1), dt.date(2024, 3, 31), None)
    export.write_statement_csv(lines, path)
    export.write_statement_csv(lines, path)  # a repeated export replaces the earlier one
    back = export.read_statement_csv(spark, path)
    assert back.count() == 45
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith("merchant_name,event_date,position,") and text.count("event_date") == 1
    assert '"Loja ""Boa"", Ltda"' in text and "Ticket Médio Cash-In" in text and "1.234,50" in text


def test_charges_table_upsert_is_idempotent_and_monotone(spark, scratch):
    updates = [
        (1000, "2024-03-01 00:00:00", "CANCELADO", None),
        (1000, "2024-03-05 00:00:00", "CONCLUIDO", "2024-03-05 00:00:00"),
        (1004, "2024-03-20 00:00:00", "CONCLUIDO", "2024-03-20 10:00:00"),
    ]
    src = golden_sources(spark, updates=updates)
    path = f"{scratch}/charges"
    once = charges_table.upsert_charges(spark, path, src.charges, src.charge_updates)
    want = apply_charge_updates(src.charges, src.charge_updates)
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0
    # The whole log again, then only its oldest row again: nothing changes, and nothing is written.
    months = published_months(spark, path)
    older = golden_sources(spark, updates=updates[:1]).charge_updates
    for log in (src.charge_updates, older):
        assert _same_rows(charges_table.upsert_charges(spark, path, src.charges, log), want)
        assert published_months(spark, path) == months


def test_command_line_runs_a_job(spark, small_dir, scratch):
    from pixledger.__main__ import _value, job_names, main, parse_params
    assert "top_merchants" in job_names() and "stream_daily_flows" in job_names()
    assert _value("2024") == 2024 and _value("2024-06-15") == dt.date(2024, 6, 15) and _value("Alfa") == "Alfa"
    assert parse_params({"statuses": "ATIVA,CANCELADO", "month": "6"}) == {"statuses": ("ATIVA", "CANCELADO"),
                                                                          "month": 6}
    main(["top_merchants", small_dir, f"{scratch}/top", "--param", "year=2024", "--param", "month=6"])
    assert spark.read.parquet(f"{scratch}/top").count() == 5
    main(["namesake_groups", small_dir, f"{scratch}/names", "--format", "csv"])
    assert spark.read.option("header", "true").csv(f"{scratch}/names").columns[:3] == [
        "normalized_name", "merchants", "merchant_ids"]


def _same_rows(got, want) -> bool:
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _after_changes(src):
    return build_ledger(src.replace(charges=apply_charge_updates(src.charges, src.charge_updates).drop("last_changed_at")))


def test_incremental_refresh_rewrites_only_touched_months(spark, scratch):
    snapshot.incremental_ledger_refresh(spark, golden_sources(spark), scratch)
    before = published_months(spark, scratch)
    assert "none" in before  # rows without an event date
    # One change: charge 1003 (paid 15 March) becomes unpaid. Its payment time is null, and it is applied once.
    moved = golden_sources(spark, updates=[(1003, "2024-03-20 00:00:00", "CANCELADO", None)])
    assert _same_rows(snapshot.incremental_ledger_refresh(spark, moved, scratch), _after_changes(moved))
    after = published_months(spark, scratch)
    assert {p for p in before.keys() | after.keys() if before.get(p) != after.get(p)} == {"2024-03", "none"}
    snapshot.incremental_ledger_refresh(spark, moved, scratch)
    assert published_months(spark, scratch) == after


def test_incremental_refresh_clears_emptied_months_and_adds_new_rows(spark, scratch):
    row = (1, "2024-01-05 10:00:00", "2024-01-05 10:00:00", "CONCLUIDO", "10.00", "1.00", "9.00")
    later = (1, "2024-03-05 10:00:00", "2024-03-05 10:00:00", "CONCLUIDO", "20.00", "1.00", "19.00")
    snapshot.incremental_ledger_refresh(spark, golden_sources(spark, charges=[row], withdrawals=[]), scratch)
    first = golden_sources(spark, charges=[row], withdrawals=[]).charges.first().charge_id
    src = golden_sources(spark, charges=[row, later], withdrawals=[], updates=[(first, "2024-02-01 00:00:00", "CONCLUIDO", "2024-02-01 00:00:00")])
    assert _same_rows(snapshot.incremental_ledger_refresh(spark, src, scratch), _after_changes(src))
    assert set(published_months(spark, scratch)) == {"2024-02", "2024-03"}


def test_incremental_refresh_repeats_a_stopped_run(spark, scratch):
    src = golden_sources(spark)
    # What a run leaves that stopped while it wrote months: files that no list names.
    build_ledger(src).limit(1).write.parquet(os.path.join(scratch, "data", "stopped", "period=2024-03"))
    assert _same_rows(snapshot.incremental_ledger_refresh(spark, src, scratch), _after_changes(src))


def test_every_read_checks_the_stored_schema(spark, scratch):
    charges = golden_sources(spark).charges
    path = os.path.join(scratch, "charges.parquet")
    charges.write.parquet(path)
    assert read_table(spark, scratch, "charges").count() == charges.count()
    for bad in (charges.drop("fee"), charges.withColumn("amount", F.col("amount").cast("decimal(18,4)"))):
        bad.write.mode("overwrite").parquet(path)
        with pytest.raises(SchemaMismatch):
            read_table(spark, scratch, "charges")


def test_failed_rebuild_keeps_the_previous_version(spark, scratch):
    src = golden_sources(spark)
    snapshot.refresh_snapshot(spark, src, scratch)
    # A source whose amounts cannot be computed makes the rebuild fail part-way.
    broken = src.replace(charges=src.charges.withColumn(
        "amount", F.expr("CAST(assert_true(amount IS NULL) AS DECIMAL(18,2))")))
    with pytest.raises(Exception):
        snapshot.refresh_snapshot(spark, broken, scratch)
    current = snapshot.current_snapshot(spark, scratch)
    assert current.exceptAll(build_ledger(src)).count() == 0 and build_ledger(src).exceptAll(current).count() == 0


def test_a_kept_charges_table_gains_new_charges_and_rewrites_their_months_only(spark, scratch):
    src = golden_sources(spark, updates=[(1003, "2024-03-20 00:00:00", "CANCELADO", None)])
    no_change = src.charge_updates.limit(0)
    first = src.charges.where("charge_id != 1010")  # the only charge created in 2023
    charges_table.upsert_charges(spark, scratch, first, no_change)
    before = published_months(spark, scratch)
    assert _same_rows(charges_table.upsert_charges(spark, scratch, src.charges, no_change),
                      apply_charge_updates(src.charges, no_change))
    added = published_months(spark, scratch)
    assert {p for p in added if added[p] != before.get(p)} == {"2023-12"}
    assert _same_rows(charges_table.upsert_charges(spark, scratch, src.charges, src.charge_updates),
                      apply_charge_updates(src.charges, src.charge_updates))
    after = published_months(spark, scratch)
    assert {p for p in after if after[p] != added[p]} == {"2024-03"}


def test_incremental_refresh_sees_values_swapped_with_nulls(spark, scratch):
    def ledger_with(fee, net):
        at = "2024-03-05 10:00:00"
        return golden_sources(spark, charges=[(1, at, at, "CONCLUIDO", "7.00", fee, net)], withdrawals=[], updates=[])

    snapshot.incremental_ledger_refresh(spark, ledger_with(None, "5.00"), scratch)
    swapped = ledger_with("5.00", None)
    assert _same_rows(snapshot.incremental_ledger_refresh(spark, swapped, scratch), _after_changes(swapped))
