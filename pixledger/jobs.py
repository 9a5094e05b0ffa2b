"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every job reads the Parquet source tables in ``source_dir`` under their
declared schemas and returns the report as a DataFrame (lazily; nothing is
collected). Parameters default to the report screen's defaults with the
reporting day fixed by ``as_of``; the clock is never read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.functions.dates import month_bounds
from pixledger.operators.filters import Filters
from pixledger.operators.ledger import build_ledger
from pixledger.plans import (activity, audit, balances, cards, changes, charts, facets, lookalikes, models, payments, quality, repair, sketches,
                             statement, trends)
from pixledger.sources import charges_table, export, ingest, snapshot
from pixledger.streaming import jobs as streams
from pixledger.schemas import BALANCE_HISTORY, CLOSING, FEE_PLANS, PAYOUTS
from pixledger.sources.months import period, update_months
from pixledger.sources.tables import conform, read_parquet_sources, read_table, Sources, table_path
from pixledger.sources.workspace import new_folder, shared_root

AS_OF = dt.date(2024, 6, 15)


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return read_parquet_sources(spark, source_dir)


def _payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(source_dir, "payouts")), PAYOUTS, "payouts")


def _filters(as_of: dt.date = AS_OF, **choices) -> Filters:
    return Filters.for_day(as_of, **choices)


def build_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_ledger(_sources(spark, source_dir))


def top_merchants_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return charts.top_merchants(_sources(spark, source_dir), _filters(**choices))


def top_merchant_share_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return charts.top_merchant_share(_sources(spark, source_dir), _filters(**choices))


def daily_volume_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return charts.daily_volume(_sources(spark, source_dir), _filters(**choices))


def monthly_volume_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return charts.monthly_volume(_sources(spark, source_dir), _filters(**choices))


def direction_volume_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return charts.direction_volume(_sources(spark, source_dir), _filters(**choices))


def merchant_monthly_volume_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return charts.merchant_monthly_volume(_sources(spark, source_dir), _filters(**choices))


def year_over_year_volume_job(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    return charts.year_over_year_volume(_sources(spark, source_dir), year, AS_OF)


def monthly_merchant_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.monthly_merchant_rank(_sources(spark, source_dir))


def gap_filled_daily_volume_job(spark: SparkSession, source_dir: str, start_date: dt.date | None = None,
                                end_date: dt.date | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    first, last = month_bounds(as_of)
    return charts.gap_filled_daily_volume(_sources(spark, source_dir), start_date or first, end_date or last)


def settled_total_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.settled_total(_sources(spark, source_dir), _filters(**choices))


def net_total_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.net_total(_sources(spark, source_dir), _filters(**choices))


def fee_total_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.fee_total(_sources(spark, source_dir), _filters(**choices))


def average_ticket_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.average_ticket(_sources(spark, source_dir), _filters(**choices))


def today_cash_in_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.today_cash_in(_sources(spark, source_dir), _filters(**choices))


def created_total_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.created_total(_sources(spark, source_dir), _filters(**choices))


def open_total_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.open_total(_sources(spark, source_dir), _filters(**choices))


def expired_total_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.expired_total(_sources(spark, source_dir), _filters(**choices))


def lifetime_fees_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.lifetime_fees(_sources(spark, source_dir), _filters(**choices))


def total_balance_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.total_balance(_sources(spark, source_dir), _filters(**choices))


def kpi_cards_job(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    return cards.kpi_cards(_sources(spark, source_dir), _filters(**choices))


def available_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets.available_years(_sources(spark, source_dir))


def available_months_job(spark: SparkSession, source_dir: str, year: int | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    return facets.available_months(_sources(spark, source_dir), year or as_of.year, as_of)


def available_merchants_job(spark: SparkSession, source_dir: str,
                            merchant_status: str | None = None) -> DataFrame:
    return facets.available_merchants(_sources(spark, source_dir), merchant_status)


def available_statuses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets.available_statuses(_sources(spark, source_dir))


def daily_statement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.daily_statement(_sources(spark, source_dir))


def _period(as_of: dt.date, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    first, last = month_bounds(as_of)
    return start or first, end or last


def statement_period_job(spark: SparkSession, source_dir: str, start_date: dt.date | None = None,
                         end_date: dt.date | None = None, merchant_name: str | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    start_date, end_date = _period(as_of, start_date, end_date)
    return statement.statement_period(_sources(spark, source_dir), start_date, end_date, merchant_name)


def statement_lines_job(spark: SparkSession, source_dir: str, start_date: dt.date | None = None,
                        end_date: dt.date | None = None, merchant_name: str | None = None,
                        as_of: dt.date = AS_OF) -> DataFrame:
    period = statement_period_job(spark, source_dir, start_date, end_date, merchant_name, as_of)
    return statement.statement_lines(period)


def statement_merchants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.statement_merchants(_sources(spark, source_dir))


def month_end_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.month_end_balances(_sources(spark, source_dir))


def negative_balance_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.negative_balance_days(_sources(spark, source_dir))


def net_position_job(spark: SparkSession, source_dir: str, merchant_name: str | None = None) -> DataFrame:
    return balances.net_position(_sources(spark, source_dir), merchant_name)


def balance_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.balance_reconciliation(_sources(spark, source_dir))


# --- data quality -----------------------------------------------------------

def validate_sources_job(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check the sources; offending rows go to a quarantine folder (a new one by default)."""
    folder = quarantine_dir or new_folder(spark, "quarantine")
    return quality.validate_sources(_sources(spark, source_dir), folder)


def net_consistency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.net_consistency_check(_sources(spark, source_dir))


def duplicate_withdrawals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_withdrawals(_sources(spark, source_dir))


def orphan_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_transactions(_sources(spark, source_dir))


def status_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_mix(_sources(spark, source_dir))


def late_charges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_charges(_sources(spark, source_dir))


# --- activity and operations ------------------------------------------------

def merchant_monthly_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.merchant_monthly_summary(_sources(spark, source_dir))


def monthly_fee_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_fee_revenue(_sources(spark, source_dir))


def withdrawal_payout_latency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact statistics of the wait for a payout per merchant and month of request."""
    return activity.withdrawal_payout_latency(_payouts(spark, source_dir))


def merchant_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each cohort of merchants that received payments in each later month."""
    return activity.merchant_retention(_sources(spark, source_dir))


def settlement_latency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.settlement_latency(_sources(spark, source_dir))


def open_charge_aging_job(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return activity.open_charge_aging(_sources(spark, source_dir), as_of)


def expiry_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.expiry_rate(_sources(spark, source_dir))


def dormant_merchants_job(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return activity.dormant_merchants(_sources(spark, source_dir), as_of)


def merchant_activity_span_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.merchant_activity_span(_sources(spark, source_dir))


def stuck_withdrawals_job(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                          min_days: int = 3) -> DataFrame:
    return activity.stuck_withdrawals(_sources(spark, source_dir), as_of, min_days)


def inactive_merchant_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.inactive_merchant_activity(_sources(spark, source_dir))


def large_transactions_job(spark: SparkSession, source_dir: str,
                           threshold: Decimal = Decimal("50000.00")) -> DataFrame:
    return activity.large_transactions(_sources(spark, source_dir), threshold)


def rolling_volume_7d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.rolling_volume_7d(_sources(spark, source_dir))


def hourly_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.hourly_profile(_sources(spark, source_dir))


def weekday_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.weekday_profile(_sources(spark, source_dir))


def merchant_fee_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.merchant_fee_rate(_sources(spark, source_dir))


def status_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.status_transitions(read_parquet_sources(spark, source_dir))


def namesake_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.namesake_groups(_sources(spark, source_dir))


def message_search_job(spark: SparkSession, source_dir: str, term: str = "pedido") -> DataFrame:
    return activity.message_search(_sources(spark, source_dir), term)


# --- audits -------------------------------------------------------------------

def payout_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal requests that the withdrawal export and the payout register count differently."""
    return audit.payout_reconciliation(read_table(spark, source_dir, "withdrawals"), _payouts(spark, source_dir))


def repair_withdrawals_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store the withdrawal export, repaired with the payout register, under ``path``; repeats are set aside there."""
    path = path or new_folder(spark, "repaired-withdrawals")
    return repair.write_repaired(repair.repair_withdrawals(read_table(spark, source_dir, "withdrawals"), _payouts(spark, source_dir)), path)


def balance_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of stored balances that settled transactions don't explain."""
    history = conform(spark.read.parquet(table_path(source_dir, "balance_history")), BALANCE_HISTORY, "balance_history")
    return balances.balance_drift(history, read_table(spark, source_dir, "charges"), read_table(spark, source_dir, "withdrawals"))


def fee_plan_breaches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled charges whose fee follows none of the merchant's fee plans in force."""
    plans = conform(spark.read.parquet(table_path(source_dir, "fee_plans")), FEE_PLANS, "fee_plans")
    return audit.fee_plan_breaches(read_table(spark, source_dir, "charges"), plans)


def split_withdrawals_job(spark: SparkSession, source_dir: str, threshold: Decimal = Decimal("10000.00")) -> DataFrame:
    """Paid requests below ``threshold`` that together reach it within 24 hours."""
    return audit.split_withdrawals(_payouts(spark, source_dir), threshold)


def unusual_merchant_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every merchant's days, scored by their distance from that merchant's usual day."""
    return audit.unusual_merchant_activity(_sources(spark, source_dir))


# --- sketches -----------------------------------------------------------------

def approx_ticket_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_ticket_quantiles(_sources(spark, source_dir))


def approx_latency_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_latency_quantiles(_sources(spark, source_dir))


def approx_active_merchants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_active_merchants(_sources(spark, source_dir))


# --- change log ---------------------------------------------------------------

def apply_charge_updates_job(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the change log into a stored charges table (created from the sources if absent)."""
    return charges_table.upsert_charges(spark, table or new_folder(spark, "charges_table"), read_table(spark, source_dir, "charges"),
                                        read_table(spark, source_dir, "charge_updates"))


def charge_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every charge's successive statuses with the time each was valid."""
    return changes.charge_status_history(read_table(spark, source_dir, "charges"), read_table(spark, source_dir, "charge_updates"))


def month_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants' months whose reported cash-in changes once logged changes are applied."""
    return changes.month_restatements(read_table(spark, source_dir, "charges"), read_table(spark, source_dir, "charge_updates"))


def monthly_closing_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Close every month as known at its end, stored by month under ``root``; a rerun replaces months."""
    root = root or new_folder(spark, "closings")
    closings = changes.monthly_closing(read_table(spark, source_dir, "charges"), read_table(spark, source_dir, "charge_updates"))
    # Checkpointed, as the months to write are found before they are written.
    dated = closings.withColumn("period", period(F.col("year"), F.col("month"))).checkpoint()
    return update_months(spark, root, dated, CLOSING)


# --- storage: ingest, snapshots, incremental refresh, export --------------------

def ingest_sources_job(spark: SparkSession, source_dir: str, target: str | None = None, url: str | None = None,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Store the five source tables as typed Parquet; row counts per table.

    With ``url``, a JDBC address, the tables come from that database instead of ``source_dir``.
    """
    if url is not None:
        return ingest.store_sources(ingest.read_jdbc_sources(spark, url, properties or {}), target or new_folder(spark, "ingest"))
    return ingest.ingest_parquet(spark, source_dir, target or new_folder(spark, "ingest"))


def refresh_snapshot_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the ledger as a new published version; returns the current version."""
    root = root or new_folder(spark, "snapshots")
    snapshot.refresh_snapshot(spark, _sources(spark, source_dir), root)
    return snapshot.current_snapshot(spark, root)


def incremental_ledger_refresh_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply new status changes to the stored ledger under ``root``."""
    root = root or new_folder(spark, "incremental")
    return snapshot.incremental_ledger_refresh(spark, read_parquet_sources(spark, source_dir), root)


def statement_csv_export_job(spark: SparkSession, source_dir: str, start_date: dt.date | None = None,
                             end_date: dt.date | None = None, merchant_name: str | None = None,
                             as_of: dt.date = AS_OF, export_root: str | None = None) -> DataFrame:
    """Write the period's statement lines as CSV and return the rows read back."""
    start_date, end_date = _period(as_of, start_date, end_date)
    lines = statement_lines_job(spark, source_dir, start_date, end_date, merchant_name, as_of)
    path = export.export_path(export_root or new_folder(spark, "exports"), start_date, end_date, merchant_name)
    export.write_statement_csv(lines, path)
    return export.read_statement_csv(spark, path)


# --- streaming ------------------------------------------------------------------

UNTIL_CAUGHT_UP = {"availableNow": True}


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_folder(spark, f"streams/{name}")
    return f"{root}/checkpoint", f"{root}/table"


def _stream(spark: SparkSession, source_dir: str, table: str):
    return streams.read_stream(spark, table_path(source_dir, table), table)


def stream_daily_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled cash-in and cash-out per merchant name and day, kept current from the charge and withdrawal streams."""
    checkpoint, table = _stream_folders(spark, "daily_flows")
    q = streams.start_daily_flows(_stream(spark, source_dir, "charges"), _stream(spark, source_dir, "withdrawals"),
                                  read_table(spark, source_dir, "merchants"), checkpoint, table, UNTIL_CAUGHT_UP)
    q.awaitTermination()
    return streams.read_daily_flows(spark, table)


def stream_charge_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest status, payment time and change count of every changed charge, from the change-log stream."""
    checkpoint, table = _stream_folders(spark, "charge_status")
    q = streams.start_charge_status(_stream(spark, source_dir, "charge_updates"), checkpoint, table, UNTIL_CAUGHT_UP)
    q.awaitTermination()
    return streams.read_charge_status(spark, table)


def stream_today_cash_in_job(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, merchant_name: str | None = None,
                             merchant_status: str | None = None) -> DataFrame:
    """The today card kept current from the charge stream."""
    checkpoint, table = _stream_folders(spark, "today_cash_in")
    q = streams.start_today_cash_in(_stream(spark, source_dir, "charges"), read_table(spark, source_dir, "merchants"),
                                    read_table(spark, source_dir, "balances"), as_of, checkpoint, table,
                                    UNTIL_CAUGHT_UP, merchant_name=merchant_name, merchant_status=merchant_status)
    q.awaitTermination()
    return streams.read_today_cash_in(spark, table)


def stream_hourly_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled cash-in per clock hour of payment from the charge stream; late rows update their hour."""
    checkpoint, table = _stream_folders(spark, "hourly_volume")
    q = streams.start_hourly_volume(_stream(spark, source_dir, "charges"), checkpoint, table, UNTIL_CAUGHT_UP)
    q.awaitTermination()
    return streams.read_hourly_volume(spark, table)


def stream_hourly_volume_watermark_job(spark: SparkSession, source_dir: str,
                                       allowed_lateness: str = "2 hours") -> DataFrame:
    """Hourly settled cash-in with bounded state: hours close after the allowed lateness."""
    checkpoint, table = _stream_folders(spark, "hourly_volume_watermarked")
    q = streams.start_hourly_volume_watermarked(_stream(spark, source_dir, "charges"), checkpoint, table,
                                                UNTIL_CAUGHT_UP, allowed_lateness)
    q.awaitTermination()
    return streams.read_hourly_volume(spark, table)


def stream_merchant_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime settled totals per merchant account from the charge and withdrawal streams."""
    checkpoint, table = _stream_folders(spark, "merchant_totals")
    q = streams.start_merchant_totals(_stream(spark, source_dir, "charges"), _stream(spark, source_dir, "withdrawals"),
                                      checkpoint, table, UNTIL_CAUGHT_UP)
    q.awaitTermination()
    return streams.read_merchant_totals(spark, table)


# --- models ---------------------------------------------------------------------

def expiry_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.expiry_prediction(_sources(spark, source_dir))


def volume_forecast_job(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                        horizon_days: int = 28) -> DataFrame:
    return models.volume_forecast(_sources(spark, source_dir), as_of, horizon_days)


# --- building blocks ------------------------------------------------------------

def daily_cash_in_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.daily_cash_in(_sources(spark, source_dir))


def daily_cash_out_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.daily_cash_out(_sources(spark, source_dir))


def direction_pivot_job(spark: SparkSession, source_dir: str, merchant_name: str | None = None) -> DataFrame:
    return balances.direction_pivot(_sources(spark, source_dir), merchant_name)


def creation_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets.creation_calendar(_sources(spark, source_dir))


def merchant_statement_by_account_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement.merchant_statement_by_account(_sources(spark, source_dir))


def payout_funding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payout with the merchant's balance just before it, and whether earlier receipts covered it."""
    return payments.payout_funding(_payouts(spark, source_dir), read_table(spark, source_dir, "charges"))


def payment_bursts_job(spark: SparkSession, source_dir: str, pause_minutes: int = 10) -> DataFrame:
    """Each merchant's payments in runs without a pause of more than ``pause_minutes``."""
    return payments.payment_bursts(read_table(spark, source_dir, "charges"), pause_minutes)


def frequent_amounts_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` amounts each merchant is paid most often."""
    return payments.frequent_amounts(read_table(spark, source_dir, "charges"), k)


def lookalike_merchants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of merchant names at most two typing errors apart."""
    shared_root(spark)
    return lookalikes.lookalike_merchants(read_table(spark, source_dir, "merchants"))


def stream_payment_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time from issuing each charge to the change that settled it, from the charge and change-log streams."""
    checkpoint, table = _stream_folders(spark, "payment_delay")
    q = streams.start_payment_delay(_stream(spark, source_dir, "charges"), _stream(spark, source_dir, "charge_updates"),
                                    checkpoint, table, UNTIL_CAUGHT_UP)
    q.awaitTermination()
    return streams.read_payment_delay(spark, table)


def stream_stuck_payouts_job(spark: SparkSession, source_dir: str, limit_hours: int = 24) -> DataFrame:
    """An alert for every withdrawal request not paid out within ``limit_hours``, from the stream of requests and payments."""
    checkpoint, table = _stream_folders(spark, "stuck_payouts")
    # The whole register is one batch, so its events needn't be sorted before.
    events = streams.payout_events(_stream(spark, source_dir, "payouts"))
    q = streams.start_stuck_payouts(events, checkpoint, table, UNTIL_CAUGHT_UP, limit_hours)
    q.awaitTermination()
    return streams.read_stuck_payouts(spark, table)


def volume_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a merchant's usual number of payments changed for good."""
    return trends.volume_shifts(read_table(spark, source_dir, "charges"))


def recurring_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal amounts that a merchant receives week after week or month after month."""
    return trends.recurring_payments(read_table(spark, source_dir, "charges"))
