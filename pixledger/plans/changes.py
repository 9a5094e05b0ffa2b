"""The charge status change log applied to the charges table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.functions.money import or_zero
from pixledger.operators.crowded import crowded
from pixledger.operators.numbering import number_rows
from pixledger.schemas import SETTLED_CHARGE
from pixledger.sources.tables import Sources

ADJUSTMENT = T.DecimalType(29, 2)


def latest_changes(updates: DataFrame) -> DataFrame:
    """One row per charge: its winning change and the number of change rows.

    The winner has the latest ``changed_at``; ties go to the greatest status
    in binary order, then the latest ``paid_at`` with nulls lowest. That is
    the maximum of the struct (changed_at, status, paid_at), an aggregate
    that combines partially in every task, so arrival order, repeats and a
    charge with very many changes do not matter.
    """
    winner = F.max(F.struct("changed_at", "status", "paid_at"))
    return updates.groupBy("charge_id").agg(winner.alias("w"), F.count(F.lit(1)).alias("changes")).select(
        "charge_id", F.col("w.status").alias("status"), F.col("w.paid_at").alias("paid_at"),
        F.col("w.changed_at").alias("changed_at"), "changes")


def apply_charge_updates(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Charges with the latest change of each applied to status and paid_at.

    Applying the same log again, or any part of it again, changes nothing,
    since only the maximum change per charge counts.
    """
    latest = latest_changes(updates).select(
        "charge_id", F.col("status").alias("_status"), F.col("paid_at").alias("_paid_at"),
        F.col("changed_at").alias("last_changed_at"))
    merged = charges.join(latest, "charge_id", "left")
    changed = F.col("last_changed_at").isNotNull()
    return merged.select(
        "charge_id", "merchant_id", "created_at",
        F.when(changed, F.col("_paid_at")).otherwise(F.col("paid_at")).alias("paid_at"),
        F.when(changed, F.col("_status")).otherwise(F.col("status")).alias("status"),
        "amount", "fee", "net", "txid", "payer_message", "last_changed_at")


def charges_after_updates(sources: Sources) -> DataFrame:
    return apply_charge_updates(sources.charges, sources.charge_updates)


def charge_status_history(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Every charge's versions of status and payment time, each with the time it was valid.

    The first version is the charge as stored; each later one is a logged
    change that altered it. A charge and its changes are shuffled once and
    compared in order of time. Only charges with more changes than one task
    may take are spread over many.
    """
    large = crowded(updates, ["charge_id"])
    return _versions(charges.where(~large), updates.where(~large)).unionByName(
        _spread_versions(charges.where(large), updates.where(large)))


def _versions(charges: DataFrame, updates: DataFrame) -> DataFrame:
    stored = charges.select("charge_id", F.lit(False).alias("_change"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), "status", "paid_at")
    changes = updates.select("charge_id", F.lit(True).alias("_change"), F.col("changed_at").alias("valid_from"), "status", "paid_at")
    time = [F.col("_change"), F.col("valid_from").asc_nulls_first()]
    in_time = Window.partitionBy("charge_id").orderBy(*time)
    # Of changes at one time the winner comes first. Charges that aren't stored begin with a change.
    ranked = Window.partitionBy("charge_id").orderBy(*time, F.col("status").desc_nulls_last(), F.col("paid_at").desc_nulls_last())

    def differs(order: WindowSpec, *columns: str) -> Column:
        return ~F.struct(*columns).eqNullSafe(F.lag(F.struct(*columns)).over(order))

    # These rows take far less room shuffled than sorted, so Spark would put too many into one task.
    tasks = int(charges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    states = stored.unionByName(changes).where("charge_id IS NOT NULL").repartition(tasks, "charge_id").select(
        "*", differs(ranked, "_change", "valid_from").alias("_wins"),
        F.first("_change").over(ranked.rowsBetween(Window.unboundedPreceding, 0)).alias("_unknown")).where("(_wins OR NOT _change) AND NOT _unknown")
    versions = states.withColumn("_altered", differs(in_time, "status", "paid_at")).where("_altered").select(
        "*", F.row_number().over(in_time).cast("long").alias("_at"), F.lead("valid_from").over(in_time).alias("valid_to"),
        F.count_if(F.col("valid_from").isNull()).over(Window.partitionBy("charge_id")).alias("_starts"))
    # One start a charge; should it be stored twice with different states, its versions count from either.
    return versions.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("long"), "_starts"))).select(
        "charge_id", (F.col("_at") - F.col("_start") + 1).alias("version"), "status", "paid_at", "valid_from", "valid_to")


def _spread_versions(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """The same for charges with any number of changes.

    Versions are numbered in one global order and compared with their
    neighbours by equi-joins on these numbers.
    """
    first = charges.select("charge_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "status", "paid_at")
    changes = updates.groupBy("charge_id", F.col("changed_at").alias("valid_from")).agg(
        F.max(F.struct("status", "paid_at")).alias("_w")).select("charge_id", "valid_from", "_w.status", "_w.paid_at")
    states = first.unionByName(changes.join(charges.select("charge_id"), "charge_id", "left_semi"))
    order = [F.col("charge_id"), F.col("valid_from").asc_nulls_first()]

    numbered = number_rows(states, order, "_at")
    before = numbered.select((F.col("_at") + 1).alias("_at"), F.struct("charge_id", "status", "paid_at").alias("_before"))
    same = F.struct("charge_id", "status", "paid_at").eqNullSafe(F.col("_before"))
    versions = number_rows(numbered.join(before, "_at", "left").where(~same).drop("_at", "_before"), order, "_at")

    after = versions.where(F.col("valid_from").isNotNull()).select(
        (F.col("_at") - 1).alias("_at"), F.col("valid_from").alias("valid_to"))
    starts = versions.where(F.col("valid_from").isNull()).select("charge_id", F.col("_at").alias("_start"))
    return versions.join(after, "_at", "left").join(starts, "charge_id").select(
        "charge_id", (F.col("_at") - F.col("_start") + 1).alias("version"), "status", "paid_at", "valid_from", "valid_to")


def month_restatements(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Merchants' months whose settled cash-in differs once logged changes are applied.

    Each charge counts once as stored and once as changed, in the month of
    either payment time.
    """
    latest = latest_changes(updates).select("charge_id", F.struct("status", "paid_at").alias("_new"))
    stored = F.struct("status", "paid_at")
    both = charges.join(latest, "charge_id", "left").select("merchant_id", "net", F.inline(F.array(
        F.struct(F.lit(False).alias("restated"), stored.alias("state")),
        F.struct(F.lit(True).alias("restated"), F.coalesce("_new", stored).alias("state")))))
    paid = both.where(F.col("state.status").isin(list(SETTLED_CHARGE)) & F.col("state.paid_at").isNotNull())
    months = paid.groupBy("merchant_id", F.year("state.paid_at").alias("year"), F.month("state.paid_at").alias("month")).agg(
        F.count_if(~F.col("restated")).alias("reported_charges"), F.count_if("restated").alias("restated_charges"),
        or_zero(F.sum(F.when(~F.col("restated"), F.col("net")))).alias("reported_net"),
        or_zero(F.sum(F.when(F.col("restated"), F.col("net")))).alias("restated_net"))
    return months.where("reported_charges != restated_charges OR reported_net != restated_net").withColumn(
        "adjustment", (F.col("restated_net") - F.col("reported_net")).cast("decimal(29,2)"))


def monthly_closing(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Settled cash-in per merchant and month as known at the month's end, with later changes as adjustments.

    A charge counts in its month of payment if it was settled by the end of
    that month. A change learned of later adjusts the month that learned of it,
    so a closed month never changes. A charge is looked at only in the months
    in which it was changed or paid, never in all months of history.
    """
    month_number = lambda at: F.year(at) * 12 + F.month(at) - 1
    paid_month = F.when(F.col("status").isin(list(SETTLED_CHARGE)), month_number("paid_at")).alias("paid")
    # Per charge, its state at the end of each month that changed it: at most one a month.
    ends = updates.groupBy("charge_id", month_number("changed_at").alias("since")).agg(
        F.max(F.struct("changed_at", "status", "paid_at")).alias("_w")).select("charge_id", "since", "_w.status", "_w.paid_at")
    changed = ends.groupBy("charge_id").agg(F.sort_array(F.collect_list(F.struct("since", paid_month))).alias("_changed"))

    stored = F.array(F.struct(F.lit(-1).alias("since"), paid_month))
    changes = F.coalesce("_changed", F.array().cast("array<struct<since: int, paid: int>>"))
    states = charges.join(changed, "charge_id", "left").select(
        "merchant_id", "net", F.concat(stored, changes).alias("state"), changes.alias("next"))
    steps = states.select("merchant_id", "net", F.inline(F.arrays_zip("state", "next")))
    paid, since, then, learned = F.col("state.paid"), F.col("state.since"), F.col("next.paid"), F.col("next.since")
    in_force = (paid > since) & (learned.isNull() | (paid < learned))
    counted = lambda settled: F.coalesce(settled.cast("int"), F.lit(0))

    def booking(month, closed, adjusted):
        return F.struct(month.alias("_month"), closed.alias("closed"), adjusted.alias("adjusted"))

    booked = steps.select("merchant_id", "net", F.inline(F.array(
        booking(F.when(in_force, paid), F.lit(True), F.lit(0)),
        booking(learned, F.coalesce(then == learned, F.lit(False)), counted(then < learned) - counted(paid < learned)))))
    months = booked.where("_month IS NOT NULL AND (closed OR adjusted != 0)").groupBy("merchant_id", "_month").agg(
        F.count_if("closed").alias("charges"), or_zero(F.sum(F.when(F.col("closed"), F.col("net")))).alias("net"),
        F.count_if(F.col("adjusted") != 0).alias("adjusted_charges"),
        or_zero(F.sum(F.col("net") * F.col("adjusted")), ADJUSTMENT).cast(ADJUSTMENT).alias("adjustment"))
    return months.select("merchant_id", F.floor(F.col("_month") / 12).cast("int").alias("year"),
                         (F.col("_month") % 12 + 1).alias("month"), "charges", "net", "adjusted_charges", "adjustment")


APPLY_CHARGE_UPDATES_SQL = """
WITH w AS (
    SELECT charge_id, arg_max({'s': status, 'p': paid_at}, k).s AS status,
           arg_max({'s': status, 'p': paid_at}, k).p AS paid_at, MAX(changed_at) AS changed_at
    FROM (SELECT *, (changed_at, status, COALESCE(paid_at, TIMESTAMP '0001-01-01')) AS k FROM charge_updates)
    GROUP BY charge_id
)
SELECT c.charge_id, c.merchant_id, c.created_at,
       CASE WHEN w.charge_id IS NULL THEN c.paid_at ELSE w.paid_at END AS paid_at,
       CASE WHEN w.charge_id IS NULL THEN c.status ELSE w.status END AS status,
       c.amount, c.fee, c.net, c.txid, c.payer_message, w.changed_at AS last_changed_at
FROM charges c LEFT JOIN w ON w.charge_id = c.charge_id
"""

CHARGE_STATUS_HISTORY_SQL = """
WITH states AS (
    SELECT charge_id, CAST(NULL AS TIMESTAMP) AS valid_from, status, paid_at FROM charges
    UNION ALL
    SELECT charge_id, changed_at, status, paid_at FROM charge_updates WHERE charge_id IN (SELECT charge_id FROM charges)
    QUALIFY row_number() OVER (PARTITION BY charge_id, changed_at ORDER BY status DESC, paid_at DESC NULLS LAST) = 1
), compared AS (
    SELECT *, row_number() OVER w AS n, lag(status) OVER w AS old_status, lag(paid_at) OVER w AS old_paid_at
    FROM states WINDOW w AS (PARTITION BY charge_id ORDER BY valid_from NULLS FIRST)
)
SELECT charge_id, row_number() OVER w AS version, status, paid_at, valid_from, lead(valid_from) OVER w AS valid_to
FROM compared WHERE n = 1 OR status IS DISTINCT FROM old_status OR paid_at IS DISTINCT FROM old_paid_at
WINDOW w AS (PARTITION BY charge_id ORDER BY valid_from NULLS FIRST)
"""

MONTH_RESTATEMENTS_SQL = """
WITH restated AS (""" + APPLY_CHARGE_UPDATES_SQL + """), states AS (
    SELECT merchant_id, status, paid_at, net, 0 AS r FROM charges
    UNION ALL SELECT merchant_id, status, paid_at, net, 1 FROM restated
), months AS (
    SELECT merchant_id, CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
           COUNT(*) FILTER (r = 0) AS reported_charges, COUNT(*) FILTER (r = 1) AS restated_charges,
           CAST(COALESCE(SUM(net) FILTER (r = 0), 0) AS DECIMAL(28,2)) AS reported_net,
           CAST(COALESCE(SUM(net) FILTER (r = 1), 0) AS DECIMAL(28,2)) AS restated_net
    FROM states WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(restated_net - reported_net AS DECIMAL(29,2)) AS adjustment FROM months
WHERE reported_charges <> restated_charges OR reported_net <> restated_net
"""

# Every charge at the start and end of every month.
MONTHLY_CLOSING_SQL = """
WITH times AS (
    SELECT paid_at AS t FROM charges UNION ALL SELECT paid_at FROM charge_updates UNION ALL SELECT changed_at FROM charge_updates
), months AS (
    SELECT unnest(generate_series(date_trunc('month', MIN(t))::TIMESTAMP, MAX(t), INTERVAL 1 MONTH)) AS s FROM times
), ends AS (
    SELECT s AS t FROM months UNION SELECT s + INTERVAL 1 MONTH FROM months
), newest AS (
    SELECT t, charge_id, arg_max({'s': status, 'p': paid_at}, (changed_at, status, COALESCE(paid_at, TIMESTAMP '0001-01-01'))) AS w
    FROM ends JOIN charge_updates ON changed_at < t GROUP BY ALL
), known AS (
    SELECT ends.t, c.charge_id, c.merchant_id, c.net, CASE WHEN w IS NULL THEN c.status ELSE w.s END AS status,
           CASE WHEN w IS NULL THEN c.paid_at ELSE w.p END AS paid_at
    FROM charges c CROSS JOIN ends LEFT JOIN newest n ON n.t = ends.t AND n.charge_id = c.charge_id
), settled AS (
    SELECT * FROM known WHERE status IN ('CONCLUIDO', 'CONCLUIDA') AND paid_at < t
), compared AS (
    SELECT s, COALESCE(b.merchant_id, a.merchant_id) AS merchant_id, COALESCE(b.net, a.net) AS net,
           b.charge_id IS NOT NULL AND b.paid_at >= s AS closed, a.charge_id IS NOT NULL AS old,
           b.charge_id IS NOT NULL AND b.paid_at < s AS new
    FROM (SELECT s, charge_id FROM months, charges) m
    LEFT JOIN settled a ON a.t = s AND a.charge_id = m.charge_id
    LEFT JOIN settled b ON b.t = s + INTERVAL 1 MONTH AND b.charge_id = m.charge_id
)
SELECT merchant_id, CAST(year(s) AS INTEGER) AS year, CAST(month(s) AS INTEGER) AS month, COUNT(*) FILTER (closed) AS charges,
       CAST(COALESCE(SUM(net) FILTER (closed), 0) AS DECIMAL(28,2)) AS net, COUNT(*) FILTER (old <> new) AS adjusted_charges,
       CAST(COALESCE(SUM(net) FILTER (new), 0) - COALESCE(SUM(net) FILTER (old), 0) AS DECIMAL(29,2)) AS adjustment
FROM compared WHERE closed OR old OR new GROUP BY merchant_id, s
HAVING COUNT(*) FILTER (closed) > 0 OR COUNT(*) FILTER (old <> new) > 0
"""
