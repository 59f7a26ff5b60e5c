"""Complaint versions: current state, state as of a date, and feed history.

The feed republishes a complaint whenever its record changes, stamping each
version with ``dobrundate`` (``yyyyMMddHHmmss`` text, so text order is time
order).  The latest version of a complaint is a ``max`` over a struct whose first
field is the stamp, followed by the other columns (so the pick is deterministic
even if two different rows share a stamp, NULL ranking lowest): Spark aggregates it partially in every task before the
shuffle, so a complaint (or a NULL-free hot key) with very many versions never
gathers its rows in one place.

History reports first collapse rows to one per (complaint, run date), which is
bounded by the number of feed runs, before any per-complaint window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.columns import borough_of, parse_run_date, parse_us_date
from complaintlake.schemas import RAW_COLUMNS

# Columns after the stamp, in the order in which they settle ties.
_TIE_DATES = ["inspection_date", "date_entered"]
_VALUE_COLUMNS = [*_TIE_DATES, *(c for c in RAW_COLUMNS if c not in ("complaint_number", "dobrundate", *_TIE_DATES))]


def _latest_by_key(df: DataFrame, order: list[str], carry: list[str]) -> DataFrame:
    """One row per complaint_number: the row greatest in ``order`` (NULL lowest)."""
    packed = F.struct(*[F.col(c) for c in order + carry]).alias("__v")
    latest = (
        df.where(F.col("complaint_number").isNotNull())
        .groupBy("complaint_number")
        .agg(F.max(packed).alias("__v"))
    )
    return latest.select("complaint_number", *[F.col(f"__v.{c}").alias(c) for c in order + carry])


def current_complaints(raw: DataFrame) -> DataFrame:
    """Latest published version of every complaint (greatest ``dobrundate``)."""
    latest = _latest_by_key(raw, ["dobrundate"], _VALUE_COLUMNS)
    return latest.select(*RAW_COLUMNS)


def current_dates(raw: DataFrame) -> DataFrame:
    """``complaint_number``, ``inspection_date`` and ``date_entered`` of :func:`current_complaints`.

    The two dates come first among the columns that settle ties, so no other column is shuffled.
    """
    return _latest_by_key(raw, ["dobrundate"], _TIE_DATES).drop("dobrundate")


def published_by(as_of: dt.date | str):
    """Text predicate on ``dobrundate`` keeping every stamp dated on or before ``as_of``.

    Stamps sort as text in time order, so this plain comparison can be handed to
    the Parquet reader to skip row groups; the exact run-date test follows it.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.col("dobrundate") < F.lit((as_of + dt.timedelta(days=1)).strftime("%Y%m%d"))


def complaints_as_of(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """State of every complaint as published on or before ``as_of``."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    visible = raw.where(published_by(as_of)).where(parse_run_date("dobrundate") <= F.lit(as_of))
    return current_complaints(visible)


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming versions into a current-state table by complaint number.

    ``current`` has the 15 raw columns; ``incoming`` also has ``fetched_at`` and
    ``page_id``.  Per complaint the greatest stamp wins (NULL lowest); on equal
    stamps an incoming row beats a current one, then the later fetch, then the
    greater page id.  Reapplying the same incoming rows changes nothing.
    """
    cur = current.select(
        *RAW_COLUMNS,
        F.lit(0).alias("__source"),
        F.lit(None).cast("timestamp_ntz").alias("__fetched_at"),
        F.lit(None).cast("long").alias("__page_id"),
    )
    new = incoming.select(
        *RAW_COLUMNS,
        F.lit(1).alias("__source"),
        F.col("fetched_at").cast("timestamp_ntz").alias("__fetched_at"),
        F.col("page_id").cast("long").alias("__page_id"),
    )
    order = ["dobrundate", "__source", "__fetched_at", "__page_id"]

    def latest(df: DataFrame, name: str) -> DataFrame:
        return _latest_by_key(df, order, _VALUE_COLUMNS).select("complaint_number", F.struct(*order, *_VALUE_COLUMNS).alias(name))

    # a join, not a union: current rows that were just grouped by complaint number aren't shuffled again
    both = latest(cur, "__old").join(latest(new, "__new"), "complaint_number", "full")
    merged = both.select("complaint_number", F.greatest("__old", "__new").alias("__v"))
    return merged.select("complaint_number", "__v.*").select(*RAW_COLUMNS)


ROWS_TOGETHER = 10_000  # rows of one complaint, a few megabytes, that one task may take as they are


def complaint_history(raw: DataFrame) -> DataFrame:
    """Every state in which a complaint was published and the period for which it held.

    Consecutive versions that agree in all columns but the stamp form one period.
    ``valid_from`` is the stamp of its first version, ``valid_to`` that of the
    next period, NULL for the current one.  The window runs over one row per
    complaint and stamp.  If a complaint has more than ``ROWS_TOGETHER`` rows, repeated
    ones are reduced before they are dealt by complaint, so they never gather in one task.
    """
    states = [c for c in RAW_COLUMNS if c not in ("complaint_number", "dobrundate")]
    rows = raw.where(F.col("complaint_number").isNotNull())
    most = rows.groupBy("complaint_number").count().agg(F.max("count")).first()[0]
    if most is None or most <= ROWS_TOGETHER:
        rows = rows.repartition("complaint_number")  # serves the grouping and the window: one shuffle, not two
    versions = rows.groupBy("complaint_number", "dobrundate").agg(F.max(F.struct(*_VALUE_COLUMNS)).alias("state"))
    in_order = Window.partitionBy("complaint_number").orderBy(F.col("dobrundate").asc_nulls_first())
    periods = versions.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return periods.select(
        "complaint_number",
        *[F.col(f"state.{c}").alias(c) for c in states],
        F.col("dobrundate").alias("valid_from"),
        F.lead("dobrundate").over(in_order).alias("valid_to"),
    )


def _runs(raw: DataFrame) -> DataFrame:
    return raw.select("complaint_number", *_VALUE_COLUMNS, "dobrundate", parse_run_date("dobrundate").alias("run_date"))


def duplicate_complaint_versions(raw: DataFrame) -> DataFrame:
    """Complaint numbers seen in more than one row: rows, versions, first and last run."""
    return (
        _runs(raw)
        .where(F.col("complaint_number").isNotNull())
        .groupBy("complaint_number")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("dobrundate").alias("n_versions"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .where(F.col("n_rows") > 1)
    )


def feed_run_summary(raw: DataFrame) -> DataFrame:
    """Per run date: rows published, complaints touched, complaints first seen."""
    runs = _runs(raw)
    per_run = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("complaint_number").alias("complaints"),
    )
    first_seen = (
        runs.where(F.col("complaint_number").isNotNull())
        .groupBy("complaint_number")
        .agg(F.min("run_date").alias("run_date"))
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("first_seen"))
    )
    return (
        per_run.join(first_seen, "run_date", "left")
        .select("run_date", "n_rows", "complaints", F.coalesce("first_seen", F.lit(0)).cast("long").alias("first_seen"))
        .orderBy("run_date")
    )


def backlog_by_run_date(raw: DataFrame) -> DataFrame:
    """For every run date: complaints known so far and those still awaiting inspection.

    Each complaint contributes +1 to ``known`` on its first run date and a
    change of its open flag (+1 or -1) on each run date where its latest
    version flips between open and inspected.  Running sums over the run dates
    (one row per feed run) give both figures without rebuilding the state for
    every date.
    """
    per_run = (
        _runs(raw)
        .where(F.col("complaint_number").isNotNull())
        .groupBy("complaint_number", "run_date")
        .agg(F.max(F.struct("dobrundate", "inspection_date")).alias("__v"))
        .select("complaint_number", "run_date", F.col("__v.inspection_date").isNull().cast("int").alias("open"))
    )
    by_complaint = Window.partitionBy("complaint_number").orderBy("run_date")
    previous = F.lag("open").over(by_complaint)
    deltas = per_run.select(
        "run_date",
        F.when(previous.isNull(), 1).otherwise(0).alias("d_known"),
        (F.col("open") - F.coalesce(previous, F.lit(0))).alias("d_open"),
    )
    per_date = deltas.groupBy("run_date").agg(F.sum("d_known").alias("d_known"), F.sum("d_open").alias("d_open"))
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.select(
        "run_date",
        F.sum("d_known").over(running).cast("long").alias("known"),
        F.sum("d_open").over(running).cast("long").alias("open"),
    )


def pending_backlog(current: DataFrame) -> DataFrame:
    """Per borough: complaints currently awaiting inspection and the oldest entry."""
    return (
        current.where(F.col("inspection_date").isNull())
        .select(borough_of("complaint_number").alias("borough"), parse_us_date("date_entered").alias("entered"))
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("pending"), F.min("entered").alias("oldest_entry"))
        .orderBy(F.col("borough").asc_nulls_last())
    )


def inspection_waiting_curve(raw: DataFrame) -> DataFrame:
    """Per borough and number of days, the share of complaints still waiting for an inspection.

    This is the Kaplan-Meier estimate: complaints without an inspection count as
    waiting until the latest run date of the feed.  Complaints that were inspected
    before they were entered are ignored.
    """
    last_run = raw.select(F.max(parse_run_date("dobrundate"))).scalar()
    entered, inspected = parse_us_date("date_entered"), parse_us_date("inspection_date")
    waits = current_dates(raw).where(F.col("date_entered").isNotNull()).select(
        borough_of("complaint_number").alias("borough"),
        F.datediff(F.coalesce(inspected, last_run), entered).cast("long").alias("days"),
        F.col("inspection_date").isNotNull().alias("was_inspected"),
    )
    days = waits.where("days >= 0").groupBy("borough", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("was_inspected").alias("inspected")
    )
    longest_first = Window.partitionBy("borough").orderBy(F.desc("days"))
    curve = days.withColumn("at_risk", F.sum("n").over(longest_first)).where("inspected > 0")
    so_far = Window.partitionBy("borough").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.product(1 - F.col("inspected") / F.col("at_risk")).over(so_far)
    return curve.select("borough", "days", "at_risk", "inspected", waiting.alias("still_waiting"))
