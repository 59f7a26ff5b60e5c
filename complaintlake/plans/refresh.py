"""From fetched pages to the dashboard: land new pages, rebuild the stages, store every report.

A run writes its tables into a folder of its own.  Only when all of them are
finished does it name that folder in the table ``current_run``, so readers see the
stages and reports of one run together, and a run stopped half way changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions.columns import street_address
from complaintlake.operators.cleaning import response_stats
from complaintlake.plans.etl import refresh_dashboard_reports, run_complaint_etl
from complaintlake.plans.ingest import ingest_feed_pages_run, landed_feed_rows
from complaintlake.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from complaintlake.sources.tables import CodeTable, read_table, replace_table


@dataclass(frozen=True)
class DashboardRun:
    """The tables of one finished run."""

    folder: str

    @property
    def clean_path(self) -> str:
        return f"{self.folder}/etl/clean"

    @property
    def stage_shapes_path(self) -> str:
        return f"{self.folder}/etl/stage_shapes"

    def report_path(self, name: str) -> str:
        return f"{self.folder}/reports/{name}"


def run_feed_to_reports(
    spark: SparkSession, raw: DataFrame, pages: DataFrame, categories: CodeTable, dispositions: CodeTable, store: str
) -> DashboardRun:
    """Land ``pages`` beside the feed ``raw``, run the batch job over both and store every report.

    The landing under ``store`` keeps pages of earlier runs, each page once.
    """
    ingest_feed_pages_run(spark, pages, f"{store}/landing")
    landed = raw.unionByName(landed_feed_rows(spark, f"{store}/landing").select(*RAW_COLUMNS))
    run = DashboardRun(f"{store}/runs/{uuid.uuid4().hex}")
    result = run_complaint_etl(spark, landed, categories, dispositions, f"{run.folder}/etl")
    refresh_dashboard_reports(spark, result.clean_path, f"{run.folder}/reports")
    replace_table(spark.createDataFrame([(run.folder,)], "folder string").coalesce(1), f"{store}/current_run")
    return run


def current_run(spark: SparkSession, store: str) -> DashboardRun:
    """The last run under ``store`` that finished."""
    return DashboardRun(read_table(spark, f"{store}/current_run").first()["folder"])


def refresh_changes(transformed: DataFrame, fetched: DataFrame, low: int = 0, high: int = 365) -> DataFrame:
    """How the clean table changes when the rows of ``fetched`` join those of ``transformed``.

    Both are stored tables as ``transform_complaints`` gives them.  One row for each distinct clean
    row, apart from its z-score, whose number of copies changes: ``copies_before``, ``copies_after``
    and ``from_pages``, how many of the latter ``fetched`` brought.  New rows move the outlier
    limits, so old rows can come or go as well.  Only rows between the old and the new limits, and
    those of complaints that were fetched again, are compared.
    """
    columns = [c for c in CLEAN_COLUMNS if c != "zscore"]
    in_range = F.col("days_to_insp").between(low, high)
    old, new = transformed.where(in_range), fetched.where(in_range)
    before = response_stats(old)
    after = before.joined_with(response_stats(new))

    def copies(rows: DataFrame, earlier, later, pages) -> DataFrame:
        counted = [earlier.cast("long").alias("before"), later.cast("long").alias("after"), pages.cast("long").alias("pages")]
        return rows.withColumn("address", street_address("house_number", "house_street")).select(*columns, *counted)

    held = copies(old, before.keep_predicate(), after.keep_predicate(), F.lit(0))
    added = copies(new.where(after.keep_predicate()), F.lit(0), F.lit(1), F.lit(1))
    moved = held.where(F.col("before") != F.col("after"))
    again = held.where((F.col("before") == 1) & (F.col("after") == 1)).join(added.select("id").distinct(), "id", "left_semi")
    totals = moved.unionByName(again).unionByName(added).groupBy(*columns).agg(
        F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"), F.sum("pages").alias("from_pages")
    )
    return totals.where(F.col("copies_before") != F.col("copies_after"))
