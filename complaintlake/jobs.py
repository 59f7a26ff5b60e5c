"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet table per name: ``complaints_raw``,
``category_codes``, ``disposition_codes`` and ``feed_pages``
(``<folder>/<name>.parquet``).  Every job returns a DataFrame.  Jobs that store
tables write them below ``store`` (by default a fresh folder under the
cluster's ``spark.checkpoint.dir``) and return what they stored, read back.

Reports over the clean table either build the clean rows from the raw tables
(the default, so each job stands alone) or read a clean table stored by
:func:`run_complaint_etl` when ``clean_table`` is given.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators import buildings, cleaning, enrich, quality, risk, versions
from complaintlake.plans import etl, ingest, refresh, reports
from complaintlake.schemas import ENRICHED_SCHEMA, RAW_COLUMNS
from complaintlake.sources import feed_pages as pages_io
from complaintlake.sources import tables as io
from complaintlake.storage import new_store, table_state


class ComplaintTables:
    """Lazily read inputs and derived stages of one folder of tables.

    With ``fmt="csv"`` the feed and both code tables are headered CSV files
    (``<name>.csv``) instead of Parquet tables.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str, fmt: str = "parquet") -> str:
        return f"{self.folder}/{name}.{fmt}"

    @cached_property
    def raw(self) -> DataFrame:
        if self.fmt == "csv":
            return io.read_raw_csv(self.spark, self.path("complaints_raw", "csv"), multi_line=True)
        return io.read_raw_complaints(self.spark, self.path("complaints_raw"))

    @cached_property
    def categories(self) -> io.CodeTable:
        return io.load_category_codes(self.spark, self.path("category_codes", self.fmt), self.fmt)

    @cached_property
    def dispositions(self) -> io.CodeTable:
        return io.load_disposition_codes(self.spark, self.path("disposition_codes", self.fmt), self.fmt)

    @cached_property
    def pages(self) -> DataFrame:
        return self.spark.read.parquet(self.path("feed_pages"))

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_complaints(self.raw, self.categories, self.dispositions)

    @cached_property
    def transformed(self) -> DataFrame:
        return cleaning.transform_complaints(self.enriched)

    @cached_property
    def in_range(self) -> DataFrame:
        return cleaning.filter_response_range(self.transformed)

    @cached_property
    def stats(self) -> cleaning.ZScore:
        return cleaning.response_stats(self.in_range)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_complaints(self.transformed, stats=self.stats)[0]

    @cached_property
    def current(self) -> DataFrame:
        return versions.current_complaints(self.raw)


def _clean(spark: SparkSession, tables_dir: str, clean_table: str | None) -> DataFrame:
    if clean_table:
        return io.read_table(spark, clean_table)
    return ComplaintTables(spark, tables_dir).clean


# ---------------------------------------------------------------- sources


def read_raw_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed as 15 text columns, empty strings read as NULL."""
    return ComplaintTables(spark, tables_dir).raw


def load_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated complaint-category lookup (code, description)."""
    return ComplaintTables(spark, tables_dir).categories.df


def load_disposition_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated disposition-outcome lookup (code, description)."""
    return ComplaintTables(spark, tables_dir).dispositions.df


def read_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint rows of the latest successful attempt of every fetched page."""
    return pages_io.read_feed_pages(ComplaintTables(spark, tables_dir).pages)


def write_enriched_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the enriched rows as a headered CSV snapshot and read it back."""
    store = store or new_store(spark, "enriched_snapshot")
    io.write_csv_snapshot(ComplaintTables(spark, tables_dir).enriched, f"{store}/enriched")
    return io.read_csv_snapshot(spark, f"{store}/enriched", ENRICHED_SCHEMA)


# ---------------------------------------------------------------- column functions


def sentence_case_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw status with only its first character upper case."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("status", C.sentence_case("status").alias("status_sentence"))


def zip5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw postal code cut to five characters."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("zip_code", C.zip5("zip_code").alias("zip"))


def street_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House number and street joined into one address text."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("house_number", "house_street", C.street_address("house_number", "house_street").alias("address"))


def parse_us_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry, disposition and inspection dates parsed from month/day/year text."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select(
        "complaint_number",
        C.parse_us_date("date_entered").alias("report_date"),
        C.parse_us_date("disposition_date").alias("disp_date"),
        C.parse_us_date("inspection_date").alias("insp_date"),
    )


def parse_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run date of each publication stamp."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("dobrundate", C.parse_run_date("dobrundate").alias("run_date"))


def days_to_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed days from entry to inspection; NULL for an exactly 'Active' status."""
    raw = ComplaintTables(spark, tables_dir).raw
    days = C.days_to_inspection("status", C.parse_us_date("date_entered"), C.parse_us_date("inspection_date"))
    return raw.select("complaint_number", "status", days.alias("days_to_insp"))


def default_special_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Special district with 'No' for a missing value."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("complaint_number", C.default_special_district("special_district").alias("special_district"))


def resolution_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Pending' without an inspection date, 'Resolved' with one."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("complaint_number", "inspection_date", C.resolution_status("inspection_date").alias("comp_resolution"))


def classify_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome action of each disposition code."""
    raw = ComplaintTables(spark, tables_dir).raw
    return raw.select("complaint_number", "disposition_code", C.classify_action("disposition_code").alias("action"))


def report_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day of each typed complaint's entry month."""
    t = ComplaintTables(spark, tables_dir).transformed
    return t.select("id", "report_date", C.report_month("report_date").alias("month"))


def report_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year of each typed complaint's entry date."""
    t = ComplaintTables(spark, tables_dir).transformed
    return t.select("id", "report_date", C.report_year("report_date").alias("year"))


def per_capita_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed complaints per 100,000 residents of each known borough."""
    return reports.per_capita_report(ComplaintTables(spark, tables_dir).transformed)


def percent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's share of typed complaints as a percentage label."""
    return reports.borough_share(ComplaintTables(spark, tables_dir).transformed)


# ---------------------------------------------------------------- lookups and stages


def attach_category_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw complaint with its category label."""
    t = ComplaintTables(spark, tables_dir)
    out = enrich.attach_category_description(t.raw, t.categories)
    return out.select("complaint_number", "complaint_category", "complaint_description")


def attach_disposition_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw complaint with its disposition label."""
    t = ComplaintTables(spark, tables_dir)
    out = enrich.attach_disposition_description(t.raw, t.dispositions)
    return out.select("complaint_number", "disposition_code", "bis_description")


def attach_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw complaint with its borough."""
    raw = ComplaintTables(spark, tables_dir).raw
    return enrich.attach_borough(raw).select("complaint_number", "borough")


def attach_population(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    """Clean complaints of known boroughs with the borough population."""
    clean = _clean(spark, tables_dir, clean_table)
    return enrich.attach_population(clean).select("id", "borough", "population")


def enrich_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Enriched rows; also replaces the headered CSV snapshot under ``store``."""
    store = store or new_store(spark, "enrich_complaints")
    enriched = ComplaintTables(spark, tables_dir).enriched
    io.write_csv_snapshot(enriched, f"{store}/enriched_snapshot")
    return enriched


def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows under the library's canonical column names."""
    return cleaning.canonical_columns(ComplaintTables(spark, tables_dir).enriched)


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw complaints with all seven required fields present."""
    return cleaning.require_fields(ComplaintTables(spark, tables_dir).raw)


def transform_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Typed complaints, stored as the transformed stage table and read back."""
    store = store or new_store(spark, "transform_complaints")
    io.replace_table(ComplaintTables(spark, tables_dir).transformed, f"{store}/transformed")
    return io.read_table(spark, f"{store}/transformed")


def filter_response_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed complaints inspected 0 to 365 days after entry."""
    return ComplaintTables(spark, tables_dir).in_range


def add_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table z-score of days to inspection for complaints inspected within a year."""
    t = ComplaintTables(spark, tables_dir)
    return cleaning.add_zscore(t.in_range, t.stats).select("id", "borough", "days_to_insp", "zscore")


def filter_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints inspected within a year whose z-score is below two in absolute value."""
    t = ComplaintTables(spark, tables_dir)
    scored = cleaning.add_zscore(t.in_range, t.stats)
    return cleaning.filter_outliers(scored, t.stats).select("id", "borough", "days_to_insp", "zscore")


def clean_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Clean complaints, stored as the clean table (replacing it) and read back."""
    store = store or new_store(spark, "clean_complaints")
    io.replace_table(ComplaintTables(spark, tables_dir).clean, f"{store}/clean")
    return io.read_table(spark, f"{store}/clean")


def replace_clean_table(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Full refresh of the stored clean table; returns the table read back."""
    return clean_complaints(spark, tables_dir, store)


def run_complaint_etl(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The whole batch job; returns the stored clean table."""
    t = ComplaintTables(spark, tables_dir)
    result = etl.run_complaint_etl(spark, t.raw, t.categories, t.dispositions, store or new_store(spark, "complaint_etl"))
    return io.read_table(spark, result.clean_path)


def read_clean_table(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The clean table the batch job stored, read back as report input."""
    if store and table_state(spark, f"{store}/clean"):
        return io.read_table(spark, f"{store}/clean")
    return run_complaint_etl(spark, tables_dir, store)


def stage_shapes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Row and column counts per stage, as stored by the batch job."""
    t = ComplaintTables(spark, tables_dir)
    result = etl.run_complaint_etl(spark, t.raw, t.categories, t.dispositions, store or new_store(spark, "complaint_etl"))
    return etl.stage_shapes(spark, result)


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run the batch job, then recompute and store every dashboard report."""
    store = store or new_store(spark, "dashboard")
    t = ComplaintTables(spark, tables_dir)
    result = etl.run_complaint_etl(spark, t.raw, t.categories, t.dispositions, f"{store}/etl")
    return etl.refresh_dashboard_reports(spark, result.clean_path, f"{store}/reports")


# ---------------------------------------------------------------- reports over the clean table


def borough_summary(spark, tables_dir, clean_table=None):
    """Per known borough: complaints, complaints per 100,000 residents, mean days to inspection."""
    return reports.borough_summary(_clean(spark, tables_dir, clean_table))


def response_percentiles(spark, tables_dir, clean_table=None):
    """Per borough: exact 25th, 50th, 75th and 90th percentiles of days to inspection."""
    return reports.response_percentiles(_clean(spark, tables_dir, clean_table))


def response_box_stats(spark, tables_dir, clean_table=None):
    """Per borough: minimum, quartiles and maximum of days to inspection."""
    return reports.response_box_stats(_clean(spark, tables_dir, clean_table))


def response_times(spark, tables_dir, clean_table=None):
    """Every clean complaint's borough and days to inspection, unaggregated."""
    return reports.response_times(_clean(spark, tables_dir, clean_table))


def action_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per outcome action, largest first."""
    return reports.action_counts(_clean(spark, tables_dir, clean_table))


def action_share(spark, tables_dir, clean_table=None):
    """Each outcome action's count and percentage share of clean complaints."""
    return reports.action_share(_clean(spark, tables_dir, clean_table))


def yearly_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per calendar year of entry."""
    return reports.yearly_counts(_clean(spark, tables_dir, clean_table))


def monthly_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per entry month from January 2016."""
    return reports.monthly_counts(_clean(spark, tables_dir, clean_table))


def monthly_counts_by_borough(spark, tables_dir, clean_table=None):
    """Clean complaints per entry month (from January 2016) and borough."""
    return reports.monthly_counts_by_borough(_clean(spark, tables_dir, clean_table))


def yearly_action_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per entry year and outcome action."""
    return reports.yearly_action_counts(_clean(spark, tables_dir, clean_table))


def zip_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per (borough, postal code) pair."""
    return reports.zip_counts(_clean(spark, tables_dir, clean_table))


def building_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per (building id, street address) pair."""
    return reports.building_counts(_clean(spark, tables_dir, clean_table))


def category_counts(spark, tables_dir, clean_table=None):
    """Clean complaints per (category code, label) pair."""
    return reports.category_counts(_clean(spark, tables_dir, clean_table))


def top_zips(spark, tables_dir, n=3, clean_table=None):
    """The n (borough, postal code) pairs with the most clean complaints."""
    return reports.top_zips(_clean(spark, tables_dir, clean_table), n)


def bottom_zips(spark, tables_dir, n=3, clean_table=None):
    """The n (borough, postal code) pairs with the fewest clean complaints."""
    return reports.bottom_zips(_clean(spark, tables_dir, clean_table), n)


def top_buildings(spark, tables_dir, n=10, clean_table=None):
    """The n (address, building) pairs with the most clean complaints."""
    return reports.top_buildings(_clean(spark, tables_dir, clean_table), n)


def most_common_categories(spark, tables_dir, n=5, clean_table=None):
    """The n (category code, label) pairs with the most clean complaints."""
    return reports.most_common_categories(_clean(spark, tables_dir, clean_table), n)


def least_common_categories(spark, tables_dir, n=5, clean_table=None):
    """The n (category code, label) pairs with the fewest clean complaints."""
    return reports.least_common_categories(_clean(spark, tables_dir, clean_table), n)


def fastest_inspections(spark, tables_dir, n=5, clean_table=None):
    """The n clean complaints inspected soonest after entry."""
    return reports.fastest_inspections(_clean(spark, tables_dir, clean_table), n)


def slowest_inspections(spark, tables_dir, n=5, clean_table=None):
    """The n clean complaints inspected latest after entry."""
    return reports.slowest_inspections(_clean(spark, tables_dir, clean_table), n)


def top_zips_per_borough(spark, tables_dir, n=3, clean_table=None):
    """Within each known borough, the n postal codes with the most clean complaints."""
    return reports.top_zips_per_borough(_clean(spark, tables_dir, clean_table), n)


def response_time_histogram(spark, tables_dir, bucket_days=30, clean_table=None):
    """Per borough and bucket of days to inspection, the clean complaints in it."""
    return reports.response_time_histogram(_clean(spark, tables_dir, clean_table), bucket_days)


def monthly_response_trend(spark, tables_dir, clean_table=None):
    """Per entry month from January 2016: complaints, mean and median days to inspection."""
    return reports.monthly_response_trend(_clean(spark, tables_dir, clean_table))


def special_district_summary(spark, tables_dir, clean_table=None):
    """Per special district: clean complaints and mean days to inspection."""
    return reports.special_district_summary(_clean(spark, tables_dir, clean_table))


def inspection_outcome_by_category(spark, tables_dir, clean_table=None):
    """Per (category code, label, action): clean complaints and their share of the category."""
    return reports.inspection_outcome_by_category(_clean(spark, tables_dir, clean_table))


def disposition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disposition code: typed complaints, mean and median days from inspection to disposition."""
    return reports.disposition_lag(ComplaintTables(spark, tables_dir).transformed)


def category_response_stats(spark, tables_dir, clean_table=None):
    """Per (category code, label): complaints, mean and median days to inspection."""
    return reports.category_response_stats(_clean(spark, tables_dir, clean_table))


def community_board_summary(spark, tables_dir, clean_table=None):
    """Per community board: clean complaints and mean days to inspection."""
    return reports.community_board_summary(_clean(spark, tables_dir, clean_table))


def unit_workload(spark, tables_dir, clean_table=None):
    """Per handling unit: clean complaints, mean and median days to inspection."""
    return reports.unit_workload(_clean(spark, tables_dir, clean_table))


def borough_scorecard(spark, tables_dir, clean_table=None):
    """Per known borough: summary figures and response-time percentiles in one row."""
    return reports.borough_scorecard(_clean(spark, tables_dir, clean_table))


def approx_response_percentiles(spark, tables_dir, clean_table=None):
    """Per borough: approximate response-time quartiles and 90th percentile."""
    return reports.approx_response_percentiles(_clean(spark, tables_dir, clean_table))


def approx_distinct_buildings_by_zip(spark, tables_dir, clean_table=None):
    """Per (borough, postal code): estimated number of distinct buildings."""
    return reports.approx_distinct_buildings_by_zip(_clean(spark, tables_dir, clean_table))


def approx_distinct_complaints_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry year: typed rows and estimated distinct complaint numbers."""
    return reports.approx_distinct_complaints_by_year(ComplaintTables(spark, tables_dir).transformed)


# ---------------------------------------------------------------- versions and feed history


def latest_complaints(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """The n most recently entered complaints, by parsed entry date."""
    if n < 1:
        raise ValueError("n must be a positive whole number")
    raw = ComplaintTables(spark, tables_dir).raw
    entered = C.parse_us_date("date_entered", strict=False)
    # find the day on which the n latest rows are reached; only rows from that day on are sorted
    days = raw.groupBy(entered.alias("day")).count().filter("day is not null").collect()
    reached = 0
    for day, rows in sorted(days, reverse=True):
        reached += rows
        if reached >= n:
            raw = raw.filter(entered >= F.lit(day))
            break
    return raw.orderBy(entered.desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in RAW_COLUMNS]).limit(n)


def current_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Latest version of every complaint, stored as the current-state table."""
    store = store or new_store(spark, "current_complaints")
    io.replace_table(ComplaintTables(spark, tables_dir).current, f"{store}/current")
    return io.read_table(spark, f"{store}/current")


def complaints_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """State of every complaint as published on or before ``as_of``."""
    path = ComplaintTables(spark, tables_dir).path("complaints_raw")
    raw = io.read_raw_complaints(spark, path, where=versions.published_by(as_of))
    return versions.complaints_as_of(raw, as_of)


def backlog_by_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed run date: complaints known so far and those awaiting inspection."""
    return versions.backlog_by_run_date(ComplaintTables(spark, tables_dir).raw)


def feed_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed run date: rows, complaints touched and complaints first seen."""
    return versions.feed_run_summary(ComplaintTables(spark, tables_dir).raw)


def duplicate_complaint_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint numbers seen in several rows: rows, versions, first and last run."""
    return versions.duplicate_complaint_versions(ComplaintTables(spark, tables_dir).raw)


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough: complaints awaiting inspection now and the oldest entry date."""
    return versions.pending_backlog(versions.current_dates(ComplaintTables(spark, tables_dir).raw))


def complaint_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every state of every complaint with the period for which it held, stored as the history table."""
    store = store or new_store(spark, "complaint_history")
    io.replace_table(versions.complaint_history(ComplaintTables(spark, tables_dir).raw), f"{store}/history")
    return io.read_table(spark, f"{store}/history")


# ---------------------------------------------------------------- buildings and neighbourhoods


def building_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per building with its usual address and postal code."""
    return buildings.building_register(ComplaintTables(spark, tables_dir).current)


def complaint_episodes(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Complaints about one building that follow one another closely, as episodes."""
    return buildings.complaint_episodes(ComplaintTables(spark, tables_dir).current, gap_days)


def complaint_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a postal code had far more complaints than in the year before."""
    return buildings.complaint_surges(ComplaintTables(spark, tables_dir).current)


def assign_missing_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints without a usable building id, with the building others name at their address."""
    return buildings.assign_missing_buildings(ComplaintTables(spark, tables_dir).current)


def missed_violations(spark: SparkSession, tables_dir: str, within_days: int = 90) -> DataFrame:
    """Inspections without a finding that another one at the same building contradicts soon after."""
    return buildings.missed_violations(ComplaintTables(spark, tables_dir).current, within_days)


def inspection_waiting_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough, the share of complaints still uninspected after each number of days."""
    return versions.inspection_waiting_curve(ComplaintTables(spark, tables_dir).raw)


def violation_risk(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = "2024-12-31") -> DataFrame:
    """Estimated probability of a violation for every complaint entered after ``cutoff``."""
    return risk.violation_risk(ComplaintTables(spark, tables_dir).current, cutoff)


def repeat_buildings(spark, tables_dir, clean_table=None):
    """Buildings with clean complaints in several calendar years, with the count of each year."""
    return buildings.repeat_buildings(_clean(spark, tables_dir, clean_table))


# ---------------------------------------------------------------- data quality


def quarantine_incomplete_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Incomplete raw rows with the names of their missing fields, stored as a table."""
    store = store or new_store(spark, "quarantine")
    io.replace_table(quality.quarantine_incomplete_complaints(ComplaintTables(spark, tables_dir).raw), f"{store}/incomplete")
    return io.read_table(spark, f"{store}/incomplete")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw rows per combination of missing required fields."""
    return quality.quarantine_summary(ComplaintTables(spark, tables_dir).raw)


def outlier_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed complaints removed by the clean step, with the reason."""
    t = ComplaintTables(spark, tables_dir)
    return quality.outlier_complaints(t.transformed, stats=t.stats)


def unknown_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw complaints per code missing from its lookup."""
    t = ComplaintTables(spark, tables_dir)
    return quality.unknown_code_report(t.raw, t.categories, t.dispositions)


def profile_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of the landed feed and of the fetched pages."""
    t = ComplaintTables(spark, tables_dir)
    return quality.profile_feed({"landed": t.raw, "fetched": pages_io.read_feed_pages(t.pages)})


# ---------------------------------------------------------------- feed ingestion


def ingest_feed_pages(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the fetched pages into the landed feed; returns the accepted rows."""
    store = store or new_store(spark, "feed_ingest")
    ingest.ingest_feed_pages_run(spark, ComplaintTables(spark, tables_dir).pages, store)
    return ingest.landed_feed_rows(spark, store).select(*RAW_COLUMNS, "page_id")


def merge_feed_into_current(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the ingested feed rows into the stored current-state table."""
    store = store or new_store(spark, "feed_merge")
    t = ComplaintTables(spark, tables_dir)
    ingest.ingest_feed_pages_run(spark, t.pages, f"{store}/ingest")
    incoming = ingest.landed_feed_rows(spark, f"{store}/ingest")
    ingest.merge_into_current(spark, t.current, incoming, f"{store}/current")
    return io.read_table(spark, f"{store}/current")


def feed_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested feed page: attempts, failures and what the page yielded."""
    return pages_io.page_outcomes(ComplaintTables(spark, tables_dir).pages)


def fetch_complaint_feed(spark: SparkSession, urls: list[str], store: str, timeout: float = 60.0) -> DataFrame:
    """Fetch the feed's pages from their addresses; returns all landed rows, 15 text columns.

    The landing is kept under ``store``: fetching an address again replaces the rows
    that its page gave before.
    """
    ingest.fetch_and_ingest(spark, urls, store, timeout)
    return ingest.landed_feed_rows(spark, store).select(*RAW_COLUMNS)


def run_feed_to_reports(spark: SparkSession, tables_dir: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The whole job from fetched pages to stored reports; returns the stored clean table."""
    store = store or new_store(spark, "feed_to_reports")
    t = ComplaintTables(spark, tables_dir, fmt)
    run = refresh.run_feed_to_reports(spark, t.raw, t.pages, t.categories, t.dispositions, store)
    return io.read_table(spark, run.clean_path)


def refresh_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """What the fetched pages change in the clean table: rows gained and lost, old ones included."""
    store = store or new_store(spark, "refresh_changes")
    t = ComplaintTables(spark, tables_dir)
    ingest.ingest_feed_pages_run(spark, t.pages, f"{store}/landing")
    landed = ingest.landed_feed_rows(spark, f"{store}/landing").select(*RAW_COLUMNS)
    fetched = cleaning.transform_complaints(enrich.enrich_complaints(landed, t.categories, t.dispositions))
    io.replace_table(t.transformed, f"{store}/transformed")
    io.replace_table(fetched, f"{store}/fetched")
    return refresh.refresh_changes(io.read_table(spark, f"{store}/transformed"), io.read_table(spark, f"{store}/fetched"))


# ---------------------------------------------------------------- streams


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_transform_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the landed feed into the transformed table; returns the table."""
    from complaintlake.streaming import jobs as streams
    from complaintlake.streaming.sources import read_raw_stream

    store = store or new_store(spark, "stream_transform")
    t = ComplaintTables(spark, tables_dir)
    stream = read_raw_stream(spark, t.path("complaints_raw"))
    _await(streams.start_transform_stream(stream, t.categories, t.dispositions, f"{store}/transformed", f"{store}/checkpoint"))
    return spark.read.parquet(f"{store}/transformed")


def stream_current_complaints(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Maintain the latest version of every complaint from the feed as a stream."""
    from complaintlake.streaming import jobs as streams
    from complaintlake.streaming.sources import read_raw_stream

    store = store or new_store(spark, "stream_current")
    stream = read_raw_stream(spark, ComplaintTables(spark, tables_dir).path("complaints_raw"))
    _await(streams.start_current_stream(stream, f"{store}/current", f"{store}/checkpoint"))
    return streams.read_current_table(spark, f"{store}/current")


def stream_monthly_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Running count of typed complaints per entry month from the feed as a stream."""
    from complaintlake.streaming import jobs as streams
    from complaintlake.streaming.sources import read_raw_stream

    store = store or new_store(spark, "stream_monthly")
    t = ComplaintTables(spark, tables_dir)
    stream = read_raw_stream(spark, t.path("complaints_raw"))
    _await(streams.start_monthly_counts_stream(stream, t.categories, t.dispositions, f"{store}/counts", f"{store}/checkpoint"))
    return streams.read_monthly_counts(spark, f"{store}/counts")


def stream_ingest_feed_pages(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest fetched feed pages as a stream; returns the accepted rows."""
    from complaintlake.streaming import jobs as streams
    from complaintlake.streaming.sources import read_pages_stream

    store = store or new_store(spark, "stream_pages")
    stream = read_pages_stream(spark, ComplaintTables(spark, tables_dir).path("feed_pages"))
    _await(streams.start_pages_stream(stream, f"{store}/pages", f"{store}/checkpoint"))
    return streams.read_ingested_pages(spark, f"{store}/pages")
