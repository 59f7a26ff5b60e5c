"""The batch complaint job and the dashboard refresh.

``run_complaint_etl`` reads the landed feed with its declared schema, attaches
both code labels, types and filters the rows and writes the 21-column
transformed table, then cuts response-time outliers and writes the 18-column
clean table, replacing earlier content.  Stage row counts are gathered with
``DataFrame.observe`` while the tables are written, so counting costs no extra
pass over the data.

Data flow (one Spark job per written table):

    raw --broadcast lookups--> enriched --filter/type--> transformed (written)
    transformed --pushed-down range filter--> one-row statistics
    transformed --range + exact outlier cut--> clean (written)

The fact rows are never shuffled: the lookups are broadcast and the statistics
are a single partial-then-final aggregate.  The transformed table is stored
before the clean step because the statistics and the cut both read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators.cleaning import ZScore, clean_complaints, transform_complaints
from complaintlake.operators.enrich import enrich_complaints
from complaintlake.plans import reports
from complaintlake.schemas import CLEAN_COLUMNS, ENRICHED_COLUMNS, RAW_COLUMNS, TRANSFORMED_COLUMNS
from complaintlake.sources.tables import CodeTable, read_table, replace_table, write_csv_snapshot

STAGE_SHAPES_SCHEMA = "stage string, n_rows bigint, n_columns bigint"


@dataclass(frozen=True)
class EtlResult:
    """Where one run of the batch job stored its tables, and what it measured."""

    store: str
    counts: dict
    stats: ZScore

    @property
    def transformed_path(self) -> str:
        return f"{self.store}/transformed"

    @property
    def clean_path(self) -> str:
        return f"{self.store}/clean"

    @property
    def stage_shapes_path(self) -> str:
        return f"{self.store}/stage_shapes"

    @property
    def snapshot_path(self) -> str:
        return f"{self.store}/enriched_snapshot"


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def run_complaint_etl(
    spark: SparkSession,
    raw: DataFrame,
    categories: CodeTable,
    dispositions: CodeTable,
    store: str,
    write_snapshot: bool = False,
) -> EtlResult:
    """Run enrich, transform and clean, storing every stage table under ``store``.

    A rerun replaces every stage table with the same rows.  An unreadable date
    fails the run while the transformed table is written, before the clean table
    is touched.
    """
    if write_snapshot:
        write_csv_snapshot(enrich_complaints(raw, categories, dispositions), f"{store}/enriched_snapshot")

    raw_seen, raw_obs = _counted(raw, "raw_rows")
    enriched, enriched_obs = _counted(enrich_complaints(raw_seen, categories, dispositions), "enriched_rows")
    transformed, transformed_obs = _counted(transform_complaints(enriched), "transformed_rows")
    replace_table(transformed, f"{store}/transformed")

    # on the stored column this plain range reaches the Parquet reader
    inspected = read_table(spark, f"{store}/transformed").where(F.col("days_to_insp").between(0, 365))
    clean, stats = clean_complaints(inspected)
    clean, clean_obs = _counted(clean, "clean_rows")
    replace_table(clean, f"{store}/clean")

    counts = {
        "raw": raw_obs.get["rows"],
        "enriched": enriched_obs.get["rows"],
        "transformed": transformed_obs.get["rows"],
        "clean": clean_obs.get["rows"],
    }
    shapes = [
        ("raw", counts["raw"], len(RAW_COLUMNS)),
        ("enriched", counts["enriched"], len(ENRICHED_COLUMNS)),
        ("transformed", counts["transformed"], len(TRANSFORMED_COLUMNS)),
        ("clean", counts["clean"], len(CLEAN_COLUMNS)),
    ]
    replace_table(spark.createDataFrame(shapes, STAGE_SHAPES_SCHEMA).coalesce(1), f"{store}/stage_shapes")
    return EtlResult(store, counts, stats)


def stage_shapes(spark: SparkSession, result: EtlResult) -> DataFrame:
    """The stored per-stage row and column counts of one run."""
    return read_table(spark, result.stage_shapes_path)


def refresh_dashboard_reports(spark: SparkSession, clean_path: str, store: str, report_args: dict | None = None) -> DataFrame:
    """Recompute every fixed dashboard report from the stored clean table.

    Each report is written as its own Parquet table under ``store``.  Returns one
    row per report: its name, row count and the folder of the version written.
    """
    report_args = report_args or {}
    clean = read_table(spark, clean_path)
    rows = []
    for name, build in reports.DASHBOARD_REPORTS.items():
        out, obs = _counted(build(clean, **report_args.get(name, {})), name)
        written = replace_table(out.coalesce(1), f"{store}/{name}")
        rows.append((name, obs.get["rows"], written))
    return spark.createDataFrame(rows, "report string, n_rows bigint, path string")
