"""Batch ingestion of fetched feed pages and the current-state table.

Ingest runs are restart-safe through a commit protocol on plain Parquet
folders.  A run writes its accepted rows, quarantined lines and failed-attempt
log into folders tagged with a run id, and only then appends the chosen pages
to the page ledger.  Readers see a run's rows only once its ledger entries
exist, and a run skips pages the ledger already holds.  A run stopped half way
therefore leaves nothing visible, and the next run ingests the same pages again;
pages already committed are never repeated.  A later successful retry of an
already ingested URL supersedes the earlier attempt's rows.

Pages can also be fetched from their addresses.  The attempts are stored before
anything reads them, so each address is read once a run, and every attempt has
an id of its own, so a page's new content replaces the rows of its old one.

The current-state table is split into buckets by complaint number; a merge
writes only the buckets in which a complaint changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators.versions import merge_versions
from complaintlake.schemas import FEED_PAGES_SCHEMA, RAW_COLUMNS
from complaintlake.storage import ensure_checkpoint_dir, exists, table_state
from complaintlake.sources.feed_pages import (
    failed_attempts,
    fetch_pages,
    latest_successful_attempts,
    page_records,
    classify_feed_records,
)
from complaintlake.sources.tables import read_table, upsert_table

LEDGER_SCHEMA = "request_url string, page_id bigint, fetched_at timestamp_ntz, run_id string"
ACCEPTED_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", page_id bigint, fetched_at timestamp_ntz, run_id string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _chosen_pages(spark: SparkSession, store: str) -> DataFrame:
    """Per request URL, the committed attempt with the latest fetch."""
    ledger = _read_or_empty(spark, f"{store}/ledger", LEDGER_SCHEMA)
    best = ledger.groupBy("request_url").agg(F.max(F.struct("fetched_at", "page_id", "run_id")).alias("__b"))
    return best.select("request_url", "__b.page_id", "__b.run_id")


def ingest_feed_pages_run(spark: SparkSession, pages: DataFrame, store: str) -> dict:
    """Ingest the pages not yet committed to the ledger under ``store``.

    ``pages`` is read more than once, so it should be a stored table.  Returns the
    run id and the number of pages committed by this run.
    """
    ensure_checkpoint_dir(spark)
    committed = _read_or_empty(spark, f"{store}/ledger", LEDGER_SCHEMA).select("request_url", "page_id")
    fresh = latest_successful_attempts(pages).join(committed, ["request_url", "page_id"], "left_anti")
    run_id = uuid.uuid4().hex
    fresh = fresh.checkpoint(eager=True)
    logged = _read_or_empty(spark, f"{store}/failed_attempts", "page_id bigint").select("page_id")
    failed = failed_attempts(pages).join(logged, "page_id", "left_anti")
    failed.write.mode("errorifexists").parquet(f"{store}/failed_attempts/run_id={run_id}")
    n_pages = fresh.count()
    if n_pages == 0:
        return {"run_id": None, "pages": 0}
    # every page is parsed once; accepted and quarantined lines land in one table
    marked = classify_feed_records(page_records(fresh))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    marked.withColumn("outcome", outcome).write.mode("errorifexists").parquet(f"{store}/records/run_id={run_id}")
    fresh.select("request_url", "page_id", "fetched_at", F.lit(run_id).alias("run_id")).write.mode("append").parquet(
        f"{store}/ledger"
    )
    return {"run_id": run_id, "pages": n_pages}


def fetch_and_ingest(spark: SparkSession, urls: list[str], store: str, timeout: float = 60.0) -> dict:
    """Fetch every address once and ingest the pages into the landing under ``store``.

    A page that was fetched before is replaced by its new content; after a failed
    fetch its earlier rows stay.  Failed fetches are logged with the others.
    """
    run = f"{store}/fetched/run_id={uuid.uuid4().hex}"
    fetch_pages(spark, urls, timeout).write.parquet(run)
    return ingest_feed_pages_run(spark, spark.read.schema(FEED_PAGES_SCHEMA).parquet(run), store)


def _committed_records(spark: SparkSession, store: str) -> DataFrame | None:
    if not exists(spark, f"{store}/records"):
        return None
    records = spark.read.parquet(f"{store}/records")
    chosen = _chosen_pages(spark, store).select("page_id", "run_id")
    return records.join(chosen, ["page_id", "run_id"], "left_semi")


def landed_feed_rows(spark: SparkSession, store: str) -> DataFrame:
    """Accepted rows of every URL's latest committed attempt.

    Columns: the 15 raw columns, page_id and the fetch time of the page.
    """
    records = _committed_records(spark, store)
    if records is None:
        return spark.createDataFrame([], ACCEPTED_SCHEMA).drop("run_id")
    return records.where(F.col("outcome") == "accepted").select(*RAW_COLUMNS, "page_id", "fetched_at")


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines of every URL's latest committed attempt, with page_id and reason."""
    records = _committed_records(spark, store)
    if records is None:
        return spark.createDataFrame([], "page_id bigint, request_url string, line int, reason string, text string")
    return records.where(F.col("outcome") == "quarantine").select("page_id", "request_url", "line", "reason", "text")


def committed_pages(spark: SparkSession, store: str) -> DataFrame:
    """The page ledger: (request_url, page_id, fetched_at, run_id) of committed attempts."""
    return _read_or_empty(spark, f"{store}/ledger", LEDGER_SCHEMA)


def merge_into_current(spark: SparkSession, published: DataFrame, incoming: DataFrame, table: str) -> int:
    """Bring the current-state table at ``table`` up to date; returns the number of buckets written.

    ``published`` has the current row of every landed complaint (15 raw columns),
    ``incoming`` the landed page rows with ``fetched_at`` and ``page_id``.  Rows that
    the table holds already are left alone, so the same input changes nothing.
    """
    changed = merge_versions(published, incoming)
    if table_state(spark, table) is not None:
        ensure_checkpoint_dir(spark)
        changed = changed.subtract(read_table(spark, table)).checkpoint()  # read twice when it is merged with earlier rows

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        fetched = new.select("*", F.lit(None).alias("fetched_at"), F.lit(None).alias("page_id"))
        return merge_versions(old, fetched)

    return upsert_table(changed, table, "complaint_number", combine)
