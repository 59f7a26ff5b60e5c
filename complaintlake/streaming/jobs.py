"""Structured Streaming versions of the complaint jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted with the same folders resumes where it left off, without losing or
repeating input.  Each micro-batch writes into new folders named after its batch
id; readers take one finished attempt per batch, so a batch replayed after a
failure is counted once and nothing is deleted:

- typed rows go to a Parquet file sink, whose commit log makes appends
  exactly-once;
- each batch of complaint versions is merged into the current-state table, where a
  late, older version never wins; only the buckets it touches are written, and
  merging a batch twice changes nothing;
- monthly counts are a complete-mode aggregate (one row per month, a bounded
  table) that replaces the stored table with every batch;
- feed pages are parsed per batch; the latest successful attempt of each URL
  is resolved when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from complaintlake.functions.columns import report_month
from complaintlake.operators.cleaning import transform_complaints
from complaintlake.operators.enrich import enrich_complaints
from complaintlake.operators.versions import current_complaints
from complaintlake.storage import finished_attempt_paths, new_attempt_path, table_state
from complaintlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from complaintlake.sources.feed_pages import classify_feed_records, failed_attempts, page_records
from complaintlake.sources.tables import CodeTable, read_table, replace_table, upsert_table


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_transform_stream(
    raw_stream: DataFrame,
    categories: CodeTable,
    dispositions: CodeTable,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append enriched, typed rows of every arriving batch to the transformed table.

    The lookups are static and broadcast; an unreadable date fails the batch.
    """
    typed = transform_complaints(enrich_complaints(raw_stream, categories, dispositions))
    writer = typed.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), available_now)


def start_current_stream(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest version of every complaint while versions arrive in any order."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        latest = current_complaints(batch)
        if table_state(batch.sparkSession, table) is not None:
            latest = latest.persist()  # read twice when it is merged with earlier rows
        upsert_table(latest, table, "complaint_number", lambda old, new: current_complaints(old.unionByName(new)))
        latest.unpersist()

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return _start(writer, available_now)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every complaint that has arrived."""
    if table_state(spark, table) is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_table(spark, table)


def start_monthly_counts_stream(
    raw_stream: DataFrame,
    categories: CodeTable,
    dispositions: CodeTable,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of typed complaints per entry month, late rows included."""
    typed = transform_complaints(enrich_complaints(raw_stream, categories, dispositions))
    counts = typed.groupBy(report_month("report_date").alias("month")).agg(F.count(F.lit(1)).alias("total"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # not coalesce(1), which would restore and count all parts of the state in one task
        replace_table(batch.repartition(1), table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, available_now)


def read_monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts written by the latest completed batch."""
    if table_state(spark, table) is None:
        return spark.createDataFrame([], "month date, total bigint")
    return read_table(spark, table).orderBy("month")


def start_pages_stream(pages_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse every arriving batch of fetched pages into accepted rows and a quarantine.

    Each batch keeps, per URL, its latest successful attempt; which attempt wins
    across batches is settled when the tables are read.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch_id={batch_id:012d}"
        batch = batch.persist()
        ok = batch.where((F.col("http_status") == 200) & F.col("body").isNotNull())
        chosen = ok.groupBy("request_url").agg(F.max(F.struct("fetched_at", "page_id", "body")).alias("__a"))
        chosen = chosen.select("__a.page_id", "request_url", "__a.fetched_at", "__a.body").persist()
        marked = classify_feed_records(page_records(chosen))
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
        marked.withColumn("outcome", outcome).write.mode("errorifexists").parquet(new_attempt_path(f"{store}/records", tag))
        failed_attempts(batch).write.mode("errorifexists").parquet(new_attempt_path(f"{store}/failed_attempts", tag))
        # the attempts come last: they make the batch's rows visible
        chosen.select("request_url", "page_id", "fetched_at").write.mode("errorifexists").parquet(
            new_attempt_path(f"{store}/attempts", tag)
        )
        chosen.unpersist()
        batch.unpersist()

    writer = pages_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, available_now)


def _batches(spark: SparkSession, folder: str):
    paths = finished_attempt_paths(spark, folder, "batch_id=")
    return spark.read.parquet(*paths) if paths else None


def _winning_records(spark: SparkSession, store: str) -> DataFrame | None:
    attempts, records = _batches(spark, f"{store}/attempts"), _batches(spark, f"{store}/records")
    if attempts is None or records is None:
        return None
    best = attempts.groupBy("request_url").agg(F.max(F.struct("fetched_at", "page_id")).alias("__b"))
    return records.join(best.select(F.col("__b.page_id").alias("page_id")), "page_id", "left_semi")


def read_ingested_pages(spark: SparkSession, store: str) -> DataFrame:
    """Accepted rows of each URL's latest successful attempt: 15 raw columns and page_id."""
    rows = _winning_records(spark, store)
    if rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", page_id bigint")
    return rows.where(F.col("outcome") == "accepted").select(*RAW_COLUMNS, "page_id")


def read_page_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines of each URL's latest successful attempt, with page_id and reason."""
    rows = _winning_records(spark, store)
    if rows is None:
        return spark.createDataFrame([], "page_id bigint, request_url string, line int, reason string, text string")
    return rows.where(F.col("outcome") == "quarantine").select("page_id", "request_url", "line", "reason", "text")
