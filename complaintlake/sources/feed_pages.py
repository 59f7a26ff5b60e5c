"""Reading complaint rows out of fetched pages of the open-data feed.

Each fetch attempt of a feed page is one row (``page_id``, ``request_url``,
``fetched_at``, ``http_status``, ``body``).  Per requested URL only the latest
successful attempt counts; it is picked with a ``max`` aggregate that Spark
combines in every task before shuffling, so repeated retries of one URL are
cheap.

A body is a small CSV document (a header naming the 15 feed columns in any
order, then up to a page of records).  Spark's CSV reader cannot split it,
because the text lives in a column and every page carries its own header.
Splitting a body into records and fields, binding fields to columns by header
name, field-count checks and date validation are Spark expressions, so a task
holds one page at a time.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.columns import is_valid_run_stamp, is_valid_us_date
from complaintlake.schemas import RAW_COLUMNS
from complaintlake.sources.csv_records import csv_fields, csv_lines


def latest_successful_attempts(pages: DataFrame) -> DataFrame:
    """Per request URL, the successful attempt with the latest fetch (ties: greater page_id)."""
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    best = ok.groupBy("request_url").agg(F.max(F.struct("fetched_at", "page_id", "body")).alias("__a"))
    return best.select("__a.page_id", "request_url", "__a.fetched_at", "__a.body")


def failed_attempts(pages: DataFrame) -> DataFrame:
    """Attempts that yield no rows: a non-200 status or no body."""
    return pages.where((F.col("http_status") != 200) | F.col("body").isNull()).select(
        "page_id", "request_url", "fetched_at", "http_status", F.col("body").alias("error_text")
    )


def page_records(attempts: DataFrame) -> DataFrame:
    """Split chosen attempts into records bound to the 15 columns by header name.

    Output columns: page_id, request_url, fetched_at, line, n_fields, problem,
    text and the 15 raw columns (NULL where the record is not readable).  A page
    whose header does not name all 15 columns fails the job.
    """
    ids = ["page_id", "request_url", "fetched_at"]
    lines = attempts.select(*ids, csv_lines(F.col("body")).alias("__lines"))
    with_header = lines.select(*ids, "__lines", csv_fields(F.get("__lines", F.lit(0))).alias("__header"))
    positions = [F.array_position("__header", c).cast("int") for c in RAW_COLUMNS]

    def record(text, number):
        return F.struct((number + 1).alias("line"), csv_fields(text).alias("fields"), text.alias("text"))

    data_lines = F.slice("__lines", 2, F.greatest(F.size("__lines"), F.lit(1)) - 1)
    with_pos = with_header.select(*ids, F.array(*positions).alias("__pos"), F.transform(data_lines, record).alias("__r"))
    missing_header = F.exists(F.col("__pos"), lambda p: F.coalesce(p, F.lit(0)) == 0)
    failure = F.raise_error(
        F.concat(F.lit("feed page header lacks a feed column, page_id "), F.col("page_id").cast("string"))
    )
    # inside explode(), the check also holds for a page without data lines
    records = F.when(missing_header, failure).otherwise(F.col("__r"))
    rec = with_pos.select(*ids, "__pos", F.explode(records).alias("__rec"))
    fields = F.col("__rec.fields")
    good = F.coalesce(F.size(fields) == len(RAW_COLUMNS), F.lit(False))
    values = [F.when(good, F.element_at(fields, F.col("__pos")[i])).alias(c) for i, c in enumerate(RAW_COLUMNS)]
    problem = F.when(fields.isNull(), F.lit("unclosed_quote")).when(~good, F.lit("field_count"))
    text = F.when(fields.isNull(), F.col("__rec.text")).otherwise(F.concat_ws(",", fields))
    return rec.select(
        *ids,
        F.col("__rec.line").alias("line"),
        problem.alias("problem"),
        F.when(problem.isNotNull(), text).alias("text"),
        *values,
    )


def read_feed_pages(pages: DataFrame) -> DataFrame:
    """Raw complaint rows of the latest successful attempt of every page, plus page_id."""
    rows = page_records(latest_successful_attempts(pages))
    return rows.where(F.col("problem").isNull()).select(*RAW_COLUMNS, "page_id")


# Fields that must be NULL or a real month/day/four-digit-year date.
DATE_FIELDS = ("date_entered", "disposition_date", "inspection_date")


def rejection_reason():
    """Why a bound feed row is rejected, or NULL when it is accepted."""
    checks = [(F.col(c).isNotNull() & ~is_valid_us_date(c), f"bad_{c}") for c in DATE_FIELDS]
    checks.append((F.col("dobrundate").isNotNull() & ~is_valid_run_stamp("dobrundate"), "bad_dobrundate"))
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in checks])


def classify_feed_records(records: DataFrame) -> DataFrame:
    """Mark every record of :func:`page_records` with ``reason`` (NULL when accepted).

    Columns: the 15 raw columns, page_id, request_url, fetched_at, line, reason
    and the line's text (the raw text for unreadable lines, the joined values
    otherwise).
    """
    reason = F.coalesce(F.col("problem"), F.when(rejection_reason() != "", rejection_reason()))
    text = F.coalesce(F.col("text"), F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_COLUMNS]))
    return records.select(
        *RAW_COLUMNS, "page_id", "request_url", "fetched_at", "line", reason.alias("reason"), text.alias("text")
    )


def split_outcomes(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (15 raw columns, page_id, fetched_at) and quarantined lines of marked records."""
    accepted = marked.where(F.col("reason").isNull()).select(*RAW_COLUMNS, "page_id", "fetched_at")
    quarantine = marked.where(F.col("reason").isNotNull()).select("page_id", "request_url", "line", "reason", "text")
    return accepted, quarantine


def validate_feed_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records of :func:`page_records` into accepted rows and a quarantine.

    Accepted rows have the 15 raw columns, page_id and fetched_at.  The quarantine has
    page_id, request_url, line, reason and the raw text or values of the line.
    """
    return split_outcomes(classify_feed_records(records))


def ingest_feed_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and quarantined lines of the latest successful attempt of every page."""
    accepted, quarantine = validate_feed_records(page_records(latest_successful_attempts(pages)))
    return accepted.select(*RAW_COLUMNS, "page_id"), quarantine


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per requested page: its attempts, its failures and what the attempt in use yielded.

    ``rows_read`` are the lines that give a complaint row, ``rows_accepted`` those
    of them that pass validation, and ``broken_lines`` all other lines that aren't
    blank.  They are 0, and ``used_page_id`` NULL, for a page that never succeeded.
    """
    failed = (F.col("http_status") != 200) | F.col("body").isNull()
    attempts = pages.groupBy("request_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failed"),
        F.max("fetched_at").alias("last_attempt"),
        F.max(F.when(~failed, F.struct("fetched_at", "page_id"))).getField("page_id").alias("used_page_id"),
    )
    records = page_records(latest_successful_attempts(pages))
    readable = F.col("problem").isNull()
    lines = records.groupBy("request_url").agg(
        F.count_if(readable).alias("rows_read"),
        F.count_if(readable & (rejection_reason() == "")).alias("rows_accepted"),
        F.count_if(~readable).alias("broken_lines"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_read", "rows_accepted", "broken_lines")]
    columns = ["request_url", "attempts", "failed", "last_attempt", "used_page_id"]
    return attempts.join(lines, "request_url", "left").select(*columns, *counts)


def fetch_pages(spark, urls: list[str], timeout: float = 60.0) -> DataFrame:
    """Fetch page URLs on the executors as attempt rows, many of them at a time.

    Every evaluation of the result fetches again: store it before using it more
    than once, as :func:`complaintlake.plans.ingest.fetch_and_ingest` does.
    """
    import json

    from complaintlake.sources import http_pages

    cloudpickle.register_pickle_by_value(http_pages)
    spark.dataSource.register(http_pages.FeedPagesDataSource)
    source = spark.read.format(http_pages.FORMAT_NAME).option("urls", json.dumps(list(dict.fromkeys(urls))))
    return source.option("timeout", str(timeout)).load()


def read_http_csv(spark, urls: list[str], timeout: float = 60.0) -> DataFrame:
    """Raw complaint rows (15 columns plus page_id) of freshly fetched pages; a failed fetch fails the job."""
    pages = fetch_pages(spark, urls, timeout)
    failure = F.raise_error(F.concat_ws(" ", F.lit("fetching failed:"), "request_url", F.col("http_status").cast("string"), "body"))
    body = F.when(F.col("http_status") == 200, F.col("body")).otherwise(failure.cast("string"))
    return read_feed_pages(pages.withColumn("body", body).withColumn("http_status", F.lit(200)))
