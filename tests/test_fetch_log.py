import datetime as dt
import pickle

from helpers import tables_dir
from pyspark.sql import functions as F

from complaintlake import jobs
from complaintlake.functions.columns import parse_us_date
from complaintlake.plans.ingest import ingest_feed_pages_run
from complaintlake.schemas import FEED_PAGES_SCHEMA, RAW_COLUMNS
from complaintlake.sources.http_pages import PageReader
from complaintlake.storage import is_folder


def test_every_failed_attempt_is_logged_once_with_its_whole_text(spark, scratch):
    at = dt.datetime(2026, 7, 1)
    # made-up attempts of two pages that never succeed
    attempts = [(1, "u1", at, 500, "x" * 900), (2, "u2", at, 429, None)]
    pages = spark.createDataFrame(attempts, FEED_PAGES_SCHEMA)
    for _ in range(2):
        ingest_feed_pages_run(spark, pages, scratch)
    logged = spark.read.parquet(f"{scratch}/failed_attempts").orderBy("page_id").collect()
    assert [(r.page_id, r.error_text) for r in logged] == [(1, "x" * 900), (2, None)]


def test_latest_complaints_are_those_of_a_full_sort(spark):
    tables = tables_dir("sf0.001")
    raw = spark.read.parquet(f"{tables}/complaints_raw.parquet")
    entered = parse_us_date("date_entered", strict=False)
    days = [r[0] for r in raw.select(entered).orderBy(F.desc_nulls_last(entered)).limit(7).collect()]
    got = jobs.latest_complaints(spark, tables, 7)
    assert got.columns == list(RAW_COLUMNS) and [r[0] for r in got.select(entered).collect()] == days


def test_folders_are_told_from_files(spark, scratch):
    assert is_folder(spark, scratch) and is_folder(spark, f"file:{scratch}")
    assert not is_folder(spark, f"{scratch}/missing.parquet")


def test_many_addresses_share_partitions_and_each_is_fetched_once(scratch):
    urls = [f"file://{scratch}/{i}" for i in range(2_050)]
    reader = PageReader(urls, 5)
    partitions = reader.partitions()
    assert len(partitions) <= 200 and len(PageReader(urls[:7], 5).partitions()) == 7
    sent = pickle.loads(pickle.dumps(reader))
    assert len(pickle.dumps(reader)) < 1_000
    rows = [row for partition in partitions for row in sent.read(partition)]
    assert [r[1] for r in rows] == urls and {r[3] for r in rows} == {0}
    assert [r[0] for r in rows] == list(range(rows[0][0], rows[0][0] + len(urls)))
