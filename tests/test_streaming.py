"""Streams over the feed split into files that arrive in shuffled order.

Each stream's final table must equal the batch job over the whole input, also
when the query is stopped and restarted from its checkpoint in between.
"""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from complaintlake import jobs
from complaintlake.jobs import ComplaintTables
from complaintlake.sources.feed_pages import ingest_feed_pages
from complaintlake.streaming import jobs as streams
from complaintlake.streaming.sources import read_pages_stream, read_raw_stream
from helpers import same_rows, spark_rows


def split_table(source, folder, parts, seed=7):
    table = duckdb.sql(f"SELECT * FROM read_parquet('{source}')").arrow()
    if not isinstance(table, pa.Table):
        table = table.read_all()
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def move_in(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_transform_stream_equals_batch_across_restart(spark, small_tables, scratch):
    parts = split_table(f"{small_tables}/complaints_raw.parquet", f"{scratch}/parts", 4)
    t = ComplaintTables(spark, small_tables)
    for chunk in (parts[:2], parts[2:]):
        move_in(chunk, f"{scratch}/in")
        q = streams.start_transform_stream(
            read_raw_stream(spark, f"{scratch}/in", 1), t.categories, t.dispositions, f"{scratch}/out", f"{scratch}/ck"
        )
        q.awaitTermination()
    got = spark_rows(spark.read.parquet(f"{scratch}/out"))
    ok, diff = same_rows(got, spark_rows(t.transformed))
    assert ok, diff


def test_current_stream_tolerates_late_and_repeated_versions(spark, small_tables, scratch):
    parts = split_table(f"{small_tables}/complaints_raw.parquet", f"{scratch}/parts", 5, seed=3)
    for chunk in (parts[:3], parts[3:]):
        move_in(chunk, f"{scratch}/in")
        q = streams.start_current_stream(read_raw_stream(spark, f"{scratch}/in", 1), f"{scratch}/current", f"{scratch}/ck")
        q.awaitTermination()
    got = spark_rows(streams.read_current_table(spark, f"{scratch}/current"))
    ok, diff = same_rows(got, spark_rows(ComplaintTables(spark, small_tables).current))
    assert ok, diff


def test_monthly_counts_stream_counts_late_rows(spark, small_tables, scratch):
    parts = split_table(f"{small_tables}/complaints_raw.parquet", f"{scratch}/parts", 3, seed=11)
    t = ComplaintTables(spark, small_tables)
    for chunk in (parts[:1], parts[1:]):
        move_in(chunk, f"{scratch}/in")
        q = streams.start_monthly_counts_stream(
            read_raw_stream(spark, f"{scratch}/in", 1), t.categories, t.dispositions, f"{scratch}/counts", f"{scratch}/ck"
        )
        q.awaitTermination()
    got = spark_rows(streams.read_monthly_counts(spark, f"{scratch}/counts"))
    expected = t.transformed.groupBy(jobs.C.report_month("report_date").alias("month")).count()
    ok, diff = same_rows(got, spark_rows(expected))
    assert ok, diff


def test_pages_stream_keeps_only_latest_attempt_per_url(spark, medium_tables, scratch):
    parts = split_table(f"{medium_tables}/feed_pages.parquet", f"{scratch}/parts", 4, seed=5)
    for chunk in (parts[:2], parts[2:]):
        move_in(chunk, f"{scratch}/in")
        q = streams.start_pages_stream(read_pages_stream(spark, f"{scratch}/in", 1), f"{scratch}/pages", f"{scratch}/ck")
        q.awaitTermination()
    got = spark_rows(streams.read_ingested_pages(spark, f"{scratch}/pages"))
    expected = spark_rows(ingest_feed_pages(ComplaintTables(spark, medium_tables).pages)[0])
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_monthly_counts_are_worked_out_in_several_tasks(spark, small_tables, scratch, monkeypatch):
    plans, replace = [], streams.replace_table
    monkeypatch.setattr(streams, "replace_table", lambda df, path: plans.append(df._jdf.queryExecution().toString()) or replace(df, path))
    months = jobs.stream_monthly_counts(spark, small_tables, scratch)
    assert months.count() and plans and not any("Coalesce" in plan for plan in plans)
