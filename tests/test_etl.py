"""The batch job: stage tables, counts, reruns, failures and snapshots."""

import pytest
from pyspark.sql import functions as F

from complaintlake import jobs
from complaintlake.jobs import ComplaintTables
from complaintlake.plans import etl
from complaintlake.plans.stages_sql import STAGE_SHAPES_SQL
from complaintlake.schemas import CLEAN_SCHEMA, ENRICHED_SCHEMA, RAW_SCHEMA, TRANSFORMED_SCHEMA
from complaintlake.sources import tables as io
from helpers import duckdb_rows, same_rows, spark_rows


def run(spark, small_tables, store, raw=None):
    t = ComplaintTables(spark, small_tables)
    return etl.run_complaint_etl(spark, raw if raw is not None else t.raw, t.categories, t.dispositions, store)


def test_stage_tables_and_counts(spark, small_tables, scratch):
    result = run(spark, small_tables, scratch)
    assert io.read_table(spark, result.transformed_path).schema == TRANSFORMED_SCHEMA
    assert io.read_table(spark, result.clean_path).schema == CLEAN_SCHEMA
    _, expected = duckdb_rows(STAGE_SHAPES_SQL, small_tables)
    ok, diff = same_rows(spark_rows(etl.stage_shapes(spark, result)), expected)
    assert ok, diff
    assert result.counts["raw"] == result.counts["enriched"]


def test_rerun_replaces_tables_with_same_rows(spark, small_tables, scratch):
    first = run(spark, small_tables, scratch)
    before = spark_rows(io.read_table(spark, first.clean_path))
    second = run(spark, small_tables, scratch)
    after = spark_rows(io.read_table(spark, second.clean_path))
    assert same_rows(before, after)[0] and len(after) == first.counts["clean"]


def test_unreadable_date_fails_before_clean_table_changes(spark, small_tables, scratch):
    result = run(spark, small_tables, scratch)
    kept = io.read_table(spark, result.clean_path).count()
    t = ComplaintTables(spark, small_tables)
    # one complete row with an impossible entry date, made up for this test
    bad = t.raw.limit(1).withColumn("date_entered", F.lit("02/30/2020")).withColumn("complaint_number", F.lit("3999999999"))
    bad = bad.withColumn("inspection_date", F.lit("03/01/2020")).withColumn("house_number", F.lit("1"))
    bad = bad.withColumn("house_street", F.lit("A ST")).withColumn("unit", F.lit("U")).withColumn("zip_code", F.lit("11201"))
    with pytest.raises(Exception, match="unreadable"):
        run(spark, small_tables, scratch, raw=t.raw.unionByName(bad))
    assert io.read_table(spark, result.clean_path).count() == kept


def test_replace_table_keeps_only_the_last_write(spark, scratch):
    path = f"{scratch}/table"
    io.replace_table(spark.range(5).toDF("id"), path)
    io.replace_table(spark.range(3).toDF("id"), path)
    for rows in (io.read_table(spark, path), spark.read.parquet(path)):
        assert sorted(r["id"] for r in rows.collect()) == [0, 1, 2]


def test_csv_snapshot_round_trip_is_lossless(spark, scratch):
    # awkward values made up for this test: leading zeros, commas, quotes, line breaks, spaces
    values = ["05", "a, b", 'say "hi"', "line1\nline2", "  padded  ", "Façade – loose", None, "\\x", "1,\"2\",3", "", "07"]
    row = tuple(values[i % len(values)] if values[i % len(values)] != "" else None for i in range(17))
    df = spark.createDataFrame([row, tuple(reversed(row))], ENRICHED_SCHEMA)
    io.write_csv_snapshot(df, f"{scratch}/snap")
    io.write_csv_snapshot(df, f"{scratch}/snap")
    back = io.read_csv_snapshot(spark, f"{scratch}/snap", ENRICHED_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_raw_csv_reader_declares_text_schema(spark, scratch):
    rows = [("0012345678", "CLOSED", None) + (None,) * 12]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    written = io.write_csv_snapshot(df, f"{scratch}/raw")
    back = io.read_raw_csv(spark, written)
    assert back.schema == RAW_SCHEMA
    assert back.first()["complaint_number"] == "0012345678"


def test_enriched_snapshot_job_reads_back_every_row(spark, small_tables, scratch):
    back = jobs.write_enriched_snapshot(spark, small_tables, store=scratch)
    expected = jobs.enrich_complaints(spark, small_tables, store=scratch)
    assert same_rows(spark_rows(back), spark_rows(expected))[0]


def test_dashboard_refresh_stores_every_report(spark, small_tables, scratch):
    summary = {r["report"]: r for r in jobs.refresh_dashboard_reports(spark, small_tables, store=scratch).collect()}
    assert set(summary) == set(etl.reports.DASHBOARD_REPORTS)
    for name, row in summary.items():
        assert spark.read.parquet(row["path"]).count() == row["n_rows"]


def test_a_large_snapshot_is_split_into_files(spark, scratch):
    rows = spark.range(0, 25, 1, 1).select(*[F.concat(F.lit(f"{c}\n"), "id").alias(c) for c in ENRICHED_SCHEMA.names])
    io.write_csv_snapshot(rows, f"{scratch}/snap", rows_per_file=10)
    back = io.read_csv_snapshot(spark, f"{scratch}/snap", ENRICHED_SCHEMA)
    assert len(back.inputFiles()) == 3 and sorted(back.collect()) == sorted(rows.collect())
