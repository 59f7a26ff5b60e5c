"""Batch ingestion of feed pages: commit ledger, reruns and superseding retries."""

import datetime as dt
import os

from complaintlake.plans import ingest
from complaintlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from complaintlake.sources.tables import read_table, upsert_table
from helpers import same_rows, spark_rows

HEADER = ",".join(RAW_COLUMNS)


def page(values):
    row = {c: f"{c[:3]}" for c in RAW_COLUMNS}
    row.update(date_entered="5/7/2019", disposition_date=None, inspection_date="5/8/2019", dobrundate="20260702000000")
    row.update(values)
    return HEADER + "\n" + ",".join(row[c] or "" for c in RAW_COLUMNS)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, request_url string, fetched_at timestamp_ntz, http_status int, body string")


def test_rerun_ingests_nothing_new(spark, scratch):
    t = dt.datetime(2026, 7, 1)
    pages = pages_frame(spark, [(1, "u1", t, 200, page({"complaint_number": "1"})), (2, "u2", t, 500, None)])
    first = ingest.ingest_feed_pages_run(spark, pages, scratch)
    second = ingest.ingest_feed_pages_run(spark, pages, scratch)
    assert first["pages"] == 1 and second["pages"] == 0
    assert [r["complaint_number"] for r in ingest.landed_feed_rows(spark, scratch).collect()] == ["1"]


def test_later_retry_supersedes_committed_attempt(spark, scratch):
    t = dt.datetime(2026, 7, 1)
    early = pages_frame(spark, [(1, "u1", t, 200, page({"complaint_number": "old"}))])
    ingest.ingest_feed_pages_run(spark, early, scratch)
    later = pages_frame(
        spark,
        [(1, "u1", t, 200, page({"complaint_number": "old"})), (5, "u1", t + dt.timedelta(days=1), 200, page({"complaint_number": "new"}))],
    )
    ingest.ingest_feed_pages_run(spark, later, scratch)
    rows = ingest.landed_feed_rows(spark, scratch).collect()
    assert [(r["complaint_number"], r["page_id"]) for r in rows] == [("new", 5)]


def test_uncommitted_run_leaves_nothing_visible(spark, scratch):
    t = dt.datetime(2026, 7, 1)
    pages = pages_frame(spark, [(1, "u1", t, 200, page({"complaint_number": "1"}))])
    # rows written by a run that stopped before committing its ledger entries
    stray = spark.createDataFrame(
        [tuple(["x"] * 15) + (1, "u1", t, 1, None, "x", "accepted")],
        ", ".join(f"{c} string" for c in RAW_COLUMNS)
        + ", page_id long, request_url string, fetched_at timestamp_ntz, line int, reason string, text string,"
        + " outcome string",
    )
    stray.write.parquet(f"{scratch}/records/run_id=stopped")
    assert ingest.landed_feed_rows(spark, scratch).count() == 0
    ingest.ingest_feed_pages_run(spark, pages, scratch)
    assert [r["complaint_number"] for r in ingest.landed_feed_rows(spark, scratch).collect()] == ["1"]


def _current(spark, **stamps):
    """Made-up current rows: complaint number to stamp."""
    rows = [tuple({"complaint_number": n, "dobrundate": d}.get(c) for c in RAW_COLUMNS) for n, d in stamps.items()]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_merge_writes_only_buckets_that_changed(spark, scratch):
    t = dt.datetime(2026, 7, 1)
    published = _current(spark, **{str(n): "20260101000000" for n in range(200)})
    pages = pages_frame(spark, [(1, "u1", t, 200, page({"complaint_number": "7"})), (2, "u2", t, 200, page({"complaint_number": "new"}))])
    ingest.ingest_feed_pages_run(spark, pages, f"{scratch}/ingest")
    incoming, table = ingest.landed_feed_rows(spark, f"{scratch}/ingest"), f"{scratch}/current"
    assert ingest.merge_into_current(spark, published, incoming.limit(0), table) == 32
    before = {name for name in os.listdir(table) if name.startswith("bucket")}
    assert 1 <= ingest.merge_into_current(spark, published, incoming, table) <= 2
    after = {name for name in os.listdir(table) if name.startswith("bucket")}
    assert len(before - after) <= 2
    assert ingest.merge_into_current(spark, published, incoming, table) == 0
    # a plain read of the folder gives the current rows and nothing else
    stamps = {r["complaint_number"]: r["dobrundate"] for r in spark.read.parquet(table).collect()}
    assert stamps == {str(n): "20260101000000" for n in range(200)} | {"7": "20260702000000", "new": "20260702000000"}

    # complaints published after the first merge join the table; older versions of known ones don't
    grown = _current(spark, **{"7": "20260101000000", "late": "20260103000000"})
    ingest.merge_into_current(spark, grown, incoming, table)
    merged = {r["complaint_number"]: r["dobrundate"] for r in read_table(spark, table).collect()}
    assert merged == stamps | {"late": "20260103000000"}


def test_only_a_merge_into_stored_rows_is_checkpointed(spark, scratch, monkeypatch):
    published, stored = _current(spark, a="20260101000000"), []
    no_pages = published.limit(0).selectExpr("*", "cast(null as timestamp_ntz) fetched_at", "0L page_id")
    checkpoint = type(published).checkpoint
    monkeypatch.setattr(type(published), "checkpoint", lambda df, *a: stored.append(1) or checkpoint(df, *a))
    assert [ingest.merge_into_current(spark, published, no_pages, scratch) for _ in range(2)] == [1, 0]
    assert len(stored) == 1


def test_the_first_rows_of_a_table_are_not_merged_again(spark, scratch):
    merges = []

    def keep_new(old, new):
        merges.append(1)
        return old.join(new, "complaint_number", "left_anti").unionByName(new)

    first, later = _current(spark, a="20260101000000", b="20260101000000"), _current(spark, a="20260102000000", c=None)
    assert 1 <= upsert_table(first, scratch, "complaint_number", keep_new) <= 2 and not merges
    assert 1 <= upsert_table(later, scratch, "complaint_number", keep_new) <= 2 and merges
    stamps = {r["complaint_number"]: r["dobrundate"] for r in read_table(spark, scratch).collect()}
    assert stamps == {"a": "20260102000000", "b": "20260101000000", "c": None}


def test_quarantined_lines_are_kept_with_reason(spark, scratch):
    t = dt.datetime(2026, 7, 1)
    body = page({"complaint_number": "1"}) + "\n" + ",".join(["short"] * 3) + '\n"cut'
    pages = pages_frame(spark, [(9, "u9", t, 200, body)])
    ingest.ingest_feed_pages_run(spark, pages, scratch)
    reasons = sorted(r["reason"] for r in ingest.quarantined_lines(spark, scratch).collect())
    assert reasons == ["field_count", "unclosed_quote"]
    assert ingest.landed_feed_rows(spark, scratch).count() == 1


def test_merge_job_matches_brute_force(spark, small_tables):
    from complaintlake import jobs
    from complaintlake.jobs import ComplaintTables
    from complaintlake.sources.feed_pages import ingest_feed_pages

    t = ComplaintTables(spark, small_tables)
    fetched = {r["page_id"]: r["fetched_at"] for r in t.pages.select("page_id", "fetched_at").collect()}
    candidates = {}

    def offer(row, rank):
        key = row["complaint_number"]
        if key is None:
            return
        stamp = row["dobrundate"]
        order = (stamp is not None, stamp or "", rank)
        if key not in candidates or order > candidates[key][0]:
            candidates[key] = (order, tuple(row[c] for c in RAW_COLUMNS))

    for row in t.current.collect():
        offer(row, (0, dt.datetime.min, -1))
    for row in ingest_feed_pages(t.pages)[0].collect():
        offer(row, (1, fetched[row["page_id"]], row["page_id"]))
    expected = [v for _, v in candidates.values()]
    got = spark_rows(jobs.merge_feed_into_current(spark, small_tables))
    ok, diff = same_rows(got, expected)
    assert ok, diff


def _address(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return "file://" + path


def test_a_page_fetched_again_replaces_its_rows(spark, scratch):
    first = _address(scratch, "a", page({"complaint_number": "1"})), _address(scratch, "b", page({"complaint_number": "2"}))
    missing = f"file://{scratch}/missing"
    landed = lambda: sorted(r["complaint_number"] for r in ingest.landed_feed_rows(spark, f"{scratch}/store").collect())
    ingest.fetch_and_ingest(spark, [*first, first[0], missing], f"{scratch}/store")
    assert landed() == ["1", "2"]
    _address(scratch, "a", page({"complaint_number": "3"}) + "\n" + page({"complaint_number": "4"}).split("\n")[1] + "\nbroken")
    ingest.fetch_and_ingest(spark, [first[0], missing], f"{scratch}/store")
    assert landed() == ["2", "3", "4"]
    assert [r["reason"] for r in ingest.quarantined_lines(spark, f"{scratch}/store").collect()] == ["field_count"]
    failed = spark.read.parquet(f"{scratch}/store/failed_attempts").collect()
    assert [(r["request_url"], r["http_status"]) for r in failed] == [(missing, 0)] * 2
    assert all("missing" in r["error_text"] for r in failed) and len({r["page_id"] for r in failed}) == 2


def test_the_feed_and_code_tables_may_be_csv_files(spark, small_tables, scratch):
    from complaintlake import jobs
    from complaintlake.plans import refresh
    from complaintlake.plans.reports import DASHBOARD_REPORTS

    expected = spark_rows(jobs.run_feed_to_reports(spark, small_tables, f"{scratch}/store"))
    again = spark_rows(jobs.run_feed_to_reports(spark, small_tables, f"{scratch}/store"))
    assert same_rows(again, expected)[0]  # the pages are landed already
    run = refresh.current_run(spark, f"{scratch}/store")
    shapes = {r["stage"]: r["n_rows"] for r in read_table(spark, run.stage_shapes_path).collect()}
    pages = ingest.landed_feed_rows(spark, f"{scratch}/store/landing").count()
    assert pages and shapes["raw"] == spark.read.parquet(f"{small_tables}/complaints_raw.parquet").count() + pages
    assert shapes["clean"] == len(expected)
    for name in DASHBOARD_REPORTS:
        assert spark.read.parquet(run.report_path(name)).count()

    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in ("complaints_raw", "category_codes", "disposition_codes"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.options(**options).csv(f"{scratch}/csv/{name}.csv")
    os.symlink(f"{small_tables}/feed_pages.parquet", f"{scratch}/csv/feed_pages.parquet")
    from_csv = spark_rows(jobs.run_feed_to_reports(spark, f"{scratch}/csv", f"{scratch}/csv-store", fmt="csv"))
    ok, diff = same_rows(from_csv, expected)
    assert ok, diff
