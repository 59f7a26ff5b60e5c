"""Complaint versions: latest state, state as of a date, merges and feed history."""

import datetime as dt

from complaintlake.operators import versions
from complaintlake.plans.ingest import merge_into_current
from complaintlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from complaintlake.sources.tables import read_table
from complaintlake.streaming.jobs import read_current_table, start_current_stream

SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def raw(spark, rows):
    full = []
    for r in rows:
        row = dict.fromkeys(RAW_COLUMNS)
        row.update(r)
        full.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)


def test_latest_version_wins_and_repeats_collapse(spark):
    df = raw(
        spark,
        [
            {"complaint_number": "1", "status": "ACTIVE", "dobrundate": "20200101000000"},
            {"complaint_number": "1", "status": "CLOSED", "dobrundate": "20200301000000"},
            {"complaint_number": "1", "status": "CLOSED", "dobrundate": "20200301000000"},
            {"complaint_number": "1", "status": "OLD", "dobrundate": "20200201000000"},
            {"complaint_number": None, "status": "X", "dobrundate": "20990101000000"},
        ],
    )
    got = [(r["complaint_number"], r["status"]) for r in versions.current_complaints(df).collect()]
    assert got == [("1", "CLOSED")]


def test_as_of_uses_run_date(spark):
    df = raw(
        spark,
        [
            {"complaint_number": "1", "status": "A", "dobrundate": "20241231235959"},
            {"complaint_number": "1", "status": "B", "dobrundate": "20250101000000"},
            {"complaint_number": "2", "status": "C", "dobrundate": "20250102000000"},
        ],
    )
    got = [(r["complaint_number"], r["status"]) for r in versions.complaints_as_of(df, "2024-12-31").collect()]
    assert got == [("1", "A")]


def test_as_of_filter_reaches_the_scan(spark, small_tables):
    from complaintlake import jobs

    plan = jobs.complaints_as_of(spark, small_tables, "2024-12-31")._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(dobrundate,20250101)" in plan


def test_merge_prefers_newer_stamp_then_page_then_later_fetch(spark):
    current = raw(
        spark,
        [
            {"complaint_number": "1", "status": "cur", "dobrundate": "20260701000000"},
            {"complaint_number": "2", "status": "cur", "dobrundate": "20260705000000"},
            {"complaint_number": "3", "status": "cur", "dobrundate": "20260701000000"},
        ],
    )
    t = dt.datetime(2026, 7, 10)
    incoming_rows = [
        ("1", "page-old", "20260630000000", t, 1),
        ("2", "page-tie", "20260705000000", t, 2),
        ("4", "page-new", "20260702000000", t, 3),
        ("3", "page-a", "20260709000000", t, 4),
        ("3", "page-b", "20260709000000", t + dt.timedelta(hours=1), 5),
    ]
    incoming = raw(
        spark, [{"complaint_number": c, "status": s, "dobrundate": d} for c, s, d, _, _ in incoming_rows]
    )
    from pyspark.sql import functions as F

    extra = spark.createDataFrame([(c, f, p) for c, _, _, f, p in incoming_rows], "k string, fetched_at timestamp_ntz, page_id long")
    incoming = incoming.join(extra, incoming.complaint_number == extra.k).drop("k")
    incoming = incoming.withColumn("status", F.col("status"))
    merged = {r["complaint_number"]: r["status"] for r in versions.merge_versions(current, incoming).collect()}
    assert merged == {"1": "cur", "2": "page-tie", "3": "page-b", "4": "page-new"}
    twice = versions.merge_versions(versions.merge_versions(current, incoming), incoming)
    assert {r["complaint_number"]: r["status"] for r in twice.collect()} == merged


def test_merge_keeps_its_order_with_repeated_numbers_and_missing_stamps(spark):
    rows = [(None, "none", "2"), ("1", "old", "1"), ("1", "new", "2"), ("2", "kept", "1"), ("3", "cur", None), ("4", "alone", None)]
    current = raw(spark, [{"complaint_number": n, "status": s, "dobrundate": d} for n, s, d in rows])
    rows = [(None, "none", "3"), ("1", "page", "1"), ("2", "page", None), ("3", "page", None), ("5", "first", "1"), ("5", "repeat", "1")]
    pages = raw(spark, [{"complaint_number": n, "status": s, "dobrundate": d} for n, s, d in rows])
    pages = pages.selectExpr("*", "cast(null as timestamp_ntz) fetched_at", "if(status = 'repeat', 2L, null) page_id")
    merged = [(r["complaint_number"], r["status"]) for r in versions.merge_versions(current, pages).collect()]
    assert sorted(merged) == [("1", "new"), ("2", "kept"), ("3", "page"), ("4", "alone"), ("5", "repeat")]


def test_merge_does_not_shuffle_the_current_rows_again(spark):
    feed = raw(spark, [{"complaint_number": "1", "dobrundate": "1"}])
    incoming = feed.selectExpr("*", "cast(null as timestamp_ntz) fetched_at", "0L page_id")
    plan = versions.merge_versions(versions.current_complaints(feed), incoming)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("FullOuter") if "FullOuter" in plan else (plan, "")
    assert "Exchange" not in above and below.count("Exchange hashpartitioning") == 2  # one for each side


def brute_force_backlog(rows):
    dates = sorted({r["dobrundate"][:8] for r in rows if r["complaint_number"]})
    out = []
    for d in dates:
        latest = {}
        for r in rows:
            if r["complaint_number"] and r["dobrundate"][:8] <= d:
                k = r["complaint_number"]
                if k not in latest or r["dobrundate"] > latest[k]["dobrundate"]:
                    latest[k] = r
        out.append((d, len(latest), sum(1 for r in latest.values() if r["inspection_date"] is None)))
    return out


def test_backlog_matches_state_rebuilt_per_date(spark):
    rows = [
        {"complaint_number": "1", "inspection_date": None, "dobrundate": "20200101000000"},
        {"complaint_number": "1", "inspection_date": "1/5/2020", "dobrundate": "20200105000000"},
        {"complaint_number": "2", "inspection_date": None, "dobrundate": "20200105090000"},
        {"complaint_number": "2", "inspection_date": "1/6/2020", "dobrundate": "20200105100000"},
        {"complaint_number": "3", "inspection_date": None, "dobrundate": "20200103000000"},
        {"complaint_number": "3", "inspection_date": None, "dobrundate": "20200103000000"},
        {"complaint_number": None, "inspection_date": None, "dobrundate": "20200104000000"},
        {"complaint_number": "1", "inspection_date": None, "dobrundate": "20200107000000"},
    ]
    got = [(r["run_date"].strftime("%Y%m%d"), r["known"], r["open"]) for r in versions.backlog_by_run_date(raw(spark, rows)).orderBy("run_date").collect()]
    assert got == brute_force_backlog(rows)


def test_feed_run_summary_first_seen_sums_to_complaints(spark, small_tables):
    from complaintlake.sources.tables import read_raw_complaints

    df = read_raw_complaints(spark, f"{small_tables}/complaints_raw.parquet")
    summary = versions.feed_run_summary(df)
    total_first = summary.agg({"first_seen": "sum"}).first()[0]
    assert total_first == df.where("complaint_number IS NOT NULL").select("complaint_number").distinct().count()
    assert summary.agg({"n_rows": "sum"}).first()[0] == df.count()


def test_dates_settle_which_of_two_rows_with_one_stamp_is_current(spark, scratch):
    stamp = {"complaint_number": "1", "dobrundate": "20240105000000", "date_entered": "1/2/2024"}
    open_row, inspected = stamp | {"status": "CLOSED", "unit": "Z"}, stamp | {"status": "ACTIVE", "inspection_date": "1/3/2024"}
    earlier = inspected | {"date_entered": "1/1/2024", "status": "X"}
    feed = raw(spark, [open_row, inspected, earlier])
    picked = tuple(inspected.get(c) for c in RAW_COLUMNS)
    assert [tuple(r) for r in versions.current_complaints(feed).collect()] == [picked]
    assert [tuple(r) for r in versions.complaints_as_of(feed, "2024-12-31").collect()] == [picked]
    assert versions.pending_backlog(versions.current_dates(feed)).count() == 0
    assert [r["open"] for r in versions.backlog_by_run_date(feed).collect()] == [0]
    no_pages = feed.limit(0).selectExpr("*", "cast(null as timestamp_ntz) fetched_at", "0L page_id")
    merge_into_current(spark, versions.current_complaints(feed), no_pages, f"{scratch}/merged")
    assert [tuple(r) for r in read_table(spark, f"{scratch}/merged").collect()] == [picked]
    for i, part in enumerate([inspected, open_row, earlier]):
        raw(spark, [part]).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(f"{scratch}/in/part=*")
        start_current_stream(stream, f"{scratch}/streamed", f"{scratch}/progress").awaitTermination()
    assert [tuple(r) for r in read_current_table(spark, f"{scratch}/streamed").collect()] == [picked]


def test_history_folds_equal_versions_into_periods(spark):
    version = lambda day, status, **values: {"complaint_number": "1", "dobrundate": f"2024010{day}000000", "status": status, **values}
    rows = [version(1, "ACTIVE"), version(2, "ACTIVE"), version(2, "ACTIVE"), version(3, None), version(4, "ACTIVE"), version(5, "ACTIVE", unit="Q")]
    rows += [version(5, "ACTIVE"), {"status": "no number", "dobrundate": "20240101000000"}, version(1, "ACTIVE") | {"complaint_number": "2"}]
    got = {(r.complaint_number, r.status, r.unit, r.valid_from, r.valid_to) for r in versions.complaint_history(raw(spark, rows)).collect()}
    day = lambda n: f"2024010{n}000000"
    assert got == {
        ("1", "ACTIVE", None, day(1), day(3)),
        ("1", None, None, day(3), day(4)),
        ("1", "ACTIVE", None, day(4), day(5)),
        ("1", "ACTIVE", "Q", day(5), None),
        ("2", "ACTIVE", None, day(1), None),
    }


def test_history_is_shuffled_once_unless_a_complaint_has_very_many_rows(spark, monkeypatch):
    rows = [{"complaint_number": n, "dobrundate": d, "status": s} for n, d, s in [("1", "1", "A"), ("1", None, "A"), ("1", "2", None), (None, "1", "A"), ("2", "1", "B")]]
    feed = raw(spark, [*rows, *rows, rows[0] | {"status": "B"}])
    histories = []
    for most, shuffles in ((6, 2), (7, 1)):  # complaint 1 has seven rows
        monkeypatch.setattr(versions, "ROWS_TOGETHER", most)
        history = versions.complaint_history(feed)
        assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles
        histories.append(sorted((r.complaint_number, r.valid_from or "", r.valid_to, r.status) for r in history.collect()))
    assert histories[0] == histories[1] == [("1", "", "1", "A"), ("1", "1", "2", "B"), ("1", "2", None, None), ("2", "1", None, "B")]
    assert versions.complaint_history(feed.limit(0)).count() == 0
