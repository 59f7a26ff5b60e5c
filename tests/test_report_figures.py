"""Figures of reports worked out by hand, on small tables that the tests make up."""

import datetime as dt
from types import SimpleNamespace

import pytest
from test_reports import clean_frame

from complaintlake.operators import cleaning, quality, versions
from complaintlake.plans import reports
from complaintlake.schemas import RAW_COLUMNS, TRANSFORMED_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


def raw_frame(spark, given):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in given], ", ".join(f"{c} string" for c in RAW_COLUMNS))


def typed_frame(spark, given):
    return spark.createDataFrame([tuple(r.get(c) for c in TRANSFORMED_SCHEMA.fieldNames()) for r in given], TRANSFORMED_SCHEMA)


def test_actions_are_counted_largest_first(spark):
    df = clean_frame(spark, [{"action": a} for a in ("Other", "Violation", None, "Violation", "No action")])
    assert rows(reports.action_counts(df)) == [("Violation", 2), ("No action", 1), ("Other", 1), (None, 1)]


def test_actions_are_counted_by_year(spark):
    given = [(2019, "Other"), (2019, "Other"), (2020, "Violation"), (2020, None)]
    df = clean_frame(spark, [{"report_date": dt.date(y, 6, 30), "action": a} for y, a in given])
    assert rows(reports.yearly_action_counts(df)) == [(2019, "Other", 2), (2020, "Violation", 1), (2020, None, 1)]


def test_categories_of_one_label_stay_apart(spark):
    pairs = [("05", "Permit"), ("05", "Permit"), ("06", "Permit"), ("0Z", None)]
    df = clean_frame(spark, [{"comp_category": c, "description": d} for c, d in pairs])
    assert sorted(rows(reports.category_counts(df))) == [("05", "Permit", 2), ("06", "Permit", 1), ("0Z", None, 1)]
    assert rows(reports.most_common_categories(df, 2)) == [("05", "Permit", 2), ("06", "Permit", 1)]
    assert rows(reports.least_common_categories(df, 2)) == [("06", "Permit", 1), ("0Z", None, 1)]


def test_buildings_with_most_complaints(spark):
    pairs = [("2 B ST", "1"), ("1 A ST", "1"), ("2 B ST", "1"), (None, None)]
    df = clean_frame(spark, [{"address": a, "bin": b} for a, b in pairs])
    assert rows(reports.top_buildings(df, 3)) == [("2 B ST", "1", 2), ("1 A ST", "1", 1), (None, None, 1)]


def test_response_times_keep_every_row(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "days_to_insp": 3}] * 2 + [{"days_to_insp": 0}])
    assert sorted(rows(reports.response_times(df)), key=str) == [("Bronx", 3), ("Bronx", 3), (None, 0)]


def test_scorecard_of_a_borough(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "days_to_insp": d} for d in (1, 2, 4)] + [{"borough": None}])
    ((borough, *figures),) = rows(reports.borough_scorecard(df, {"Bronx": 200_000, "Queens": 1}))
    assert borough == "Bronx"
    assert [float(x) for x in figures] == pytest.approx([3, 1.5, 2, 1.5, 2, 3, 3.6])


@pytest.mark.parametrize(
    "report, keys, has_median",
    [
        (reports.category_response_stats, ("comp_category", "description"), True),
        (reports.unit_workload, ("comp_unit",), True),
        (reports.community_board_summary, ("community_board",), False),
        (reports.special_district_summary, ("special_district",), False),
    ],
)
def test_days_of_each_group(spark, report, keys, has_median):
    df = clean_frame(spark, [dict.fromkeys(keys, k) | {"days_to_insp": d} for k, d in (("a", 1), ("a", 2), ("a", 9), ("b", 5))])
    expected = [("a",) * len(keys) + (3, 4.0, 2.0), ("b",) * len(keys) + (1, 5.0, 5.0)]
    assert sorted(rows(report(df))) == [e if has_median else e[:-1] for e in expected]


def test_months_by_borough_and_their_response_times(spark):
    given = [(2015, 12, "Bronx", 7), (2016, 1, "Bronx", 1), (2016, 1, "Bronx", 2), (2016, 1, None, 6)]
    df = clean_frame(spark, [{"report_date": dt.date(y, m, 9), "borough": b, "days_to_insp": d} for y, m, b, d in given])
    january = dt.date(2016, 1, 1)
    assert rows(reports.monthly_counts_by_borough(df)) == [(january, "Bronx", 2), (january, None, 1)]
    assert rows(reports.monthly_response_trend(df)) == [(january, 3, 3.0, 2.0)]


def test_histogram_buckets_start_at_multiples_of_their_width(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "days_to_insp": d} for d in (0, 29, 30, 365)])
    assert rows(reports.response_time_histogram(df)) == [("Bronx", 0, 2), ("Bronx", 30, 1), ("Bronx", 360, 1)]


def test_outcomes_are_shares_of_their_category(spark):
    pairs = [("05", "Violation"), ("05", "Violation"), ("05", "Other"), ("06", "Other")]
    df = clean_frame(spark, [{"comp_category": c, "description": "x", "action": a} for c, a in pairs])
    expected = [("05", "x", "Other", 1, "33.33%"), ("05", "x", "Violation", 2, "66.67%"), ("06", "x", "Other", 1, "100.0%")]
    assert sorted(rows(reports.inspection_outcome_by_category(df))) == expected


def test_disposition_lag_needs_both_dates(spark):
    day = lambda n: dt.date(2020, 1, n)
    given = [(day(1), day(1)), (day(1), day(4)), (day(5), day(2)), (None, day(2)), (day(2), None)]
    df = typed_frame(spark, [{"disp_code": "A1", "disp_description": "x", "insp_date": i, "disp_date": d} for i, d in given])
    assert rows(reports.disposition_lag(df)) == [("A1", "x", 3, 0.0, 0.0)]


def test_distinct_estimates_of_few_values(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "zip": "10451", "bin": b} for b in ("1", "1", "2", "3", None)])
    assert rows(reports.approx_distinct_buildings_by_zip(df)) == [("Bronx", "10451", 3)]
    df = typed_frame(spark, [{"id": i, "report_date": dt.date(2020, 1, 1)} for i in ("1", "1", "2")])
    assert rows(reports.approx_distinct_complaints_by_year(df)) == [(2020, 3, 2)]


def test_backlog_counts_complaints_without_an_inspection(spark):
    given = [("2000000001", "5/7/2019", None), ("2000000002", "01/02/2018", None), ("1000000003", "01/01/2017", "01/05/2017"), ("9000000004", "01/01/2020", None)]
    df = raw_frame(spark, [dict(zip(("complaint_number", "date_entered", "inspection_date"), r)) for r in given])
    assert rows(versions.pending_backlog(df)) == [("Bronx", 2, dt.date(2018, 1, 2)), (None, 1, dt.date(2020, 1, 1))]


def test_complaints_in_several_rows(spark):
    given = [("1", "20200101000000"), ("1", "20200101000000"), ("1", "20200105120000"), ("2", "20200101000000"), (None, "20200101000000"), (None, "20200102000000")]
    df = raw_frame(spark, [{"complaint_number": n, "dobrundate": s} for n, s in given])
    assert rows(versions.duplicate_complaint_versions(df)) == [("1", 3, 2, dt.date(2020, 1, 1), dt.date(2020, 1, 5))]


def test_incomplete_rows_name_what_they_lack(spark):
    df = raw_frame(spark, [{"zip_code": "1", "bin": "2"}, {"zip_code": "1"}, {"unit": "x"}, {"unit": "y"}])
    found = quality.quarantine_incomplete_complaints(df, ["zip_code", "bin"])
    assert found.columns == [*RAW_COLUMNS, "missing"]
    assert sorted((r.unit or "", r.missing) for r in found.collect()) == [("", "bin"), ("x", "zip_code,bin"), ("y", "zip_code,bin")]
    assert rows(quality.quarantine_summary(df, ["zip_code", "bin"])) == [("zip_code,bin", 2), ("bin", 1)]


def test_removed_rows_have_a_reason(spark):
    days = [10] * 10 + [100, None, -5, 366]
    found = quality.outlier_complaints(typed_frame(spark, [{"id": str(i), "days_to_insp": d} for i, d in enumerate(days)]))
    got = {r.id: (r.days_to_insp, r.reason, r.zscore and round(r.zscore, 3)) for r in found.collect()}
    expected = {"10": (100, "outlier", 3.015), "11": (None, "no_days", None), "12": (-5, "out_of_range", None), "13": (366, "out_of_range", None)}
    assert got == expected


def test_unknown_codes_are_counted_exactly_as_written(spark):
    known = lambda *codes: SimpleNamespace(df=spark.createDataFrame([(c,) for c in codes], "code string"))
    given = [("1A", "A1"), ("1a", "Z0"), ("1a", None), (None, "A1")]
    df = raw_frame(spark, [{"complaint_category": c, "disposition_code": d} for c, d in given])
    assert sorted(rows(quality.unknown_code_report(df, known("1A"), known("A1")))) == [("category", "1a", 2), ("disposition", "Z0", 1)]


def test_canonical_columns_take_their_values_from_the_feed_names(spark):
    names = [*RAW_COLUMNS, "complaint_description", "bis_description", "borough"]
    df = spark.createDataFrame([tuple(names)] * 2, names)
    first, second = cleaning.canonical_columns(df).collect()
    assert first == second
    assert (first.id, first.comp_category, first.description) == ("complaint_number", "complaint_category", "complaint_description")
    assert (first.comp_unit, first.disp_code, first.disp_description) == ("unit", "disposition_code", "bis_description")
