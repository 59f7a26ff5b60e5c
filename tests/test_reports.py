"""Reports on small clean tables built here, with ties, NULLs and odd rows."""

import datetime as dt

import pytest

from complaintlake.plans import reports
from complaintlake.schemas import CLEAN_SCHEMA


def clean_frame(spark, rows):
    full = []
    for r in rows:
        row = dict.fromkeys(CLEAN_SCHEMA.fieldNames())
        row.update(report_date=dt.date(2020, 1, 1), action="Violation", days_to_insp=1)
        row.update(r)
        full.append(tuple(row[c] for c in CLEAN_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_percentiles_interpolate(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "days_to_insp": d} for d in (1, 2, 4)])
    row = reports.response_percentiles(df).first()
    assert (row["p25"], row["median"], row["p75"], row["p90"]) == pytest.approx((1.5, 2.0, 3.0, 3.6))


def test_percentiles_order_null_borough_last(spark):
    df = clean_frame(spark, [{"borough": b} for b in (None, "Queens", "Bronx")])
    assert [r["borough"] for r in reports.response_percentiles(df).collect()] == ["Bronx", "Queens", None]


def test_box_stats(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "days_to_insp": d} for d in (1, 2, 4, 10)])
    row = reports.response_box_stats(df).first()
    assert row["min_days"] == 1 and row["max_days"] == 10
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((1.75, 3.0, 5.5))


def test_year_and_month_cutoff(spark):
    dates = [dt.date(2015, 12, 31), dt.date(2016, 1, 1), dt.date(2016, 3, 15)]
    df = clean_frame(spark, [{"report_date": d} for d in dates])
    assert [tuple(r) for r in reports.yearly_counts(df).collect()] == [(2015, 1), (2016, 2)]
    assert [tuple(r) for r in reports.monthly_counts(df).collect()] == [(dt.date(2016, 1, 1), 1), (dt.date(2016, 3, 1), 1)]


def test_building_with_two_addresses_gives_two_rows(spark):
    df = clean_frame(spark, [{"bin": "3000000", "address": "1 A ST"}, {"bin": "3000000", "address": "1 a st"}])
    assert reports.building_counts(df).count() == 2


def test_top_k_breaks_ties_on_keys_with_nulls_last(spark):
    rows = [{"borough": b, "zip": z} for b, z in [("Bronx", "10002"), ("Bronx", "10001"), (None, "10000"), ("Bronx", None)]]
    df = clean_frame(spark, rows)
    top = [tuple(r) for r in reports.top_zips(df, 3).collect()]
    assert top == [("Bronx", "10001", 1), ("Bronx", "10002", 1), ("Bronx", None, 1)]
    assert len(reports.bottom_zips(df, 10).collect()) == 4


def test_top_k_rejects_non_positive_n(spark):
    with pytest.raises(ValueError):
        reports.top_zips(clean_frame(spark, [{}]), 0)


def test_fastest_and_slowest_keep_repeats(spark):
    rows = [{"comp_category": "05", "days_to_insp": d} for d in (3, 3, 1, 9)]
    df = clean_frame(spark, rows)
    assert [r["days_to_insp"] for r in reports.fastest_inspections(df, 3).collect()] == [1, 3, 3]
    assert [r["days_to_insp"] for r in reports.slowest_inspections(df, 2).collect()] == [9, 3]


def test_action_share_labels(spark):
    df = clean_frame(spark, [{"action": a} for a in ["Violation", "Violation", "Other"]])
    assert [tuple(r) for r in reports.action_share(df).collect()] == [("Violation", 2, "66.67%"), ("Other", 1, "33.33%")]


def test_borough_summary_drops_unknown_boroughs(spark):
    rows = [{"borough": "Bronx", "days_to_insp": d} for d in (1, 2)] + [{"borough": None}]
    row = reports.borough_summary(clean_frame(spark, rows)).collect()
    assert len(row) == 1 and row[0]["total"] == 2
    assert row[0]["avg_response_days"] == 2.0  # 1.5 rounds half away from zero
    assert row[0]["complaints_per_100k"] == 0.14


def test_top_zips_per_borough_ranks_within_borough(spark):
    rows = [{"borough": "Bronx", "zip": z} for z in ["1", "1", "2", "3", "4"]] + [{"borough": None, "zip": "9"}]
    got = [tuple(r) for r in reports.top_zips_per_borough(clean_frame(spark, rows), 2).collect()]
    assert got == [("Bronx", "1", 2, 1), ("Bronx", "2", 1, 2)]


def test_approx_percentiles_are_values_of_the_group(spark):
    df = clean_frame(spark, [{"borough": "Bronx", "days_to_insp": d} for d in range(100)])
    row = reports.approx_response_percentiles(df).first()
    for q, name in zip(reports.QUARTILES, ("p25", "median", "p75", "p90")):
        v = row[name]
        assert sum(1 for d in range(100) if d <= v) >= (q - 0.01) * 100
        assert sum(1 for d in range(100) if d >= v) >= (1 - q - 0.01) * 100
