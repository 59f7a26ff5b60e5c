"""The outlier rule and the typing of raw rows, on small hand-built inputs."""

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from complaintlake.operators import cleaning
from complaintlake.schemas import CLEAN_COLUMNS, ENRICHED_COLUMNS, RAW_COLUMNS, TRANSFORMED_COLUMNS


def days_frame(spark, values):
    return spark.createDataFrame([(f"id{i}", v) for i, v in enumerate(values)], "id string, days_to_insp long")


def brute_force_keep(values, x, threshold=2):
    n = len(values)
    if n < 2:
        return False
    mean = Fraction(sum(values), n)
    var = sum((Fraction(v) - mean) ** 2 for v in values) / (n - 1)
    if var == 0:
        return False
    return (Fraction(x) - mean) ** 2 < threshold**2 * var


def test_zscore_example_drops_the_outlier(spark):
    df = days_frame(spark, list(range(1, 10)) + [100])
    stats = cleaning.response_stats(df)
    assert stats.mean == pytest.approx(14.5)
    assert stats.std == pytest.approx(30.152391, abs=1e-6)
    scored = {r["days_to_insp"]: r["zscore"] for r in cleaning.add_zscore(df, stats).collect()}
    assert scored[100] == pytest.approx(2.835596, abs=1e-6)
    kept = sorted(r["days_to_insp"] for r in cleaning.filter_outliers(df, stats).collect())
    assert kept == list(range(1, 10))


def test_zscore_exactly_two_is_dropped(spark):
    df = days_frame(spark, [8, 12] + [10] * 7)
    stats = cleaning.response_stats(df)
    z = sorted(r["zscore"] for r in cleaning.add_zscore(df, stats).collect())
    assert z[0] == pytest.approx(-2.0) and z[-1] == pytest.approx(2.0)
    kept = sorted(r["days_to_insp"] for r in cleaning.filter_outliers(df, stats).collect())
    assert kept == [10] * 7


@pytest.mark.parametrize("values", [[5], [7, 7, 7], []])
def test_undefined_deviation_keeps_nothing(spark, values):
    df = days_frame(spark, values)
    stats = cleaning.response_stats(df)
    assert not stats.defined
    assert cleaning.filter_outliers(df, stats).count() == 0
    assert all(r["zscore"] is None for r in cleaning.add_zscore(df, stats).collect())


def test_response_range_is_closed_and_drops_null(spark):
    df = days_frame(spark, [-1, 0, 365, 366, None])
    assert sorted(r["days_to_insp"] for r in cleaning.filter_response_range(df).collect()) == [0, 365]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=400), min_size=0, max_size=40))
def test_exact_rule_matches_rational_arithmetic(values):
    stats = cleaning.ZScore(len(values), sum(values), sum(v * v for v in values))
    for x in set(values) | {min(values, default=0) - 3, max(values, default=0) + 3}:
        assert stats.keeps(x) == brute_force_keep(values, x)
    bounds = stats.kept_range()
    lo, hi = min(values, default=0), max(values, default=0)
    kept = [x for x in range(lo - 2 * (hi - lo) - 5, hi + 2 * (hi - lo) + 6) if brute_force_keep(values, x)]
    assert (bounds is None and not kept) or (bounds == (kept[0], kept[-1]) and len(kept) == bounds[1] - bounds[0] + 1)


def raw_row(**values):
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(
        complaint_number="3000042",
        status="CLOSED",
        date_entered="02/28/2020",
        house_number="41-07",
        house_street="ELM STREET",
        zip_code="11201-1234",
        unit="UNIT3",
        inspection_date="3/1/2020",
        dobrundate="20210601000000",
    )
    row.update(values)
    return tuple(row[c] for c in RAW_COLUMNS)


def enriched_frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in ENRICHED_COLUMNS)
    return spark.createDataFrame([r + ("label", None) for r in rows], schema)


def test_require_fields_drops_any_missing_required_column(spark):
    required = ["complaint_number", "date_entered", "house_number", "house_street", "unit", "zip_code", "inspection_date"]
    rows = [raw_row(**{c: None}) for c in required] + [raw_row(bin=None), raw_row(house_street="   ")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    kept = cleaning.require_fields(df).collect()
    assert len(kept) == 2
    assert {r["house_street"] for r in kept} == {"ELM STREET", "   "}


def test_transform_types_one_row(spark):
    df = enriched_frame(spark, [raw_row(status="ACTIVE", special_district=None, disposition_code="XX")])
    row = cleaning.transform_complaints(df).first()
    assert tuple(row.asDict()) == TRANSFORMED_COLUMNS
    assert row["borough"] == "Brooklyn"
    assert row["status"] == "Active"
    assert row["report_date"] == dt.date(2020, 2, 28)
    assert row["insp_date"] == dt.date(2020, 3, 1)
    assert row["days_to_insp"] == 2
    assert row["zip"] == "11201"
    assert row["special_district"] == "No"
    assert row["run_date"] == dt.date(2021, 6, 1)
    assert row["comp_resolution"] == "Resolved"
    assert row["action"] == "Other"


def test_transform_fails_on_unreadable_date(spark):
    df = enriched_frame(spark, [raw_row(date_entered="02/30/2020")])
    with pytest.raises(Exception, match="unreadable"):
        cleaning.transform_complaints(df).collect()


def test_transform_does_not_parse_rows_it_drops(spark):
    df = enriched_frame(spark, [raw_row(date_entered="02/30/2020", unit=None)])
    assert cleaning.transform_complaints(df).count() == 0


def test_clean_complaints_range_then_stats_then_cut(spark):
    base = list(range(1, 10)) + [100]
    rows = [raw_row(complaint_number=f"1{i:06d}", inspection_date=None) for i in range(3)]
    entered = dt.date(2020, 1, 1)
    for i, days in enumerate(base + [-1, 366]):
        d = entered + dt.timedelta(days=days)
        rows.append(raw_row(complaint_number=f"2{i:06d}", date_entered="1/1/2020", inspection_date=f"{d.month}/{d.day}/{d.year}"))
    rows.append(raw_row(complaint_number="2999999", status="Active", date_entered="1/1/2020"))
    transformed = cleaning.transform_complaints(enriched_frame(spark, rows))
    clean, stats = cleaning.clean_complaints(transformed)
    assert tuple(clean.columns) == CLEAN_COLUMNS
    got = sorted((r["days_to_insp"], round(r["zscore"], 6)) for r in clean.collect())
    assert [d for d, _ in got] == list(range(1, 10))
    assert got[0][1] == pytest.approx((1 - 14.5) / 30.152391, abs=1e-6)
    assert clean.select(F.first("address")).first()[0] == "41-07 ELM STREET"
