"""Buildings and neighbourhoods, with expected values worked out by hand from made-up complaints."""

import datetime as dt

import pytest

from complaintlake.operators import buildings, versions
from complaintlake.operators.quality import profile_feed
from complaintlake.schemas import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


def complaints(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_register_takes_the_most_frequent_address_and_code(spark):
    at = lambda number, street, code, building="1": {"bin": building, "house_number": number, "house_street": street, "zip_code": code}
    rows = [
        at("12", "Main  st", "10001-22"),
        at(" 12", "MAIN\tST ", "10002"),
        at("9", "A ST", "10002.0"),
        at("9", "a st", "10001"),
        at("12", None, None),
        at(None, None, None, "2"),
        at("1", "B ST", "10009", "3000000"),
        at("1", "B ST", "10009", None),
    ]
    got = {tuple(r) for r in buildings.building_register(complaints(spark, *rows)).collect()}
    assert got == {("1", "12 MAIN ST", 2, "10001", 5), ("2", None, 0, None, 1)}


def test_episodes_last_while_complaints_follow_closely(spark):
    filed = lambda entered, inspected=None, category="05", building="1": {
        "bin": building, "date_entered": entered, "inspection_date": inspected, "complaint_category": category
    }
    rows = [
        filed("1/1/2020", "12/31/2019"),
        filed("01/31/2020", "03/05/2020", "06"),
        filed("1/31/2020", "2/1/2020", None),
        filed("3/1/2020"),
        filed("4/1/2020", "4/1/2020"),
        filed("1/1/2020", building="2"),
        filed(None),
        filed("1/1/2020", building="3000000"),
        filed("1/1/2020", building=None),
    ]
    got = {tuple(r) for r in buildings.complaint_episodes(complaints(spark, *rows)).collect()}
    day = dt.date
    assert got == {
        ("1", day(2020, 1, 1), day(2020, 3, 1), 4, 2, day(2020, 2, 1)),
        ("1", day(2020, 4, 1), day(2020, 4, 1), 1, 1, day(2020, 4, 1)),
        ("2", day(2020, 1, 1), day(2020, 1, 1), 1, 1, None),
    }


def test_surges_are_judged_against_the_twelve_months_before(spark):
    def filed(code, year, month, n=1):
        return [{"zip_code": code, "date_entered": f"{month}/15/{year}"}] * n

    rows = filed("10001-1", 2019, 1)  # the first month of all
    for month in range(1, 13):
        rows += filed("20001", 2020, month, 2)
    rows += filed("20001", 2021, 1, 2) + filed("20001", 2021, 2, 3)  # equal to the mean; above it without any spread
    rows += filed("30001", 2019, 12, 9)  # eleven months after the first: no base
    rows += filed("40001", 2020, 1)  # twelve months after: its base is all zeros
    rows += filed("50001", 2020, 6, 12) + filed("50001", 2021, 5, 7) + filed("50001", 2021, 6, 8)
    got = {(r.zip, r.month): (r.total, r.avg_total, round(r.sd_total, 6)) for r in buildings.complaint_surges(complaints(spark, *rows)).collect()}
    day = dt.date
    assert got == {
        ("20001", day(2020, 1, 1)): (2, 0.0, 0.0),
        # base (0 x 11, 2): mean 1/6, deviation 0.577; then (0 x 10, 2, 2): mean 1/3, deviation 0.778
        ("20001", day(2020, 2, 1)): (2, 1 / 6, 0.57735),
        ("20001", day(2020, 3, 1)): (2, 1 / 3, 0.778499),
        ("20001", day(2021, 2, 1)): (3, 2.0, 0.0),
        ("40001", day(2020, 1, 1)): (1, 0.0, 0.0),
        ("50001", day(2020, 6, 1)): (12, 0.0, 0.0),
        # the base of June 2021 is June 2020 to May 2021: 12, 7 and ten empty months; 8 lies below its mean and two deviations
    }


def test_repeat_buildings_need_two_years(spark):
    dates = [("1", 2019), ("1", 2019), ("1", 2021), ("2", 2020), ("2", 2020), ("3000000", 2019), ("3000000", 2020), (None, 2019), (None, 2020)]
    rows = [tuple({"bin": b, "report_date": dt.date(y, 5, 1)}.get(c) for c in CLEAN_SCHEMA.names) for b, y in dates]
    got = {tuple(r) for r in buildings.repeat_buildings(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    assert got == {("1", 2019, 2, 2019, 2021), ("1", 2021, 1, 2019, 2021)}


def test_missing_buildings_are_found_by_address(spark):
    at = lambda number, building, address="1 a  st", code="10001": {
        "complaint_number": number, "bin": building, "zip_code": code,
        "house_number": address and address.split(" ", 1)[0], "house_street": address and address.split(" ", 1)[1],
    }
    rows = [
        at("1", "7", "1 A ST"), at("2", "7", "1 A ST", "10001-5"), at("3", "8", "2 B ST"), at("4", "9", "2 B ST"), at("5", "5", None),
        at("11", None), at("12", "3000000", "2 b st"), at("13", None, "1 A ST", "10002"), at("14", None, None), at("15", None, "1 A ST", None),
    ]
    got = {tuple(r) for r in buildings.assign_missing_buildings(complaints(spark, *rows)).collect()}
    assert got == {
        ("11", "1 A ST", "10001", 1, "7"), ("12", "2 B ST", "10001", 2, None), ("13", "1 A ST", "10002", 0, None),
        ("14", None, "10001", 0, None), ("15", "1 A ST", None, 0, None),
    }


def test_violations_soon_after_an_inspection_without_one(spark):
    found = lambda number, day, code, building="1", category="05": {
        "complaint_number": number, "inspection_date": day, "disposition_code": code, "bin": building, "complaint_category": category
    }
    rows = [
        found("1", "1/1/2024", "I2"), found("2", "1/1/2024", "A1"), found("3", "1/2/2024", "XX"),
        found("5", "3/31/2024", "A1", category=None), found("4", "3/31/2024", "A2", category="06"), found("6", "4/1/2024", "A1"),
        found("7", "4/1/2024", "I2"), found("8", "12/31/2023", "I2", "2"), found("9", "3/31/2024", "A1", "2"),
        found("10", "1/1/2024", "I2", "3000000"), found("11", "1/2/2024", "A1", "3000000"), found("12", "1/2/2024", None),
    ]
    got = {tuple(r) for r in buildings.missed_violations(complaints(spark, *rows)).collect()}
    assert got == {("1", "1", "05", dt.date(2024, 1, 1), "4", "06", 90)}


def test_waiting_curve_counts_pending_complaints(spark):
    filed = lambda number, entered, inspected=None: {
        "complaint_number": number, "date_entered": entered, "inspection_date": inspected, "dobrundate": "20240111000000"
    }
    rows = [filed("11", "1/1/2024", "1/1/2024"), filed("12", "1/1/2024", "1/3/2024"), filed("13", "1/8/2024"), filed("14", "1/1/2024", "1/6/2024")]
    rows += [filed("15", "1/5/2024", "1/4/2024"), filed("91", "1/1/2024", "1/11/2024"), filed("16", None)]
    got = [tuple(r) for r in versions.inspection_waiting_curve(complaints(spark, *rows)).orderBy("borough", "days").collect()]
    expected = [(None, 10, 1, 1, 0.0), ("Manhattan", 0, 4, 1, 3 / 4), ("Manhattan", 2, 3, 1, 1 / 2), ("Manhattan", 5, 1, 1, 0.0)]
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected])


def test_profile_counts_values_that_break_their_form(spark):
    rows = [
        {"complaint_number": "1", "community_board": "101", "date_entered": "1/2/2024", "status": "B"},
        {"complaint_number": "1", "community_board": "101\n", "date_entered": "2024-01-02", "status": "A"},
        {"complaint_number": "9", "community_board": "601", "date_entered": "2/30/2024", "dobrundate": "20241301"},
    ]
    got = {(r.source, r.column_name): tuple(r)[2:] for r in profile_feed({"a": complaints(spark, *rows), "b": complaints(spark)}).collect()}
    assert len(got) == 30
    assert got["a", "complaint_number"] == (3, 0, 2, "1", 2, 1)
    assert got["a", "community_board"] == (3, 0, 3, "101", 1, 2)
    assert got["a", "date_entered"] == (3, 0, 3, "1/2/2024", 1, 2)
    assert got["a", "dobrundate"] == (1, 2, 1, "20241301", 1, 1)
    assert got["a", "status"] == (2, 1, 2, "A", 1, 0)
    assert got["a", "unit"] == (0, 3, 0, None, 0, 0) and got["b", "unit"] == (0, 0, 0, None, 0, 0)
