"""Column expressions on hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from complaintlake.functions import columns as C


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values_of(df, column="out"):
    return [r[column] for r in df.collect()]


def test_sentence_case_capitalises_only_the_first_character(spark):
    df = one_column(spark, ["CLOSED", "ON HOLD", None, "CLOSED ", "active", "x"])
    assert values_of(df.select(C.sentence_case("v").alias("out"))) == ["Closed", "On hold", "", "Closed ", "Active", "X"]


def test_zip5_cuts_without_padding(spark):
    df = one_column(spark, ["10001-1234", "10001.0", "00501", "123", None])
    assert values_of(df.select(C.zip5("v").alias("out"))) == ["10001", "10001", "00501", "123", None]


def test_street_address_joins_with_one_space_and_keeps_spaces(spark):
    df = spark.createDataFrame([("41-07", "ELM STREET"), (None, "MAIN ST"), (" 12 ", None)], "a string, b string")
    assert values_of(df.select(C.street_address("a", "b").alias("out"))) == ["41-07 ELM STREET", " MAIN ST", " 12  "]


def test_parse_us_date_accepts_optional_padding(spark):
    df = one_column(spark, ["01/05/2020", "1/5/2020", None, "01/01/1900"])
    assert values_of(df.select(C.parse_us_date("v").alias("out"))) == [
        dt.date(2020, 1, 5),
        dt.date(2020, 1, 5),
        None,
        dt.date(1900, 1, 1),
    ]


@pytest.mark.parametrize("bad", ["02/30/2020", "1/5/20", "2026-07-02", "13/45/2026", " 1/5/2020"])
def test_parse_us_date_is_strict(spark, bad):
    df = one_column(spark, [bad])
    with pytest.raises(Exception, match="unreadable"):
        df.select(C.parse_us_date("v").alias("out")).collect()
    assert values_of(df.select(C.parse_us_date("v", strict=False).alias("out"))) == [None]


def test_valid_date_check(spark):
    df = one_column(spark, ["5/7/2019", "05/07/2019", "02/30/2020", "2026-07-02", "5/7/19", "5/7/2019 "])
    assert values_of(df.select(C.is_valid_us_date("v").alias("out"))) == [True, True, False, False, False, False]


def test_parse_run_date_reads_the_first_eight_characters(spark):
    df = one_column(spark, ["20210601000000", "20260709123456", None])
    assert values_of(df.select(C.parse_run_date("v").alias("out"))) == [dt.date(2021, 6, 1), dt.date(2026, 7, 9), None]


def test_days_to_inspection_only_exact_active_is_open(spark):
    rows = [("Active",), ("ACTIVE",), (None,), ("active",), ("CLOSED",)]
    df = spark.createDataFrame(rows, "status string").select(
        "status", F.lit(dt.date(2020, 2, 28)).alias("a"), F.lit(dt.date(2020, 3, 1)).alias("b")
    )
    assert values_of(df.select(C.days_to_inspection("status", "a", "b").alias("out"))) == [None, 2, 2, 2, 2]


def test_days_to_inspection_is_signed(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 1), dt.date(2020, 2, 28))], "a date, b date").select(
        F.lit("CLOSED").alias("s"), "a", "b"
    )
    assert values_of(df.select(C.days_to_inspection("s", "a", "b").alias("out"))) == [-2]


def test_default_special_district(spark):
    df = one_column(spark, [None, "SD1", "  "])
    assert values_of(df.select(C.default_special_district("v").alias("out"))) == ["No", "SD1", "  "]


def test_resolution_status(spark):
    df = one_column(spark, [None, "03/01/2020"])
    assert values_of(df.select(C.resolution_status("v").alias("out"))) == ["Pending", "Resolved"]


def test_classify_action_is_exact(spark):
    df = one_column(spark, ["I2", "XX", "I1", "i2", None, "Z0"])
    assert values_of(df.select(C.classify_action("v").alias("out"))) == [
        "No Violation",
        "Other",
        "Violation",
        "Violation",
        "Violation",
        "Violation",
    ]


def test_borough_of_first_digit(spark):
    df = one_column(spark, ["3000042", "9000001", "0123", None, "1", "5000000001"])
    assert values_of(df.select(C.borough_of("v").alias("out"))) == [
        "Brooklyn",
        None,
        None,
        None,
        "Manhattan",
        "Staten Island",
    ]


def test_percent_label_examples(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (201, 20000), (2, 2), (1, 200000), (1, 8)], "p long, w long")
    assert values_of(df.select(C.percent_label("p", "w").alias("out"))) == [
        "50.0%",
        "33.33%",
        "1.01%",
        "100.0%",
        "0.0%",
        "12.5%",
    ]


def test_per_capita_rate_rounds_exact_halves_up(spark):
    # 1 * 100000 / 8 = 12500 exactly; 1 * 100000 / 16 = 6250; 3 * 100000 / 2 ** 6 = 4687.5
    df = spark.createDataFrame([(1, 8), (1, 16), (3, 64), (1, 3), (2, 3)], "n long, p long")
    assert values_of(df.select(C.per_capita_rate("n", "p").alias("out"))) == [
        12500.0,
        6250.0,
        4687.5,
        33333.33,
        66666.67,
    ]
    # 1 * 100000 / 800000 = 0.125 -> 0.13 (half up)
    df = spark.createDataFrame([(1, 800000)], "n long, p long")
    assert values_of(df.select(C.per_capita_rate("n", "p").alias("out"))) == [0.13]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (4, 3), (7, 2), (0, 5)], "s long, n long")
    assert values_of(df.select(C.round_half_away("s", "n").alias("out"))) == [3.0, -3.0, 1.0, 4.0, 0.0]


def test_report_month_and_year(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 15),)], "d date")
    row = df.select(C.report_month("d").alias("m"), C.report_year("d").alias("y")).first()
    assert row["m"] == dt.date(2016, 3, 1) and row["y"] == 2016


def test_blank_to_null_keeps_spaces(spark):
    df = one_column(spark, ["", " ", "a", None])
    assert values_of(df.select(C.blank_to_null("v").alias("out"))) == [None, " ", "a", None]
