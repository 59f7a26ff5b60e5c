"""Column lists and schemas of the four stages of the complaint tables.

raw          15 text columns exactly as published by the open-data feed
enriched     raw plus the two looked-up code labels (17 columns)
transformed  21 typed columns, one row per complete complaint version
clean        18 columns, complaints inspected within a year, outliers removed
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the published complaint feed, in feed order.
RAW_COLUMNS = (
    "complaint_number",
    "status",
    "date_entered",
    "house_number",
    "house_street",
    "zip_code",
    "bin",
    "community_board",
    "special_district",
    "complaint_category",
    "unit",
    "disposition_date",
    "disposition_code",
    "inspection_date",
    "dobrundate",
)

# A complaint row missing any of these is incomplete, in this order.
REQUIRED_COLUMNS = (
    "complaint_number",
    "date_entered",
    "house_number",
    "house_street",
    "unit",
    "zip_code",
    "inspection_date",
)

ENRICHED_COLUMNS = RAW_COLUMNS + ("complaint_description", "bis_description")

TRANSFORMED_COLUMNS = (
    "id",
    "borough",
    "status",
    "report_date",
    "comp_category",
    "description",
    "house_number",
    "house_street",
    "zip",
    "bin",
    "community_board",
    "special_district",
    "comp_unit",
    "disp_date",
    "disp_code",
    "disp_description",
    "insp_date",
    "days_to_insp",
    "run_date",
    "comp_resolution",
    "action",
)

CLEAN_COLUMNS = (
    "id",
    "borough",
    "report_date",
    "comp_resolution",
    "comp_category",
    "description",
    "action",
    "address",
    "zip",
    "bin",
    "community_board",
    "special_district",
    "comp_unit",
    "disp_code",
    "disp_description",
    "insp_date",
    "zscore",
    "days_to_insp",
)

_DATE_COLUMNS = {"report_date", "disp_date", "insp_date", "run_date"}


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _typed(name: str) -> T.DataType:
    if name in _DATE_COLUMNS:
        return T.DateType()
    if name == "days_to_insp":
        return T.LongType()
    if name == "zscore":
        return T.DoubleType()
    return T.StringType()


RAW_SCHEMA = _text_schema(RAW_COLUMNS)
ENRICHED_SCHEMA = _text_schema(ENRICHED_COLUMNS)
TRANSFORMED_SCHEMA = T.StructType([T.StructField(c, _typed(c), True) for c in TRANSFORMED_COLUMNS])
CLEAN_SCHEMA = T.StructType([T.StructField(c, _typed(c), True) for c in CLEAN_COLUMNS])

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("request_url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
