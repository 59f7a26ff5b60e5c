"""Column expressions and fixed dimensions used across the complaint jobs."""

from complaintlake.functions.columns import (
    blank_to_null,
    borough_of,
    classify_action,
    days_to_inspection,
    default_special_district,
    is_valid_run_stamp,
    is_valid_us_date,
    parse_run_date,
    parse_us_date,
    per_capita_rate,
    percent_label,
    report_month,
    report_year,
    resolution_status,
    round_half_away,
    sentence_case,
    street_address,
    zip5,
)
from complaintlake.functions.dimensions import (
    BOROUGH_BY_DIGIT,
    BOROUGH_POPULATION,
    borough_codes,
    borough_population,
)

__all__ = [
    "BOROUGH_BY_DIGIT",
    "BOROUGH_POPULATION",
    "blank_to_null",
    "borough_codes",
    "borough_of",
    "borough_population",
    "classify_action",
    "days_to_inspection",
    "default_special_district",
    "is_valid_run_stamp",
    "is_valid_us_date",
    "parse_run_date",
    "parse_us_date",
    "per_capita_rate",
    "percent_label",
    "report_month",
    "report_year",
    "resolution_status",
    "round_half_away",
    "sentence_case",
    "street_address",
    "zip5",
]
