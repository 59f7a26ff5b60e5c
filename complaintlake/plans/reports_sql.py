"""The dashboard reports stated in plain SQL (DuckDB dialect), for the tests.

Every constant is a full query built on the shared stage chain of
:mod:`complaintlake.plans.stages_sql`.  Rounded figures are computed in
integers, exactly as the Spark reports do.
"""

from complaintlake.plans.stages_sql import STAGES

POPULATION = """(VALUES ('Manhattan', 1660664), ('Bronx', 1384724), ('Brooklyn', 2617631),
                  ('Queens', 2316841), ('Staten Island', 498212)) AS p(borough, population)"""


def _hundredths_text(h: str) -> str:
    return (
        f"CAST({h} // 100 AS VARCHAR) || '.' || CASE WHEN {h} % 100 = 0 THEN '0' "
        f"WHEN {h} % 10 = 0 THEN CAST(({h} % 100) // 10 AS VARCHAR) ELSE lpad(CAST({h} % 100 AS VARCHAR), 2, '0') END"
    )


_RATE = "CAST((200 * CAST(total AS HUGEINT) * 100000 + population) // (2 * population) AS DOUBLE) / 100"
_AVG = "CAST(sign(sdays) * ((2 * abs(sdays) + ndays) // (2 * ndays)) AS DOUBLE)"

BOROUGH_SUMMARY_SQL = STAGES + f"""
SELECT borough, total, {_RATE} AS complaints_per_100k, {_AVG} AS avg_response_days
FROM (SELECT borough, count(*) AS total, CAST(sum(days_to_insp) AS HUGEINT) AS sdays,
             CAST(count(days_to_insp) AS HUGEINT) AS ndays
      FROM clean GROUP BY borough) a
JOIN {POPULATION} USING (borough)
ORDER BY borough"""

RESPONSE_PERCENTILES_SQL = STAGES + """
SELECT borough, round(quantile_cont(days_to_insp, 0.25), 6) AS p25, round(quantile_cont(days_to_insp, 0.5), 6) AS median,
       round(quantile_cont(days_to_insp, 0.75), 6) AS p75, round(quantile_cont(days_to_insp, 0.9), 6) AS p90
FROM clean GROUP BY borough ORDER BY borough NULLS LAST"""

RESPONSE_BOX_STATS_SQL = STAGES + """
SELECT borough, min(days_to_insp) AS min_days, round(quantile_cont(days_to_insp, 0.25), 6) AS q1,
       round(quantile_cont(days_to_insp, 0.5), 6) AS median, round(quantile_cont(days_to_insp, 0.75), 6) AS q3,
       max(days_to_insp) AS max_days
FROM clean GROUP BY borough ORDER BY borough NULLS LAST"""

RESPONSE_TIMES_SQL = STAGES + "SELECT borough, days_to_insp AS response_time FROM clean"

ACTION_COUNTS_SQL = STAGES + """
SELECT action, count(*) AS total FROM clean GROUP BY action ORDER BY total DESC, action"""

_H = "((200 * CAST(total AS HUGEINT) * 100 + whole) // (2 * whole))"
ACTION_SHARE_SQL = STAGES + f"""
SELECT action, total, {_hundredths_text(_H)} || '%' AS percentage
FROM (SELECT action, count(*) AS total, CAST(sum(count(*)) OVER () AS HUGEINT) AS whole FROM clean GROUP BY action)
ORDER BY total DESC, action"""

YEARLY_COUNTS_SQL = STAGES + """
SELECT CAST(year(report_date) AS BIGINT) AS year, count(*) AS total FROM clean GROUP BY 1 ORDER BY 1"""

MONTHLY_COUNTS_SQL = STAGES + """
SELECT month, count(*) AS total
FROM (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month FROM clean)
WHERE month > DATE '2015-12-31' GROUP BY month ORDER BY month"""

MONTHLY_COUNTS_BY_BOROUGH_SQL = STAGES + """
SELECT month, borough, count(*) AS total
FROM (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, borough FROM clean)
WHERE month > DATE '2015-12-31' GROUP BY month, borough ORDER BY month, borough NULLS LAST"""

YEARLY_ACTION_COUNTS_SQL = STAGES + """
SELECT CAST(year(report_date) AS BIGINT) AS year, action, count(*) AS total FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

ZIP_COUNTS_SQL = STAGES + "SELECT borough, zip, count(*) AS total FROM clean GROUP BY borough, zip"
BUILDING_COUNTS_SQL = STAGES + "SELECT address, bin, count(*) AS total FROM clean GROUP BY bin, address"
CATEGORY_COUNTS_SQL = STAGES + """
SELECT comp_category, description, count(*) AS total FROM clean GROUP BY comp_category, description"""

TOP_ZIPS_SQL = ZIP_COUNTS_SQL + " ORDER BY total DESC, borough NULLS LAST, zip NULLS LAST LIMIT 3"
BOTTOM_ZIPS_SQL = ZIP_COUNTS_SQL + " ORDER BY total ASC, borough NULLS LAST, zip NULLS LAST LIMIT 3"
TOP_BUILDINGS_SQL = BUILDING_COUNTS_SQL + " ORDER BY total DESC, address NULLS LAST, bin NULLS LAST LIMIT 10"
MOST_COMMON_CATEGORIES_SQL = (
    CATEGORY_COUNTS_SQL + " ORDER BY total DESC, comp_category NULLS LAST, description NULLS LAST LIMIT 5"
)
LEAST_COMMON_CATEGORIES_SQL = (
    CATEGORY_COUNTS_SQL + " ORDER BY total ASC, comp_category NULLS LAST, description NULLS LAST LIMIT 5"
)
FASTEST_INSPECTIONS_SQL = STAGES + """
SELECT comp_category, description, days_to_insp FROM clean
ORDER BY days_to_insp ASC, comp_category NULLS LAST, description NULLS LAST LIMIT 5"""
SLOWEST_INSPECTIONS_SQL = STAGES + """
SELECT comp_category, description, days_to_insp FROM clean
ORDER BY days_to_insp DESC, comp_category NULLS LAST, description NULLS LAST LIMIT 5"""

TOP_ZIPS_PER_BOROUGH_SQL = STAGES + """
SELECT borough, zip, total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT borough, zip, total, row_number() OVER (PARTITION BY borough ORDER BY total DESC, zip NULLS LAST) AS rank
  FROM (SELECT borough, zip, count(*) AS total FROM clean WHERE borough IS NOT NULL GROUP BY borough, zip))
WHERE rank <= 3 ORDER BY borough, rank"""

CATEGORY_RESPONSE_STATS_SQL = STAGES + """
SELECT comp_category, description, count(*) AS total, avg(days_to_insp) AS mean_days,
       round(quantile_cont(days_to_insp, 0.5), 6) AS median_days
FROM clean GROUP BY comp_category, description"""

COMMUNITY_BOARD_SUMMARY_SQL = STAGES + """
SELECT community_board, count(*) AS total, avg(days_to_insp) AS avg_days FROM clean GROUP BY community_board"""

UNIT_WORKLOAD_SQL = STAGES + """
SELECT comp_unit, count(*) AS total, avg(days_to_insp) AS avg_days, round(quantile_cont(days_to_insp, 0.5), 6) AS median_days
FROM clean GROUP BY comp_unit"""

BOROUGH_SCORECARD_SQL = STAGES + f"""
SELECT borough, total, {_RATE} AS complaints_per_100k, {_AVG} AS avg_response_days, p25, median, p75, p90
FROM (SELECT borough, count(*) AS total, CAST(sum(days_to_insp) AS HUGEINT) AS sdays,
             CAST(count(days_to_insp) AS HUGEINT) AS ndays,
             round(quantile_cont(days_to_insp, 0.25), 6) AS p25, round(quantile_cont(days_to_insp, 0.5), 6) AS median,
             round(quantile_cont(days_to_insp, 0.75), 6) AS p75, round(quantile_cont(days_to_insp, 0.9), 6) AS p90
      FROM clean GROUP BY borough) a
JOIN {POPULATION} USING (borough)
ORDER BY borough"""

PER_CAPITA_RATE_SQL = STAGES + f"""
SELECT borough, total, {_RATE} AS rate_per_100k
FROM (SELECT borough, count(*) AS total FROM transformed GROUP BY borough) a
JOIN {POPULATION} USING (borough)
ORDER BY borough"""

PERCENT_LABEL_SQL = STAGES + f"""
SELECT borough, total, {_hundredths_text(_H)} || '%' AS share
FROM (SELECT borough, count(*) AS total, CAST(sum(count(*)) OVER () AS HUGEINT) AS whole
      FROM transformed GROUP BY borough)"""

RESPONSE_TIME_HISTOGRAM_SQL = STAGES + """
SELECT borough, CAST(floor(days_to_insp / 30) * 30 AS BIGINT) AS bucket_start, count(*) AS total
FROM clean GROUP BY 1, 2 ORDER BY borough NULLS LAST, bucket_start"""

MONTHLY_RESPONSE_TREND_SQL = STAGES + """
SELECT month, count(*) AS total, avg(days_to_insp) AS mean_days, round(quantile_cont(days_to_insp, 0.5), 6) AS median_days
FROM (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, days_to_insp FROM clean)
WHERE month > DATE '2015-12-31' GROUP BY month ORDER BY month"""

SPECIAL_DISTRICT_SUMMARY_SQL = STAGES + """
SELECT special_district, count(*) AS total, avg(days_to_insp) AS avg_days
FROM clean GROUP BY special_district ORDER BY special_district"""

INSPECTION_OUTCOME_BY_CATEGORY_SQL = STAGES + f"""
SELECT comp_category, description, action, total, {_hundredths_text(_H)} || '%' AS share
FROM (SELECT comp_category, description, action, count(*) AS total,
             CAST(sum(count(*)) OVER (PARTITION BY comp_category, description) AS HUGEINT) AS whole
      FROM clean GROUP BY comp_category, description, action)"""

DISPOSITION_LAG_SQL = STAGES + """
SELECT disp_code, disp_description, count(*) AS total, avg(lag_days) AS mean_days,
       round(quantile_cont(lag_days, 0.5), 6) AS median_days
FROM (SELECT disp_code, disp_description, date_diff('day', insp_date, disp_date) AS lag_days
      FROM transformed WHERE disp_date IS NOT NULL AND insp_date IS NOT NULL)
GROUP BY disp_code, disp_description"""
