"""Complaint versions, feed history and data quality stated in plain SQL (DuckDB dialect), for the tests.

Built on the shared stage chain of :mod:`complaintlake.plans.stages_sql`.
"""

from complaintlake.plans.stages_sql import RAW_COLUMN_LIST, STAGES
from complaintlake.schemas import RAW_COLUMNS

_STATE = [c for c in RAW_COLUMNS if c not in ("complaint_number", "dobrundate")]
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in dict.fromkeys(["inspection_date", "date_entered", *_STATE]))

# Latest row per complaint: greatest stamp, then greatest inspection and entry dates, then other columns, NULL lowest.
_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_number ORDER BY dobrundate DESC NULLS LAST, """ + _TIES + """) AS rn
    FROM {source} WHERE complaint_number IS NOT NULL)
  WHERE rn = 1
)"""

CURRENT_COMPLAINTS_SQL = STAGES + "," + _LATEST.format(source="raw") + f" SELECT {RAW_COLUMN_LIST} FROM latest"

COMPLAINTS_AS_OF_SQL = (
    STAGES
    + ", visible AS (SELECT * FROM raw WHERE CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE) <= DATE '2024-12-31'),"
    + _LATEST.format(source="visible")
    + f" SELECT {RAW_COLUMN_LIST} FROM latest"
)

DUPLICATE_COMPLAINT_VERSIONS_SQL = STAGES + """
SELECT complaint_number, count(*) AS n_rows, count(DISTINCT dobrundate) AS n_versions,
       min(CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE)) AS first_run_date,
       max(CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE)) AS last_run_date
FROM raw WHERE complaint_number IS NOT NULL
GROUP BY complaint_number HAVING count(*) > 1"""

FEED_RUN_SUMMARY_SQL = STAGES + """,
runs AS (SELECT complaint_number, CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE) AS run_date FROM raw),
firsts AS (SELECT complaint_number, min(run_date) AS run_date FROM runs
           WHERE complaint_number IS NOT NULL GROUP BY complaint_number)
SELECT r.run_date, count(*) AS n_rows, count(DISTINCT r.complaint_number) AS complaints,
       coalesce(max(f.first_seen), 0) AS first_seen
FROM runs r
LEFT JOIN (SELECT run_date, count(*) AS first_seen FROM firsts GROUP BY run_date) f ON r.run_date = f.run_date
GROUP BY r.run_date ORDER BY r.run_date"""

BACKLOG_BY_RUN_DATE_SQL = STAGES + """,
runs AS (SELECT *, CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE) AS run_date
         FROM raw WHERE complaint_number IS NOT NULL),
dates AS (SELECT DISTINCT run_date FROM runs),
states AS (
  SELECT d.run_date, r.complaint_number,
         arg_max(r.inspection_date IS NULL, struct_pack(p0 := r.dobrundate IS NOT NULL, v0 := r.dobrundate, p1 := r.inspection_date IS NOT NULL, v1 := r.inspection_date)) AS open
  FROM dates d JOIN runs r ON r.run_date <= d.run_date
  GROUP BY d.run_date, r.complaint_number
)
SELECT run_date, count(*) AS known, CAST(sum(CASE WHEN open THEN 1 ELSE 0 END) AS BIGINT) AS open
FROM states GROUP BY run_date ORDER BY run_date"""

PENDING_BACKLOG_SQL = STAGES + "," + _LATEST.format(source="raw") + """
SELECT CASE substr(complaint_number, 1, 1) WHEN '1' THEN 'Manhattan' WHEN '2' THEN 'Bronx' WHEN '3' THEN 'Brooklyn'
            WHEN '4' THEN 'Queens' WHEN '5' THEN 'Staten Island' END AS borough,
       count(*) AS pending, min(CAST(strptime(date_entered, '%m/%d/%Y') AS DATE)) AS oldest_entry
FROM latest WHERE inspection_date IS NULL GROUP BY 1 ORDER BY 1 NULLS LAST"""

QUARANTINE_INCOMPLETE_COMPLAINTS_SQL = STAGES + f"""
SELECT {RAW_COLUMN_LIST},
       concat_ws(',', CASE WHEN complaint_number IS NULL THEN 'complaint_number' END,
                      CASE WHEN date_entered IS NULL THEN 'date_entered' END,
                      CASE WHEN house_number IS NULL THEN 'house_number' END,
                      CASE WHEN house_street IS NULL THEN 'house_street' END,
                      CASE WHEN unit IS NULL THEN 'unit' END,
                      CASE WHEN zip_code IS NULL THEN 'zip_code' END,
                      CASE WHEN inspection_date IS NULL THEN 'inspection_date' END) AS missing
FROM raw
WHERE complaint_number IS NULL OR date_entered IS NULL OR house_number IS NULL OR house_street IS NULL
   OR unit IS NULL OR zip_code IS NULL OR inspection_date IS NULL"""

OUTLIER_COMPLAINTS_SQL = STAGES + """
SELECT id, days_to_insp, NULL::DOUBLE AS zscore,
       CASE WHEN days_to_insp IS NULL THEN 'no_days' ELSE 'out_of_range' END AS reason
FROM transformed WHERE days_to_insp IS NULL OR days_to_insp < 0 OR days_to_insp > 365
UNION ALL
SELECT id, days_to_insp, zscore, 'outlier' AS reason FROM scored WHERE NOT keep"""

UNKNOWN_CODE_REPORT_SQL = STAGES + """
SELECT 'category' AS kind, complaint_category AS code, count(*) AS total FROM raw
WHERE complaint_category IS NOT NULL AND complaint_category NOT IN (SELECT code FROM cat) GROUP BY 2
UNION ALL
SELECT 'disposition', disposition_code, count(*) FROM raw
WHERE disposition_code IS NOT NULL AND disposition_code NOT IN (SELECT code FROM disp) GROUP BY 2"""

APPROX_DISTINCT_BUILDINGS_BY_ZIP_SQL = STAGES + """
SELECT borough, zip, count(DISTINCT bin) AS buildings FROM clean GROUP BY borough, zip"""

APPROX_DISTINCT_COMPLAINTS_BY_YEAR_SQL = STAGES + """
SELECT CAST(year(report_date) AS BIGINT) AS year, count(*) AS total, count(DISTINCT id) AS complaints
FROM transformed GROUP BY 1 ORDER BY 1"""

QUARANTINE_SUMMARY_SQL = STAGES + """
SELECT missing, count(*) AS total
FROM (SELECT concat_ws(',', CASE WHEN complaint_number IS NULL THEN 'complaint_number' END,
                            CASE WHEN date_entered IS NULL THEN 'date_entered' END,
                            CASE WHEN house_number IS NULL THEN 'house_number' END,
                            CASE WHEN house_street IS NULL THEN 'house_street' END,
                            CASE WHEN unit IS NULL THEN 'unit' END,
                            CASE WHEN zip_code IS NULL THEN 'zip_code' END,
                            CASE WHEN inspection_date IS NULL THEN 'inspection_date' END) AS missing
      FROM raw
      WHERE complaint_number IS NULL OR date_entered IS NULL OR house_number IS NULL OR house_street IS NULL
         OR unit IS NULL OR zip_code IS NULL OR inspection_date IS NULL)
GROUP BY missing ORDER BY total DESC, missing"""


COMPLAINT_HISTORY_SQL = STAGES + """,
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_number, dobrundate ORDER BY """ + _TIES + """) AS rn
    FROM raw WHERE complaint_number IS NOT NULL)
  WHERE rn = 1
),
states AS (
  SELECT *, concat_ws('|', """ + ", ".join(f"coalesce('+' || {c}, '-')" for c in _STATE) + """) AS state FROM versions
),
changes AS (SELECT *, lag(state) OVER (PARTITION BY complaint_number ORDER BY dobrundate NULLS FIRST) AS before FROM states)
SELECT complaint_number, """ + ", ".join(_STATE) + """, dobrundate AS valid_from,
       lead(dobrundate) OVER (PARTITION BY complaint_number ORDER BY dobrundate NULLS FIRST) AS valid_to
FROM changes WHERE before IS NULL OR state <> before"""
