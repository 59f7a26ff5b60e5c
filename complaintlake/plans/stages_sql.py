"""The stages of the batch job stated in plain SQL (DuckDB dialect), for the tests.

Each constant is a complete query over tables registered under their own
names (``complaints_raw``, ``category_codes``, ``disposition_codes``).  They
state the rules of the job in plain SQL and are compared with the Spark jobs in
the tests.  ``STAGES`` is the shared chain of common table expressions.
"""

STAGES = """
WITH raw AS (
  SELECT NULLIF(complaint_number, '') AS complaint_number, NULLIF(status, '') AS status,
         NULLIF(date_entered, '') AS date_entered, NULLIF(house_number, '') AS house_number,
         NULLIF(house_street, '') AS house_street, NULLIF(zip_code, '') AS zip_code, NULLIF(bin, '') AS bin,
         NULLIF(community_board, '') AS community_board, NULLIF(special_district, '') AS special_district,
         NULLIF(complaint_category, '') AS complaint_category, NULLIF(unit, '') AS unit,
         NULLIF(disposition_date, '') AS disposition_date, NULLIF(disposition_code, '') AS disposition_code,
         NULLIF(inspection_date, '') AS inspection_date, NULLIF(dobrundate, '') AS dobrundate
  FROM complaints_raw
),
cat AS (SELECT DISTINCT comp_code AS code, "desc" AS description FROM category_codes),
disp AS (SELECT DISTINCT code, description FROM disposition_codes),
enriched AS (
  SELECT r.*, c.description AS complaint_description, d.description AS bis_description
  FROM raw r
  LEFT JOIN cat c ON r.complaint_category = c.code
  LEFT JOIN disp d ON r.disposition_code = d.code
),
transformed AS (
  SELECT complaint_number AS id,
         CASE substr(complaint_number, 1, 1) WHEN '1' THEN 'Manhattan' WHEN '2' THEN 'Bronx'
              WHEN '3' THEN 'Brooklyn' WHEN '4' THEN 'Queens' WHEN '5' THEN 'Staten Island' END AS borough,
         upper(left(coalesce(status, ''), 1)) || lower(substr(coalesce(status, ''), 2)) AS status,
         CAST(strptime(date_entered, '%m/%d/%Y') AS DATE) AS report_date,
         complaint_category AS comp_category, complaint_description AS description,
         house_number, house_street, substr(zip_code, 1, 5) AS zip, bin, community_board,
         coalesce(special_district, 'No') AS special_district, unit AS comp_unit,
         CAST(strptime(disposition_date, '%m/%d/%Y') AS DATE) AS disp_date,
         disposition_code AS disp_code, bis_description AS disp_description,
         CAST(strptime(inspection_date, '%m/%d/%Y') AS DATE) AS insp_date,
         CASE WHEN status = 'Active' THEN NULL
              ELSE date_diff('day', CAST(strptime(date_entered, '%m/%d/%Y') AS DATE),
                                    CAST(strptime(inspection_date, '%m/%d/%Y') AS DATE)) END AS days_to_insp,
         CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE) AS run_date,
         CASE WHEN inspection_date IS NULL THEN 'Pending' ELSE 'Resolved' END AS comp_resolution,
         CASE WHEN disposition_code = 'I2' THEN 'No Violation' WHEN disposition_code = 'XX' THEN 'Other'
              ELSE 'Violation' END AS action
  FROM enriched
  WHERE complaint_number IS NOT NULL AND date_entered IS NOT NULL AND house_number IS NOT NULL
    AND house_street IS NOT NULL AND unit IS NOT NULL AND zip_code IS NOT NULL AND inspection_date IS NOT NULL
),
in_range AS (SELECT * FROM transformed WHERE days_to_insp BETWEEN 0 AND 365),
stats AS (
  SELECT CAST(count(*) AS HUGEINT) AS n, CAST(coalesce(sum(days_to_insp), 0) AS HUGEINT) AS s,
         CAST(coalesce(sum(days_to_insp * days_to_insp), 0) AS HUGEINT) AS q
  FROM in_range
),
scored AS (
  SELECT i.*,
         CASE WHEN st.n >= 2 AND st.n * st.q - st.s * st.s > 0
              THEN (i.days_to_insp - st.s / st.n) / sqrt((st.n * st.q - st.s * st.s) / (st.n * (st.n - 1))) END
           AS zscore,
         st.n >= 2 AND st.n * st.q - st.s * st.s > 0
           AND (st.n * i.days_to_insp - st.s) * (st.n * i.days_to_insp - st.s) * (st.n - 1)
               < 4 * st.n * (st.n * st.q - st.s * st.s) AS keep
  FROM in_range i CROSS JOIN stats st
),
clean AS (
  SELECT id, borough, report_date, comp_resolution, comp_category, description, action,
         concat(house_number, ' ', house_street) AS address, zip, bin, community_board, special_district,
         comp_unit, disp_code, disp_description, insp_date, zscore, days_to_insp
  FROM scored WHERE keep
)
"""

RAW_COLUMN_LIST = (
    "complaint_number, status, date_entered, house_number, house_street, zip_code, bin, community_board, "
    "special_district, complaint_category, unit, disposition_date, disposition_code, inspection_date, dobrundate"
)

READ_RAW_COMPLAINTS_SQL = STAGES + "SELECT * FROM raw"
LOAD_CATEGORY_CODES_SQL = STAGES + "SELECT code, description FROM cat"
LOAD_DISPOSITION_CODES_SQL = STAGES + "SELECT code, description FROM disp"
ENRICH_COMPLAINTS_SQL = STAGES + "SELECT * FROM enriched"
WRITE_ENRICHED_SNAPSHOT_SQL = ENRICH_COMPLAINTS_SQL
TRANSFORM_COMPLAINTS_SQL = STAGES + "SELECT * FROM transformed"
FILTER_RESPONSE_RANGE_SQL = STAGES + "SELECT * FROM in_range"
ADD_ZSCORE_SQL = STAGES + "SELECT id, borough, days_to_insp, zscore FROM scored"
FILTER_OUTLIERS_SQL = STAGES + "SELECT id, borough, days_to_insp, zscore FROM scored WHERE keep"
CLEAN_COMPLAINTS_SQL = STAGES + "SELECT * FROM clean"
CANONICAL_COLUMNS_SQL = STAGES + """
SELECT complaint_number AS id, complaint_category AS comp_category, complaint_description AS description,
       house_number, house_street, bin, community_board, unit AS comp_unit, disposition_code AS disp_code,
       bis_description AS disp_description
FROM enriched"""
REQUIRE_FIELDS_SQL = STAGES + f"""
SELECT {RAW_COLUMN_LIST} FROM raw
WHERE complaint_number IS NOT NULL AND date_entered IS NOT NULL AND house_number IS NOT NULL
  AND house_street IS NOT NULL AND unit IS NOT NULL AND zip_code IS NOT NULL AND inspection_date IS NOT NULL"""
STAGE_SHAPES_SQL = STAGES + """
SELECT 'raw' AS stage, count(*) AS n_rows, 15 AS n_columns FROM raw
UNION ALL SELECT 'enriched', count(*), 17 FROM enriched
UNION ALL SELECT 'transformed', count(*), 21 FROM transformed
UNION ALL SELECT 'clean', count(*), 18 FROM clean"""

ATTACH_CATEGORY_DESCRIPTION_SQL = STAGES + "SELECT complaint_number, complaint_category, complaint_description FROM enriched"
ATTACH_DISPOSITION_DESCRIPTION_SQL = STAGES + "SELECT complaint_number, disposition_code, bis_description FROM enriched"
ATTACH_BOROUGH_SQL = STAGES + """
SELECT complaint_number,
       CASE substr(complaint_number, 1, 1) WHEN '1' THEN 'Manhattan' WHEN '2' THEN 'Bronx' WHEN '3' THEN 'Brooklyn'
            WHEN '4' THEN 'Queens' WHEN '5' THEN 'Staten Island' END AS borough
FROM raw"""
SENTENCE_CASE_STATUS_SQL = STAGES + """
SELECT status, upper(left(coalesce(status, ''), 1)) || lower(substr(coalesce(status, ''), 2)) AS status_sentence
FROM raw"""
ZIP5_SQL = STAGES + "SELECT zip_code, substr(zip_code, 1, 5) AS zip FROM raw"
STREET_ADDRESS_SQL = STAGES + "SELECT house_number, house_street, concat(house_number, ' ', house_street) AS address FROM raw"
PARSE_US_DATES_SQL = STAGES + """
SELECT complaint_number, CAST(strptime(date_entered, '%m/%d/%Y') AS DATE) AS report_date,
       CAST(strptime(disposition_date, '%m/%d/%Y') AS DATE) AS disp_date,
       CAST(strptime(inspection_date, '%m/%d/%Y') AS DATE) AS insp_date
FROM raw"""
PARSE_RUN_DATE_SQL = STAGES + """
SELECT dobrundate, CAST(strptime(substr(dobrundate, 1, 8), '%Y%m%d') AS DATE) AS run_date FROM raw"""
DAYS_TO_INSPECTION_SQL = STAGES + """
SELECT complaint_number, status,
       CASE WHEN status = 'Active' THEN NULL
            ELSE date_diff('day', CAST(strptime(date_entered, '%m/%d/%Y') AS DATE),
                                  CAST(strptime(inspection_date, '%m/%d/%Y') AS DATE)) END AS days_to_insp
FROM raw"""
DEFAULT_SPECIAL_DISTRICT_SQL = STAGES + "SELECT complaint_number, coalesce(special_district, 'No') AS special_district FROM raw"
RESOLUTION_STATUS_SQL = STAGES + """
SELECT complaint_number, inspection_date,
       CASE WHEN inspection_date IS NULL THEN 'Pending' ELSE 'Resolved' END AS comp_resolution
FROM raw"""
CLASSIFY_ACTION_SQL = STAGES + """
SELECT complaint_number, disposition_code,
       CASE WHEN disposition_code = 'I2' THEN 'No Violation' WHEN disposition_code = 'XX' THEN 'Other'
            ELSE 'Violation' END AS action
FROM raw"""
REPORT_MONTH_SQL = STAGES + "SELECT id, report_date, CAST(date_trunc('month', report_date) AS DATE) AS month FROM transformed"
REPORT_YEAR_SQL = STAGES + "SELECT id, report_date, CAST(year(report_date) AS BIGINT) AS year FROM transformed"
ATTACH_POPULATION_SQL = STAGES + """
SELECT c.id, c.borough, p.population
FROM clean c JOIN (VALUES ('Manhattan', 1660664), ('Bronx', 1384724), ('Brooklyn', 2617631),
                          ('Queens', 2316841), ('Staten Island', 498212)) AS p(borough, population)
  ON c.borough = p.borough"""
LATEST_COMPLAINTS_SQL = STAGES + f"""
SELECT {RAW_COLUMN_LIST} FROM raw
ORDER BY CAST(try_strptime(date_entered, '%m/%d/%Y') AS DATE) DESC NULLS LAST,
         complaint_number ASC NULLS LAST, status ASC NULLS LAST, date_entered ASC NULLS LAST,
         house_number ASC NULLS LAST, house_street ASC NULLS LAST, zip_code ASC NULLS LAST, bin ASC NULLS LAST,
         community_board ASC NULLS LAST, special_district ASC NULLS LAST, complaint_category ASC NULLS LAST,
         unit ASC NULLS LAST, disposition_date ASC NULLS LAST, disposition_code ASC NULLS LAST,
         inspection_date ASC NULLS LAST, dobrundate ASC NULLS LAST
LIMIT 10000"""
RUN_COMPLAINT_ETL_SQL = CLEAN_COMPLAINTS_SQL
REPLACE_CLEAN_TABLE_SQL = CLEAN_COMPLAINTS_SQL
READ_CLEAN_TABLE_SQL = CLEAN_COMPLAINTS_SQL
