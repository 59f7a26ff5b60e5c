"""Reports about buildings and neighbourhoods stated in plain SQL (DuckDB dialect), for the tests."""

from complaintlake.operators.versions_sql import CURRENT_COMPLAINTS_SQL
from complaintlake.plans.stages_sql import CLEAN_COMPLAINTS_SQL

_CURRENT = "WITH current AS (" + CURRENT_COMPLAINTS_SQL + ")"

BUILDING_REGISTER_SQL = _CURRENT + """,
named AS (
  SELECT bin, substr(zip_code, 1, 5) AS zip,
         trim(regexp_replace(upper(house_number || ' ' || house_street), '[ \\t\\r\\n]+', ' ', 'g')) AS address
  FROM current WHERE bin <> '3000000'
),
addresses AS (
  SELECT bin, address, row_number() OVER (PARTITION BY bin ORDER BY count(*) DESC, address) AS place
  FROM named WHERE address IS NOT NULL GROUP BY bin, address
),
zips AS (
  SELECT bin, zip, row_number() OVER (PARTITION BY bin ORDER BY count(*) DESC, zip) AS place
  FROM named WHERE zip IS NOT NULL GROUP BY bin, zip
)
SELECT n.bin, any_value(a.address) AS address, count(DISTINCT n.address) AS addresses, any_value(z.zip) AS zip, count(*) AS complaints
FROM named n
LEFT JOIN addresses a ON a.bin = n.bin AND a.place = 1
LEFT JOIN zips z ON z.bin = n.bin AND z.place = 1
GROUP BY n.bin"""

COMPLAINT_EPISODES_SQL = _CURRENT + """,
dated AS (
  SELECT bin, complaint_category, CAST(strptime(date_entered, '%m/%d/%Y') AS DATE) AS entered,
         CAST(strptime(inspection_date, '%m/%d/%Y') AS DATE) AS inspected
  FROM current WHERE bin <> '3000000' AND date_entered IS NOT NULL
),
gaps AS (SELECT *, entered - lag(entered) OVER (PARTITION BY bin ORDER BY entered) AS gap FROM dated),
numbered AS (
  SELECT *, sum(CASE WHEN gap > 30 THEN 1 ELSE 0 END) OVER (PARTITION BY bin ORDER BY entered ROWS UNBOUNDED PRECEDING) AS episode
  FROM gaps
),
begun AS (SELECT *, min(entered) OVER (PARTITION BY bin, episode) AS first_entered FROM numbered)
SELECT bin, first_entered, max(entered) AS last_entered, count(*) AS complaints,
       count(DISTINCT complaint_category) AS categories,
       min(inspected) FILTER (WHERE inspected >= first_entered) AS first_inspected
FROM begun GROUP BY bin, first_entered"""

COMPLAINT_SURGES_SQL = _CURRENT + """,
months AS (
  SELECT substr(zip_code, 1, 5) AS zip, CAST(date_trunc('month', strptime(date_entered, '%m/%d/%Y')) AS DATE) AS month
  FROM current WHERE zip_code IS NOT NULL AND date_entered IS NOT NULL
),
totals AS (SELECT zip, month, count(*) AS total FROM months GROUP BY zip, month),
based AS (
  SELECT t.zip, t.month, t.total, coalesce(sum(b.total), 0) AS s, coalesce(sum(b.total * b.total), 0) AS q
  FROM totals t LEFT JOIN totals b ON b.zip = t.zip AND b.month < t.month AND b.month >= t.month - INTERVAL 12 MONTH
  WHERE t.month >= (SELECT min(month) FROM totals) + INTERVAL 12 MONTH
  GROUP BY t.zip, t.month, t.total
)
SELECT zip, month, total, s / 12 AS avg_total, sqrt((12 * q - s * s) / 132) AS sd_total
FROM based WHERE 12 * total > s AND 11 * (12 * total - s) * (12 * total - s) >= 48 * (12 * q - s * s)"""

REPEAT_BUILDINGS_SQL = "WITH clean AS (" + CLEAN_COMPLAINTS_SQL + """),
years AS (SELECT bin, year(report_date) AS year, count(*) AS total FROM clean WHERE bin <> '3000000' GROUP BY 1, 2),
spans AS (
  SELECT *, min(year) OVER (PARTITION BY bin) AS first_year, max(year) OVER (PARTITION BY bin) AS last_year FROM years
)
SELECT * FROM spans WHERE first_year < last_year"""
