"""The final result of each stream stated in plain SQL (DuckDB dialect), for the tests.

After the whole feed has arrived, each stream's table equals a batch query.
"""

from complaintlake.operators.versions_sql import CURRENT_COMPLAINTS_SQL
from complaintlake.plans.stages_sql import STAGES, TRANSFORM_COMPLAINTS_SQL

STREAM_TRANSFORM_COMPLAINTS_SQL = TRANSFORM_COMPLAINTS_SQL
STREAM_CURRENT_COMPLAINTS_SQL = CURRENT_COMPLAINTS_SQL
STREAM_MONTHLY_COUNTS_SQL = STAGES + """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, count(*) AS total
FROM transformed GROUP BY 1 ORDER BY 1"""
