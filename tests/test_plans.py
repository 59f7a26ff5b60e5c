"""Physical plans: broadcast lookups, no Python in reports, no whole-table window."""

from complaintlake import jobs
from complaintlake.jobs import ComplaintTables
from complaintlake.plans import reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, small_tables):
    clean = ComplaintTables(spark, small_tables).clean
    for name, build in reports.DASHBOARD_REPORTS.items():
        plan = plan_of(build(clean))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_clean_rows_need_no_window_and_no_fact_shuffle(spark, small_tables):
    plan = plan_of(ComplaintTables(spark, small_tables).clean)
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_report_aggregates_partially_before_the_shuffle(spark, small_tables):
    plan = plan_of(jobs.building_counts(spark, small_tables))
    assert plan.count("HashAggregate") >= 2


def test_clean_scan_reads_only_needed_columns(spark, small_tables):
    plan = plan_of(jobs.borough_summary(spark, small_tables))
    for schema in [part.split("\n")[0] for part in plan.split("ReadSchema:")[1:]]:
        assert "bin:" not in schema and "community_board" not in schema and "special_district" not in schema


def test_month_cutoff_reaches_the_scan_of_a_stored_clean_table(spark, small_tables, scratch):
    stored = jobs.clean_complaints(spark, small_tables, store=scratch)
    plan = plan_of(reports.monthly_counts(stored))
    assert "GreaterThanOrEqual(report_date,2016-01-01)" in plan
