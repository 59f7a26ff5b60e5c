"""Changes of the clean table, compared with the clean tables before and after a refresh."""

from collections import Counter

from complaintlake import jobs
from complaintlake.plans.refresh import refresh_changes
from complaintlake.schemas import TRANSFORMED_SCHEMA
from pyspark.sql import functions as F


def test_changes_equal_the_difference_of_both_clean_tables(spark, small_tables):
    rows = lambda df: Counter(tuple(r) for r in df.drop("zscore").collect())
    before, after = rows(jobs.run_complaint_etl(spark, small_tables)), rows(jobs.run_feed_to_reports(spark, small_tables))
    expected = {k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    got = {tuple(r)[:-3]: tuple(r)[-3:] for r in jobs.refresh_changes(spark, small_tables).collect()}
    assert {k: v[:2] for k, v in got.items()} == expected and expected
    assert all(0 <= pages <= copies for _, copies, pages in got.values())


def test_old_rows_leave_when_new_ones_move_the_limits(spark):
    # made-up rows: 20 complaints inspected after 10 or 11 days, one after 30
    def table(days):
        rows = spark.createDataFrame([(str(i), d) for i, d in days], "id string, days_to_insp long")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in typed.schema if f.name not in rows.columns]
        return rows.select("*", *missing)

    typed = spark.createDataFrame([], TRANSFORMED_SCHEMA)
    old = [(i, 10 + i % 2) for i in range(20)] + [(20, 30)]
    wide = [(100 + i, 365 * (i % 2)) for i in range(40)]
    got = {(r.id, r.copies_before, r.copies_after, r.from_pages) for r in refresh_changes(table(old), table(wide)).collect()}
    assert got == {("20", 0, 1, 0)} | {(str(i), 0, 1, 1) for i, _ in wide}
    assert refresh_changes(table(old), table([])).count() == 0
