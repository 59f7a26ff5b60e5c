"""Dashboard reports over the clean complaint table.

Each report is a lazy DataFrame: a Parquet scan of the columns it needs,
partial aggregation before the shuffle (so a hot key such as one borough or the
placeholder building id is collapsed in every task before it moves), a final
aggregate and, for rankings, a per-task top-k merged by Spark's
``TakeOrderedAndProject``.  Exact percentiles keep one count per distinct value
(days to inspection range over at most 366 values after cleaning).

Rankings break ties on every output column, ascending, NULLs last, so a cut at
``n`` rows is deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.columns import (
    per_capita_rate,
    percent_label,
    report_month,
    report_year,
    round_half_away,
)
from complaintlake.functions.dimensions import BOROUGH_POPULATION
from complaintlake.operators.enrich import attach_population

QUARTILES = (0.25, 0.5, 0.75, 0.9)
MONTH_CUTOFF = "2015-12-31"


def exact_percentile(column: str, q):
    """Continuous percentile(s) of a whole-number column, exact to the double.

    For whole numbers the interpolated percentile at these fractions has at
    most two decimals, so rounding to six removes floating noise of the
    interpolation and yields the double nearest the exact value.
    """
    if isinstance(q, (list, tuple)):
        values = F.percentile(F.col(column), F.array(*[F.lit(p) for p in q]))
        return F.transform(values, lambda v: F.round(v, 6))
    return F.round(F.percentile(F.col(column), F.lit(q)), 6)


def _months_after(after: str) -> Column:
    """Rows whose entry month starts after ``after``, as a plain date bound.

    ``trunc(report_date, 'month') > after`` holds exactly when report_date is on
    or after the first month start following ``after``; the plain comparison
    reaches the Parquet reader of a stored clean table.
    """
    day = dt.date.fromisoformat(after)
    first = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return F.col("report_date") >= F.lit(first)


def _count(name: str = "total") -> Column:
    return F.count(F.lit(1)).alias(name)


def _ranked(df: DataFrame, measure: str, descending: bool, ties: list[str], n: int) -> DataFrame:
    if n < 1:
        raise ValueError("n must be a positive whole number")
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(first, *[F.col(c).asc_nulls_last() for c in ties]).limit(n)


def borough_summary(clean: DataFrame, populations: Mapping[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """Per known borough: total, complaints per 100,000 residents, mean days.

    Aggregates first and attaches the five populations afterwards, so the
    lookup touches five rows instead of every complaint.
    """
    per_borough = (
        clean.where(F.col("borough").isin(list(populations)))
        .groupBy("borough")
        .agg(_count(), F.sum("days_to_insp").alias("__days"), F.count("days_to_insp").alias("__n_days"))
    )
    return (
        attach_population(per_borough, populations)
        .select(
            "borough",
            "total",
            per_capita_rate("total", "population").alias("complaints_per_100k"),
            round_half_away("__days", "__n_days").alias("avg_response_days"),
        )
        .orderBy("borough")
    )


def response_percentiles(clean: DataFrame) -> DataFrame:
    """Per borough: exact interpolated 25th, 50th, 75th and 90th percentiles."""
    q = exact_percentile("days_to_insp", QUARTILES)
    return (
        clean.groupBy("borough")
        .agg(q.alias("__q"))
        .select(
            "borough",
            *[F.col("__q")[i].alias(name) for i, name in enumerate(("p25", "median", "p75", "p90"))],
        )
        .orderBy(F.col("borough").asc_nulls_last())
    )


def response_box_stats(clean: DataFrame) -> DataFrame:
    """Per borough: minimum, quartiles and maximum of days to inspection."""
    q = exact_percentile("days_to_insp", (0.25, 0.5, 0.75))
    return (
        clean.groupBy("borough")
        .agg(F.min("days_to_insp").alias("min_days"), q.alias("__q"), F.max("days_to_insp").alias("max_days"))
        .select(
            "borough",
            "min_days",
            F.col("__q")[0].alias("q1"),
            F.col("__q")[1].alias("median"),
            F.col("__q")[2].alias("q3"),
            "max_days",
        )
        .orderBy(F.col("borough").asc_nulls_last())
    )


def response_times(clean: DataFrame) -> DataFrame:
    """Every clean complaint's borough and days to inspection, unaggregated."""
    return clean.select("borough", F.col("days_to_insp").alias("response_time"))


def action_counts(clean: DataFrame) -> DataFrame:
    """Complaints per outcome action, largest first."""
    return clean.groupBy("action").agg(_count()).orderBy(F.col("total").desc(), F.col("action").asc_nulls_last())


def action_share(clean: DataFrame) -> DataFrame:
    """Each action's total and its share of all clean complaints as a label.

    The share divides by a window sum over the (at most three) grouped rows.
    """
    counts = clean.groupBy("action").agg(_count())
    whole = F.sum("total").over(Window.partitionBy())
    return counts.select("action", "total", percent_label(F.col("total"), whole).alias("percentage")).orderBy(
        F.col("total").desc(), F.col("action").asc_nulls_last()
    )


def yearly_counts(clean: DataFrame) -> DataFrame:
    """Complaints per calendar year of entry, ascending."""
    return clean.groupBy(report_year("report_date").alias("year")).agg(_count()).orderBy("year")


def monthly_counts(clean: DataFrame, after: str = MONTH_CUTOFF) -> DataFrame:
    """Complaints per month of entry for months starting after ``after``."""
    return (
        clean.where(_months_after(after))
        .select(report_month("report_date").alias("month"))
        .groupBy("month")
        .agg(_count())
        .orderBy("month")
    )


def monthly_counts_by_borough(clean: DataFrame, after: str = MONTH_CUTOFF) -> DataFrame:
    """Complaints per (month, borough) for months starting after ``after``."""
    return (
        clean.where(_months_after(after))
        .select(report_month("report_date").alias("month"), "borough")
        .groupBy("month", "borough")
        .agg(_count())
        .orderBy("month", F.col("borough").asc_nulls_last())
    )


def yearly_action_counts(clean: DataFrame) -> DataFrame:
    """Complaints per (year of entry, action)."""
    return (
        clean.groupBy(report_year("report_date").alias("year"), "action")
        .agg(_count())
        .orderBy("year", F.col("action").asc_nulls_last())
    )


def zip_counts(clean: DataFrame) -> DataFrame:
    """Complaints per (borough, zip) pair; NULL is a value of its own."""
    return clean.groupBy("borough", "zip").agg(_count())


def building_counts(clean: DataFrame) -> DataFrame:
    """Complaints per (building id, street address) pair."""
    return clean.groupBy("bin", "address").agg(_count()).select("address", "bin", "total")


def category_counts(clean: DataFrame) -> DataFrame:
    """Complaints per (category code, label) pair; never merged by label alone."""
    return clean.groupBy("comp_category", "description").agg(_count())


def top_zips(clean: DataFrame, n: int = 3) -> DataFrame:
    """The n (borough, zip) pairs with the most complaints."""
    return _ranked(zip_counts(clean), "total", True, ["borough", "zip"], n)


def bottom_zips(clean: DataFrame, n: int = 3) -> DataFrame:
    """The n (borough, zip) pairs with the fewest complaints."""
    return _ranked(zip_counts(clean), "total", False, ["borough", "zip"], n)


def top_buildings(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n (address, building) pairs with the most complaints."""
    return _ranked(building_counts(clean), "total", True, ["address", "bin"], n)


def most_common_categories(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n (code, label) pairs with the most complaints."""
    return _ranked(category_counts(clean), "total", True, ["comp_category", "description"], n)


def least_common_categories(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n (code, label) pairs with the fewest complaints."""
    return _ranked(category_counts(clean), "total", False, ["comp_category", "description"], n)


def fastest_inspections(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n individual complaints with the fewest days to inspection."""
    rows = clean.select("comp_category", "description", "days_to_insp")
    return _ranked(rows, "days_to_insp", False, ["comp_category", "description"], n)


def slowest_inspections(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n individual complaints with the most days to inspection."""
    rows = clean.select("comp_category", "description", "days_to_insp")
    return _ranked(rows, "days_to_insp", True, ["comp_category", "description"], n)


def top_zips_per_borough(clean: DataFrame, n: int = 3) -> DataFrame:
    """Within each known borough, the n postal codes with the most complaints.

    Ranks the already aggregated (borough, zip) pairs, so the window sorts one
    row per postal code, not one per complaint.
    """
    w = Window.partitionBy("borough").orderBy(F.col("total").desc(), F.col("zip").asc_nulls_last())
    return (
        zip_counts(clean.where(F.col("borough").isNotNull()))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .orderBy("borough", "rank")
    )


def _days_profile(clean: DataFrame, keys: list[str], mean_name: str, with_median: bool) -> DataFrame:
    aggs = [_count(), F.avg("days_to_insp").alias(mean_name)]
    if with_median:
        aggs.append(exact_percentile("days_to_insp", 0.5).alias("median_days"))
    return clean.groupBy(*keys).agg(*aggs)


def category_response_stats(clean: DataFrame) -> DataFrame:
    """Per (category code, label): total, mean and median days to inspection."""
    return _days_profile(clean, ["comp_category", "description"], "mean_days", True)


def community_board_summary(clean: DataFrame) -> DataFrame:
    """Per community board: total and mean days to inspection."""
    return _days_profile(clean, ["community_board"], "avg_days", False)


def unit_workload(clean: DataFrame) -> DataFrame:
    """Per handling unit: total, mean and median days to inspection."""
    return _days_profile(clean, ["comp_unit"], "avg_days", True)


def borough_scorecard(clean: DataFrame, populations: Mapping[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """One row per known borough: summary figures and response percentiles.

    Computed in a single aggregation over the clean rows.
    """
    q = exact_percentile("days_to_insp", QUARTILES)
    per_borough = (
        clean.where(F.col("borough").isin(list(populations)))
        .groupBy("borough")
        .agg(
            _count(),
            F.sum("days_to_insp").alias("__days"),
            F.count("days_to_insp").alias("__n_days"),
            q.alias("__q"),
        )
    )
    return (
        attach_population(per_borough, populations)
        .select(
            "borough",
            "total",
            per_capita_rate("total", "population").alias("complaints_per_100k"),
            round_half_away("__days", "__n_days").alias("avg_response_days"),
            *[F.col("__q")[i].alias(name) for i, name in enumerate(("p25", "median", "p75", "p90"))],
        )
        .orderBy("borough")
    )


def approx_response_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per borough: approximate quartiles and 90th percentile of days.

    Uses Spark's mergeable quantile sketch; the rank error is at most
    ``1 / accuracy`` of the group size, and each answer is a value present in
    the group.
    """
    q = F.percentile_approx("days_to_insp", list(QUARTILES), accuracy)
    return clean.groupBy("borough").agg(q.alias("__q")).select(
        "borough",
        *[F.col("__q")[i].cast("long").alias(name) for i, name in enumerate(("p25", "median", "p75", "p90"))],
    )


def approx_distinct_buildings_by_zip(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (borough, zip): estimated number of distinct non-NULL building ids."""
    return clean.groupBy("borough", "zip").agg(F.approx_count_distinct("bin", rsd).cast("long").alias("buildings"))


def approx_distinct_complaints_by_year(transformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per entry year: exact row count and estimated distinct complaint numbers."""
    return (
        transformed.groupBy(report_year("report_date").alias("year"))
        .agg(_count(), F.approx_count_distinct("id", rsd).cast("long").alias("complaints"))
        .orderBy("year")
    )


def per_capita_report(transformed: DataFrame, populations: Mapping[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """Typed complaints per 100,000 residents of each known borough."""
    per_borough = transformed.where(F.col("borough").isin(list(populations))).groupBy("borough").agg(_count())
    return (
        attach_population(per_borough, populations)
        .select("borough", "total", per_capita_rate("total", "population").alias("rate_per_100k"))
        .orderBy("borough")
    )


def borough_share(transformed: DataFrame) -> DataFrame:
    """Each borough's share of typed complaints as a percentage label."""
    counts = transformed.groupBy("borough").agg(_count())
    whole = F.sum("total").over(Window.partitionBy())
    return counts.select("borough", "total", percent_label(F.col("total"), whole).alias("share"))


def response_time_histogram(clean: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Per borough and bucket of ``bucket_days`` days: complaints in it.

    ``bucket_start`` is the first day of the bucket (0, 30, 60, ...).  The
    distribution chart needs these counts, not every clean row.
    """
    if bucket_days < 1:
        raise ValueError("bucket_days must be a positive whole number")
    start = (F.floor(F.col("days_to_insp") / bucket_days) * bucket_days).cast("long")
    return (
        clean.groupBy("borough", start.alias("bucket_start"))
        .agg(_count())
        .orderBy(F.col("borough").asc_nulls_last(), "bucket_start")
    )


def monthly_response_trend(clean: DataFrame, after: str = MONTH_CUTOFF) -> DataFrame:
    """Per entry month after ``after``: complaints, mean and median days to inspection."""
    return (
        clean.where(_months_after(after))
        .select(report_month("report_date").alias("month"), "days_to_insp")
        .groupBy("month")
        .agg(
            _count(),
            F.avg("days_to_insp").alias("mean_days"),
            exact_percentile("days_to_insp", 0.5).alias("median_days"),
        )
        .orderBy("month")
    )


def special_district_summary(clean: DataFrame) -> DataFrame:
    """Per special-district value ('No' when none): complaints and mean days."""
    return _days_profile(clean, ["special_district"], "avg_days", False).orderBy("special_district")


def inspection_outcome_by_category(clean: DataFrame) -> DataFrame:
    """Per (category code, label, action): complaints and their share of the category.

    The share divides by a window sum per category over the already grouped
    rows (at most three actions per category), written like '33.33%'.
    """
    counts = clean.groupBy("comp_category", "description", "action").agg(_count())
    whole = F.sum("total").over(Window.partitionBy("comp_category", "description"))
    return counts.select(
        "comp_category", "description", "action", "total", percent_label(F.col("total"), whole).alias("share")
    )


def disposition_lag(transformed: DataFrame) -> DataFrame:
    """Per disposition code and label: complaints with both dates, mean and median days
    from inspection to disposition."""
    lag = F.datediff("disp_date", "insp_date").cast("long")
    rows = transformed.where(F.col("disp_date").isNotNull() & F.col("insp_date").isNotNull())
    return (
        rows.select("disp_code", "disp_description", lag.alias("lag_days"))
        .groupBy("disp_code", "disp_description")
        .agg(
            _count(),
            F.avg("lag_days").alias("mean_days"),
            exact_percentile("lag_days", 0.5).alias("median_days"),
        )
    )


# Reports recomputed together by the dashboard refresh, by table name.
DASHBOARD_REPORTS = {
    "borough_summary": borough_summary,
    "response_percentiles": response_percentiles,
    "response_box_stats": response_box_stats,
    "action_share": action_share,
    "yearly_counts": yearly_counts,
    "monthly_counts": monthly_counts,
    "top_zips": top_zips,
    "bottom_zips": bottom_zips,
    "top_buildings": top_buildings,
    "most_common_categories": most_common_categories,
    "least_common_categories": least_common_categories,
    "fastest_inspections": fastest_inspections,
    "slowest_inspections": slowest_inspections,
}
