"""What the complaints say about buildings and neighbourhoods over time.

All functions take one row per complaint and count first: every window then runs
over one row per day, month or year of a building or postal code, so a building
with very many complaints is no more work for a task than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.columns import classify_action, parse_us_date, report_month, report_year, zip5

UNKNOWN_BUILDING = "3000000"  # placeholder id of complaints whose building is not known
BASE_MONTHS = 12


def at_known_building(complaints: DataFrame) -> DataFrame:
    """Complaints that name a building."""
    return complaints.where(F.col("bin") != UNKNOWN_BUILDING)


def usual_address(number="house_number", street="house_street"):
    """House number and street in upper case with single spaces; NULL if either is missing."""
    joined = F.upper(F.concat(F.col(number), F.lit(" "), F.col(street)))
    return F.trim(F.regexp_replace(joined, r"[ \t\r\n]+", " "))


def building_register(current: DataFrame) -> DataFrame:
    """One row per building: its most frequent address and postal code (ties: the smallest text).

    ``addresses`` counts its distinct addresses, ``complaints`` its complaints.
    """
    kind = lambda name, value: F.struct(F.lit(name).alias("kind"), value.alias("value"))
    named = at_known_building(current).select(
        "bin", F.inline(F.array(kind("address", usual_address()), kind("zip", zip5("zip_code"))))
    )
    counts = named.groupBy("bin", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    is_address, known = F.col("kind") == "address", F.col("value").isNotNull()
    most_frequent = lambda rows: F.min(F.when(rows & known, F.struct(-F.col("n"), "value"))).getField("value")
    return counts.groupBy("bin").agg(
        most_frequent(is_address).alias("address"),
        F.count_if(is_address & known).alias("addresses"),
        most_frequent(~is_address).alias("zip"),
        F.sum(F.when(is_address, F.col("n"))).alias("complaints"),
    )


def complaint_episodes(current: DataFrame, gap_days: int = 30) -> DataFrame:
    """Complaints about a building that follow one another within ``gap_days`` days, as one row.

    ``first_inspected`` is the earliest inspection of any of them that isn't before
    the episode began.
    """
    entered = parse_us_date("date_entered").alias("entered")
    days = (
        at_known_building(current)
        .where(F.col("date_entered").isNotNull())
        .select("bin", entered, "complaint_category", parse_us_date("inspection_date").alias("inspected"))
        .groupBy("bin", "entered")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.collect_set("complaint_category").alias("categories"),
            F.collect_set("inspected").alias("inspected"),
        )
    )
    in_order = Window.partitionBy("bin").orderBy("entered")
    since = F.datediff("entered", F.lag("entered").over(in_order))
    days = days.withColumn("begins", F.when(since.isNull() | (since > gap_days), F.col("entered")))
    days = days.withColumn("first_entered", F.max("begins").over(in_order))
    return days.groupBy("bin", "first_entered").agg(
        F.max("entered").alias("last_entered"),
        F.sum("n").alias("complaints"),
        F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).cast("long").alias("categories"),
        F.min(F.array_min(F.filter("inspected", lambda day: day >= F.col("first_entered")))).alias("first_inspected"),
    )


def complaint_surges(current: DataFrame) -> DataFrame:
    """Months in which a postal code had far more complaints than in the twelve months before.

    A total counts if it is above their mean by two sample standard deviations or
    more, judged in whole numbers.  Months without complaints count as zero; the
    first twelve months of the whole table have no base and are left out.
    """
    month = report_month(parse_us_date("date_entered")).alias("month")
    known = current.where(F.col("zip_code").isNotNull() & F.col("date_entered").isNotNull())
    totals = known.select(zip5("zip_code").alias("zip"), month).groupBy("zip", "month").agg(F.count(F.lit(1)).alias("total"))
    totals = totals.withColumn("number", F.year("month") * 12 + F.month("month"))
    base = Window.partitionBy("zip").orderBy("number").rangeBetween(-BASE_MONTHS, -1)
    exact = F.col("total").cast("decimal(18,0)")
    based = totals.withColumns(
        {"sum": F.coalesce(F.sum(exact).over(base), F.lit(0)), "squares": F.coalesce(F.sum(exact * exact).over(base), F.lit(0))}
    )
    based = based.where(F.col("number") >= totals.select(F.min("number")).scalar() + BASE_MONTHS)
    # with n months, both sides of (total - mean)^2 >= 4 * variance are multiplied by n^2 * (n - 1)
    above = exact * BASE_MONTHS - F.col("sum")
    spread = F.col("squares") * BASE_MONTHS - F.col("sum") * F.col("sum")
    surge = (above > 0) & (above * above * (BASE_MONTHS - 1) >= spread * (4 * BASE_MONTHS))
    return based.where(surge).select(
        "zip",
        "month",
        "total",
        (F.col("sum").cast("double") / BASE_MONTHS).alias("avg_total"),
        F.sqrt(spread.cast("double") / (BASE_MONTHS * (BASE_MONTHS - 1))).alias("sd_total"),
    )


def repeat_buildings(clean: DataFrame) -> DataFrame:
    """Buildings with clean complaints in two or more calendar years: one row per building and year."""
    years = at_known_building(clean).groupBy("bin", report_year("report_date").alias("year")).agg(F.count(F.lit(1)).alias("total"))
    whole = Window.partitionBy("bin")
    years = years.withColumns({"first_year": F.min("year").over(whole), "last_year": F.max("year").over(whole)})
    return years.where(F.col("first_year") < F.col("last_year"))


def assign_missing_buildings(current: DataFrame) -> DataFrame:
    """Complaints without a usable building id, with the building that others name at their address.

    ``candidates`` counts the buildings named together with the same address and
    postal code; ``bin`` is set if there is just one.
    """
    located = current.select("complaint_number", "bin", usual_address().alias("address"), zip5("zip_code").alias("zip"))
    found = at_known_building(located).groupBy("address", "zip").agg(F.countDistinct("bin").alias("n"), F.min("bin").alias("named"))
    unplaced = located.where(F.col("bin").isNull() | (F.col("bin") == UNKNOWN_BUILDING))
    return unplaced.drop("bin").join(found, ["address", "zip"], "left").select(
        "complaint_number",
        "address",
        "zip",
        F.coalesce("n", F.lit(0)).alias("candidates"),
        F.when(F.col("n") == 1, F.col("named")).alias("bin"),
    )


def missed_violations(current: DataFrame, within_days: int = 90) -> DataFrame:
    """Inspections without a finding that another one at the same building contradicts soon after.

    For each, the earliest violation 1 to ``within_days`` days later.  The window runs
    over one row per building and day.
    """
    inspected = at_known_building(current).where(F.col("disposition_code").isNotNull() & F.col("inspection_date").isNotNull())
    inspected = inspected.select(
        "complaint_number",
        "bin",
        "complaint_category",
        parse_us_date("inspection_date").alias("inspected"),
        classify_action("disposition_code").alias("action"),
    )
    violation = F.when(F.col("action") == "Violation", F.struct("complaint_number", "complaint_category"))
    days = inspected.groupBy("bin", "inspected").agg(F.min(violation).alias("violation"))
    later = Window.partitionBy("bin").orderBy(F.unix_date("inspected")).rangeBetween(1, within_days)
    following = F.min(F.when(F.col("violation").isNotNull(), F.struct("inspected", "violation"))).over(later)
    days = days.select("bin", "inspected", following.alias("next")).where(F.col("next").isNotNull())
    return inspected.where(F.col("action") == "No Violation").join(days, ["bin", "inspected"]).select(
        "complaint_number",
        "bin",
        "complaint_category",
        "inspected",
        F.col("next.violation.complaint_number").alias("next_complaint"),
        F.col("next.violation.complaint_category").alias("next_category"),
        F.datediff("next.inspected", "inspected").cast("long").alias("days_after"),
    )
