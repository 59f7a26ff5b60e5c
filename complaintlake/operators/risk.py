"""How likely a complaint is to end in a violation, learned from closed ones.

The share of violations among all closed complaints is the starting point.  Every category
moves it by how far its own complaints lie above or below, and every building by how far
its complaints lie above or below what their categories let expect.  Each move is
shrunk: how much categories, or buildings, really differ is estimated from the counts, so a
few complaints about one building say little, and chance alone moves nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.columns import classify_action, parse_us_date
from complaintlake.operators.buildings import UNKNOWN_BUILDING
from complaintlake.storage import ensure_checkpoint_dir


def _shifts(groups: DataFrame, key: str, name: str) -> DataFrame:
    """How far each group's share of violations lies from the expected one, shrunk towards 0.

    ``groups`` has ``n`` complaints with ``violations``, of which ``expected`` were expected with a
    variance of ``noise``.  If groups differ by a variance v, a group's count varies by
    noise + n * (n - 1) * v.
    """
    surplus = F.col("violations") - F.col("expected")
    measured = groups.agg(F.sum((surplus * surplus - F.col("noise")) / F.col("n")).alias("above"), F.sum(F.col("n") - 1).alias("n")).first()
    differ = max(0.0, measured["above"] / measured["n"]) if measured["n"] else 0.0
    spread = F.col("noise") + F.col("n") * (F.col("n") - 1) * differ
    return groups.select(key, F.when(spread > 0, F.col("n") * differ * surplus / spread).otherwise(0.0).alias(name))


def _expecting(share: Column, *keys: str):
    """Aggregates of ``counts`` rows whose complaints are violations with probability ``share``."""
    n = F.col("n")
    sums = {"n": n, "violations": F.col("violations"), "expected": n * share, "noise": n * share * (1 - share)}
    return lambda counts: counts.groupBy(*keys).agg(*(F.sum(value).alias(name) for name, value in sums.items()))


def violation_risk(current: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """``complaint_number`` and ``risk`` of every complaint entered after ``cutoff``.

    Learns from complaints that were entered and closed with a disposition code by then, so nothing
    that became of a later complaint has an influence.  A category or building without
    any such complaint moves nothing; with none at all every risk is one half.
    """
    ensure_checkpoint_dir(current.sparkSession)
    last = F.lit(str(cutoff)).cast("date")
    cases = current.where(F.col("date_entered").isNotNull()).select(
        "complaint_number",
        parse_us_date("date_entered").alias("entered"),
        parse_us_date("disposition_date").alias("closed"),
        "disposition_code",
        F.coalesce("complaint_category", F.lit("")).alias("category"),
        F.when(F.col("bin") != UNKNOWN_BUILDING, F.col("bin")).alias("building"),
    )
    cases = cases.checkpoint()  # read by each step below
    learned = cases.where((F.col("entered") <= last) & (F.col("closed") <= last) & F.col("disposition_code").isNotNull())
    is_violation = classify_action("disposition_code") == "Violation"
    counts = learned.groupBy("category", "building").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_violation).alias("violations")).checkpoint()

    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("violations"), F.lit(0)).alias("violations")).first()
    least = 1 / (total["n"] + 2)
    overall = (total["violations"] + 1) * least
    within = lambda risk: F.least(F.greatest(risk, F.lit(least)), F.lit(1 - least))

    by_category = _shifts(_expecting(F.lit(overall), "category")(counts), "category", "of_category")
    share = within(F.lit(overall) + F.coalesce("of_category", F.lit(0.0)))
    at_buildings = counts.where(F.col("building").isNotNull()).join(by_category, "category")
    by_building = _shifts(_expecting(share, "building")(at_buildings), "building", "of_building")

    # complaints without a building match none; a key of their own spreads them over all tasks
    key = F.coalesce("building", F.concat(F.lit("complaint "), "complaint_number")).alias("building")
    later = cases.where(F.col("entered") > last).select("complaint_number", "category", key)
    return later.join(by_category, "category", "left").join(by_building, "building", "left").select(
        "complaint_number", within(share + F.coalesce("of_building", F.lit(0.0))).alias("risk")
    )
