"""Typing and cleaning of complaint rows.

``transform_complaints`` drops incomplete rows and builds the 21-column typed
table.  ``clean_complaints`` keeps complaints inspected within a year, adds the
whole-table z-score of days to inspection and drops outliers.

The z-score uses statistics over the whole table.  Rather than an empty
``OVER ()`` window, which would move every row into one task, the statistics are
one distributed aggregate (count, sum and sum of squares, exact in 38-digit
decimals) returned as a single row.  Because days are whole numbers, the rule
``|z| < threshold`` is then turned exactly into an integer range of days, so the
outlier cut is a plain range predicate that Parquet can push down.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.columns import (
    DEFAULT_ACTION,
    DEFAULT_ACTIONS,
    borough_of,
    classify_action,
    days_to_inspection,
    default_special_district,
    parse_run_date,
    parse_us_date,
    resolution_status,
    sentence_case,
    street_address,
    zip5,
)
from complaintlake.schemas import CLEAN_COLUMNS, REQUIRED_COLUMNS, TRANSFORMED_COLUMNS

CANONICAL_NAMES = (
    ("complaint_number", "id"),
    ("complaint_category", "comp_category"),
    ("complaint_description", "description"),
    ("house_number", "house_number"),
    ("house_street", "house_street"),
    ("bin", "bin"),
    ("community_board", "community_board"),
    ("unit", "comp_unit"),
    ("disposition_code", "disp_code"),
    ("bis_description", "disp_description"),
)


def canonical_columns(enriched: DataFrame) -> DataFrame:
    """Select the enriched source columns under the library's canonical names."""
    return enriched.select([F.col(src).alias(dst) for src, dst in CANONICAL_NAMES])


def require_fields(df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every listed column is non-NULL (spaces count as present)."""
    return df.dropna(how="any", subset=list(columns))


def transform_complaints(
    enriched: DataFrame,
    strict: bool = True,
    open_statuses: Iterable[str] = ("Active",),
    actions: Mapping[str, str] = DEFAULT_ACTIONS,
    default_action: str = DEFAULT_ACTION,
) -> DataFrame:
    """Drop incomplete rows and type the rest into the 21-column table.

    Dates are parsed once, after the completeness filter; with ``strict`` an
    unreadable date fails the job instead of being dropped.
    """
    complete = require_fields(enriched)
    parsed = complete.select(
        "*",
        parse_us_date("date_entered", strict).alias("__report_date"),
        parse_us_date("inspection_date", strict).alias("__insp_date"),
    )
    return parsed.select(
        F.col("complaint_number").alias("id"),
        borough_of("complaint_number").alias("borough"),
        sentence_case("status").alias("status"),
        F.col("__report_date").alias("report_date"),
        F.col("complaint_category").alias("comp_category"),
        F.col("complaint_description").alias("description"),
        "house_number",
        "house_street",
        zip5("zip_code").alias("zip"),
        "bin",
        "community_board",
        default_special_district("special_district").alias("special_district"),
        F.col("unit").alias("comp_unit"),
        parse_us_date("disposition_date", strict).alias("disp_date"),
        F.col("disposition_code").alias("disp_code"),
        F.col("bis_description").alias("disp_description"),
        F.col("__insp_date").alias("insp_date"),
        days_to_inspection("status", "__report_date", "__insp_date", open_statuses).alias("days_to_insp"),
        parse_run_date("dobrundate", strict).alias("run_date"),
        resolution_status("inspection_date").alias("comp_resolution"),
        classify_action("disposition_code", actions, default_action).alias("action"),
    ).select(*TRANSFORMED_COLUMNS)


def in_closed_range(c, low: int, high: int):
    """``low <= c <= high`` for a whole-number column, referencing ``c`` only once.

    When ``c`` is derived (days between two parsed dates) and the filter is
    pushed below the projection, a single reference means the derivation runs
    once per row instead of once per bound.  NULL gives NULL, so the row drops.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.abs(c * 2 - F.lit(low + high)) <= F.lit(high - low)


def filter_response_range(df: DataFrame, low: int = 0, high: int = 365, column: str = "days_to_insp") -> DataFrame:
    """Keep rows whose value lies in the closed range; NULL is dropped."""
    return df.where(in_closed_range(column, low, high))


@dataclass(frozen=True)
class ZScore:
    """Whole-table statistics of an integer column and the outlier rule.

    ``n``, ``total`` and ``total_sq`` are exact.  ``mean`` and ``std`` (sample
    deviation) are NULL-like ``None`` when fewer than two rows exist or all
    values are equal; then every z-score is NULL and no row is kept.
    """

    n: int
    total: int
    total_sq: int
    threshold: float = 2.0

    @property
    def _spread(self) -> int:
        # n * sum(x^2) - sum(x)^2 = n * (n - 1) * s^2, exactly
        return self.n * self.total_sq - self.total * self.total

    @property
    def defined(self) -> bool:
        return self.n >= 2 and self._spread > 0

    @property
    def mean(self) -> float | None:
        return self.total / self.n if self.n else None

    @property
    def std(self) -> float | None:
        if not self.defined:
            return None
        return math.sqrt(self._spread / (self.n * (self.n - 1)))

    def joined_with(self, other: ZScore) -> ZScore:
        """The statistics of both tables' rows together."""
        return ZScore(self.n + other.n, self.total + other.total, self.total_sq + other.total_sq, self.threshold)

    def keeps(self, x: int) -> bool:
        """Exact test of ``|x - mean| / std < threshold`` for an integer x."""
        if not self.defined:
            return False
        t = self.threshold
        if float(t).is_integer():
            t2 = int(t) ** 2
            return (self.n * x - self.total) ** 2 * (self.n - 1) < t2 * self.n * self._spread
        return abs(x - self.mean) / self.std < t

    def kept_range(self) -> tuple[int, int] | None:
        """The smallest and largest integer kept, or None when none is."""
        if not self.defined:
            return None
        centre, radius = self.mean, self.threshold * self.std
        lo, hi = math.floor(centre - radius) - 2, math.ceil(centre + radius) + 2
        while lo <= hi and not self.keeps(lo):
            lo += 1
        while hi >= lo and not self.keeps(hi):
            hi -= 1
        return (lo, hi) if lo <= hi else None

    def zscore(self, column: str = "days_to_insp"):
        """Column expression of the z-score (NULL when undefined)."""
        if not self.defined:
            return F.lit(None).cast("double")
        return (F.col(column).cast("double") - F.lit(self.mean)) / F.lit(self.std)

    def keep_predicate(self, column: str = "days_to_insp"):
        """Exact predicate for ``|z| < threshold`` as a range of whole days."""
        bounds = self.kept_range()
        if bounds is None:
            return F.lit(False)
        return in_closed_range(column, bounds[0], bounds[1])


def response_stats(df: DataFrame, column: str = "days_to_insp", threshold: float = 2.0) -> ZScore:
    """Exact count, sum and sum of squares of a whole-number column, in one pass.

    Runs one distributed aggregate; only its single result row reaches the
    driver.  Sums are taken in 64-bit integers with overflow detection (exact
    for any realistic table of bounded day counts); should a sum overflow, the
    aggregate is repeated in 38-digit decimals.
    """
    x = F.col(column)
    present = df.where(x.isNotNull())
    row = present.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_sum(x).alias("total"),
        F.try_sum(x * x).alias("total_sq"),
    ).first()
    if row["n"] and (row["total"] is None or row["total_sq"] is None):
        wide = x.cast("decimal(38,0)")
        row = present.agg(
            F.count(F.lit(1)).alias("n"), F.sum(wide).alias("total"), F.sum(wide * wide).alias("total_sq")
        ).first()
    return ZScore(int(row["n"]), int(row["total"] or 0), int(row["total_sq"] or 0), threshold)


def add_zscore(df: DataFrame, stats: ZScore | None = None, column: str = "days_to_insp") -> DataFrame:
    """Add ``zscore``: (value - mean) / sample deviation over the whole input."""
    stats = stats or response_stats(df, column)
    return df.withColumn("zscore", stats.zscore(column))


def filter_outliers(df: DataFrame, stats: ZScore | None = None, column: str = "days_to_insp") -> DataFrame:
    """Keep rows whose absolute z-score is strictly below the threshold.

    With the statistics at hand the test is exact; without them it falls back
    to comparing the stored ``zscore`` column.
    """
    if stats is None:
        return df.where(F.abs(F.col("zscore")) < F.lit(2.0))
    return df.where(stats.keep_predicate(column))


def clean_complaints(
    transformed: DataFrame,
    low: int = 0,
    high: int = 365,
    threshold: float = 2.0,
    stats: ZScore | None = None,
) -> tuple[DataFrame, ZScore]:
    """Range filter, whole-table z-score, outlier cut, then the 18 clean columns.

    Returns the clean rows and the statistics they were cut with.  The
    statistics are computed once over the range-filtered rows and are not
    recomputed after trimming.
    """
    stats = stats or response_stats(filter_response_range(transformed, low, high), threshold=threshold)
    bounds = stats.kept_range()
    if bounds is None:
        kept = transformed.where(F.lit(False))
    else:
        # the kept days form one integer range; intersect it with [low, high]
        lo, hi = max(low, bounds[0]), min(high, bounds[1])
        kept = transformed.where(in_closed_range("days_to_insp", lo, hi) if lo <= hi else F.lit(False))
    clean = (
        kept.withColumn("zscore", stats.zscore())
        .withColumn("address", street_address("house_number", "house_street"))
        .select(*CLEAN_COLUMNS)
    )
    return clean, stats
