"""Data-quality reports: rows set aside, outliers removed, unknown codes.

Nothing is dropped silently: every raw row is either complete or quarantined
with the names of its missing fields, and every typed row either survives the
clean step or is listed with the reason it was removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.columns import is_valid_run_stamp, is_valid_us_date
from complaintlake.operators.cleaning import ZScore, in_closed_range, response_stats
from complaintlake.schemas import RAW_COLUMNS, REQUIRED_COLUMNS
from complaintlake.sources.tables import CodeTable


def missing_fields(columns: Iterable[str] = REQUIRED_COLUMNS):
    """Comma-joined names of the listed columns that are NULL, in order ('' if none)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def quarantine_incomplete_complaints(raw: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Raw rows lacking a required field, with ``missing`` naming those fields."""
    columns = list(columns)
    incomplete = F.lit(False)
    for c in columns:
        incomplete = incomplete | F.col(c).isNull()
    return raw.where(incomplete).select(*RAW_COLUMNS, missing_fields(columns).alias("missing"))


def outlier_complaints(
    transformed: DataFrame,
    low: int = 0,
    high: int = 365,
    threshold: float = 2.0,
    stats: ZScore | None = None,
) -> DataFrame:
    """Typed rows the clean step removes, with ``zscore`` and ``reason``.

    reason is 'no_days' (NULL days), 'out_of_range' (outside [low, high]) or
    'outlier' (absolute z-score at or above the threshold).
    """
    days = F.col("days_to_insp")
    in_range = in_closed_range(days, low, high)
    if stats is None:
        stats = response_stats(transformed.where(in_range), threshold=threshold)
    reason = (
        F.when(days.isNull(), F.lit("no_days"))
        .when(~in_range, F.lit("out_of_range"))
        .when(~stats.keep_predicate(), F.lit("outlier"))
    )
    z = F.when(in_range, stats.zscore())
    return transformed.select("id", "days_to_insp", z.alias("zscore"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unknown_code_report(raw: DataFrame, categories: CodeTable, dispositions: CodeTable) -> DataFrame:
    """Per (kind, code): raw rows whose code has no entry in its lookup.

    Counts per code first, so the anti-join with the lookup sees one row per
    distinct code rather than one per complaint.
    """

    def unknown(kind: str, column: str, codes: CodeTable) -> DataFrame:
        counts = raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("code")).agg(
            F.count(F.lit(1)).alias("total")
        )
        return counts.join(codes.df.select("code"), "code", "left_anti").select(
            F.lit(kind).alias("kind"), "code", "total"
        )

    return unknown("category", "complaint_category", categories).unionByName(
        unknown("disposition", "disposition_code", dispositions)
    )


def quarantine_summary(raw: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Quarantined raw rows per combination of missing required fields, largest first."""
    counts = quarantine_incomplete_complaints(raw, columns).groupBy("missing").agg(F.count(F.lit(1)).alias("total"))
    return counts.orderBy(F.col("total").desc(), F.col("missing").asc())


# Documented forms of raw values; columns that aren't listed have none.
_FORMS = {
    "complaint_number": lambda value: value.rlike("^[1-5]"),
    "community_board": lambda value: value.rlike(r"^[1-5][0-9]{2}\z"),
    "date_entered": is_valid_us_date,
    "disposition_date": is_valid_us_date,
    "inspection_date": is_valid_us_date,
    "dobrundate": is_valid_run_stamp,
}


def profile_feed(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source and raw column: how it is filled, its values and how many break the documented form.

    Values are counted first, so every later step handles each distinct value once.
    """
    first, *others = [rows.select(F.lit(name).alias("source"), *RAW_COLUMNS) for name, rows in sources.items()]
    for rows in others:
        first = first.unionByName(rows)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS))
    counts = first.select("source", F.inline(cells)).groupBy("source", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # a source without rows is reported too
    every = F.array(*(F.struct(F.lit(s).alias("source"), F.lit(c).alias("column_name")) for s in sources for c in RAW_COLUMNS))
    no_rows = first.sparkSession.range(1).select(F.inline(every), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    value, well_formed = F.col("value"), F.lit(True)
    for column, form in _FORMS.items():
        well_formed = F.when(F.col("column_name") == column, form(value)).otherwise(well_formed)
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    top = F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    return counts.unionByName(no_rows).groupBy("source", "column_name").agg(
        rows_where(value.isNotNull()).alias("filled"),
        rows_where(value.isNull()).alias("missing"),
        F.count("value").alias("distinct_values"),
        top.getField("value").alias("top_value"),
        F.coalesce(-top.getField("n"), F.lit(0)).alias("top_rows"),
        rows_where(value.isNotNull() & ~well_formed).alias("malformed"),
    )
