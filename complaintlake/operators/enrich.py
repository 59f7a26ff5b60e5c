"""Lookups that attach labels, boroughs and populations to complaint rows.

All of them are many-to-one: they never add or drop a row (except
:func:`attach_population`, which keeps only known boroughs).  Code labels come
from validated lookups with unique codes, which Spark broadcasts while they are
small, so the complaint rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.columns import borough_of
from complaintlake.functions.dimensions import BOROUGH_BY_DIGIT, BOROUGH_POPULATION
from complaintlake.schemas import ENRICHED_COLUMNS
from complaintlake.sources.tables import CodeTable


def attach_code_label(df: DataFrame, codes: CodeTable, key: str, label: str) -> DataFrame:
    """Add ``label``: the description of the code equal to ``df[key]``, else NULL.

    Matching is exact (case and spaces matter).  Codes are unique in a
    :class:`CodeTable`, so the left join keeps the row count.
    """
    lookup = codes.df.select(F.col("code").alias("__code"), F.col("description").alias(label))
    return df.join(lookup, df[key] == lookup["__code"], "left").drop("__code")


def attach_category_description(raw: DataFrame, categories: CodeTable) -> DataFrame:
    """Add ``complaint_description`` from the complaint-category lookup."""
    return attach_code_label(raw, categories, "complaint_category", "complaint_description")


def attach_disposition_description(raw: DataFrame, dispositions: CodeTable) -> DataFrame:
    """Add ``bis_description`` from the disposition-outcome lookup."""
    return attach_code_label(raw, dispositions, "disposition_code", "bis_description")


def enrich_complaints(raw: DataFrame, categories: CodeTable, dispositions: CodeTable) -> DataFrame:
    """The 15 raw columns plus both code labels, one row per raw row."""
    out = attach_disposition_description(attach_category_description(raw, categories), dispositions)
    return out.select(*ENRICHED_COLUMNS)


def attach_borough(
    df: DataFrame,
    id_column: str = "complaint_number",
    boroughs: Mapping[str, str] = BOROUGH_BY_DIGIT,
) -> DataFrame:
    """Add ``borough`` from the first character of the complaint number."""
    return df.withColumn("borough", borough_of(id_column, boroughs))


def attach_population(df: DataFrame, populations: Mapping[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """Keep rows of a known borough and add its ``population``.

    Equivalent to an inner join with the five-row population table, done as an
    in-place map lookup.
    """
    mapping = F.create_map(*[F.lit(x) for kv in populations.items() for x in kv])
    return df.where(F.col("borough").isin(list(populations))).withColumn(
        "population", F.try_element_at(mapping, F.col("borough")).cast("long")
    )
