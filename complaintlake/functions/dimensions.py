"""The two fixed borough dimensions.

Both are five-row literal tables: their size is fixed by definition, so they are
used as in-expression map lookups or broadcast literal relations, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# First digit of a complaint number -> borough name.
BOROUGH_BY_DIGIT = {
    "1": "Manhattan",
    "2": "Bronx",
    "3": "Brooklyn",
    "4": "Queens",
    "5": "Staten Island",
}

# Borough name -> population used for per-capita complaint rates.
BOROUGH_POPULATION = {
    "Manhattan": 1660664,
    "Bronx": 1384724,
    "Brooklyn": 2617631,
    "Queens": 2316841,
    "Staten Island": 498212,
}


def borough_codes(spark: SparkSession) -> DataFrame:
    """(code, borough) literal relation of the five boroughs."""
    return spark.createDataFrame(sorted(BOROUGH_BY_DIGIT.items()), "code string, borough string")


def borough_population(spark: SparkSession) -> DataFrame:
    """(borough, population) literal relation of the five boroughs."""
    return spark.createDataFrame(sorted(BOROUGH_POPULATION.items()), "borough string, population long")
