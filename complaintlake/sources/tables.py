"""Readers for the complaint feed and its two code tables, and table sinks.

The feed is read with its declared 15-column all-text schema: nothing is
inferred, so leading zeros, codes such as ``05`` and ids stay text.  Empty
fields are read as NULL; every other value is returned exactly as stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlake.functions.columns import blank_to_null
from complaintlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from complaintlake.storage import TableState, publish, stage_path, table_state

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _blank_columns_to_null(df: DataFrame, columns) -> DataFrame:
    return df.select([blank_to_null(c).alias(c) for c in columns])


def read_raw_complaints(spark: SparkSession, path: str, fmt: str = "parquet", where=None) -> DataFrame:
    """Read landed complaints as 15 text columns; empty strings become NULL.

    The schema is declared, not inferred.  Parquet binds columns by name; for CSV
    use :func:`read_raw_csv`.  ``where`` is an optional predicate on the stored
    values, applied before empty strings become NULL so that the Parquet reader
    can use it to skip data; it must keep every row the caller needs.
    """
    if fmt == "csv":
        df = read_raw_csv(spark, path)
        return df if where is None else df.where(where)
    df = spark.read.schema(RAW_SCHEMA).format(fmt).load(path)
    if where is not None:
        df = df.where(where)
    return _blank_columns_to_null(df, RAW_COLUMNS)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False, null_tokens=()) -> DataFrame:
    """Read headered complaint CSV with the declared text schema.

    The header is checked against the schema and malformed lines fail the job.
    ``multi_line`` allows line breaks inside quoted values (such files are not
    split between tasks).  ``null_tokens`` lists further texts read as NULL.
    """
    df = (
        spark.read.schema(RAW_SCHEMA)
        .options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", multiLine=multi_line)
        .csv(path)
    )
    out = _blank_columns_to_null(df, RAW_COLUMNS)
    if null_tokens:
        tokens = list(null_tokens)
        out = out.select([F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in RAW_COLUMNS])
    return out


@dataclass(frozen=True)
class CodeTable:
    """A validated code-to-label lookup with a known number of rows.

    It carries no broadcast hint: Spark broadcasts it if its size in bytes allows that.
    """

    df: DataFrame
    rows: int


def code_table_from(df: DataFrame, key: str, value: str) -> CodeTable:
    """Collapse a lookup to one row per code and validate it.

    Codes and labels are kept exactly as stored.  Lines repeated verbatim
    collapse to one; a code carrying two different labels raises ``ValueError``
    rather than picking one.

    The returned lookup stays a plan (read and grouped where it is joined),
    which also tells the optimizer that codes are unique, so joins whose label
    is not used are dropped.
    """
    grouped = (
        df.select(F.col(key).alias("code"), F.col(value).alias("description"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.min("description").alias("description"),
            F.countDistinct("description").alias("n_labels"),
        )
    )
    check = grouped.agg(F.count(F.lit(1)).alias("rows"), F.max("n_labels").alias("most_labels")).first()
    if check["rows"] and check["most_labels"] > 1:
        bad = sorted(r["code"] for r in grouped.where("n_labels > 1").limit(10).collect())
        raise ValueError(f"code table has codes with conflicting labels: {bad}")
    return CodeTable(grouped.select("code", "description"), check["rows"])


def load_code_table(spark: SparkSession, path: str, key: str, value: str, fmt: str = "parquet") -> CodeTable:
    """Read a two-column lookup (Parquet or headered CSV) into a :class:`CodeTable`."""
    if fmt == "csv":
        schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
        df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    else:
        df = spark.read.format(fmt).load(path).select(key, value)
    return code_table_from(df, key, value)


def load_category_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> CodeTable:
    """Complaint-category lookup, ``comp_code`` -> ``desc``."""
    return load_code_table(spark, path, "comp_code", "desc", fmt)


def load_disposition_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> CodeTable:
    """Disposition-outcome lookup, ``code`` -> ``description``."""
    return load_code_table(spark, path, "code", "description", fmt)


SNAPSHOT_ROWS_PER_FILE = 200_000  # a file with line breaks inside values is read by one task


def write_csv_snapshot(df: DataFrame, path: str, rows_per_file: int = SNAPSHOT_ROWS_PER_FILE) -> str:
    """Replace the headered CSV snapshot at ``path`` with the rows of ``df``.

    Values keep outer spaces, quotes, commas and line breaks; NULL is written as
    an unquoted empty field.  No file gets more than ``rows_per_file`` rows, so the
    snapshot can be read in parallel.  Returns its folder, which any CSV reader can read.
    """
    staged = stage_path(path)
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(staged)
    publish(df.sparkSession, path, staged, TableState(df.schema, {}))
    return path


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back the snapshot written by :func:`write_csv_snapshot`."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return reader.csv([f"{path}/{name}" for name in _state(spark, path).files])


def replace_table(df: DataFrame, path: str) -> str:
    """Full refresh: the table at ``path`` ends up holding exactly ``df``.

    The folder then holds no file of earlier writes, so a plain Parquet read of it
    gives exactly these rows too.  The old files are kept in its hidden folder
    ``_replaced`` until somebody removes them.  Returns ``path``.
    """
    staged = stage_path(path)
    df.write.parquet(staged)
    publish(df.sparkSession, path, staged, TableState(df.schema, {}))
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`replace_table` or :func:`upsert_table`."""
    return _read_files(spark, path, _state(spark, path))


def _read_files(spark: SparkSession, path: str, state: TableState) -> DataFrame:
    if not state.files:
        return spark.createDataFrame([], state.schema)
    return spark.read.schema(state.schema).parquet(*(f"{path}/{name}" for name in state.files))


def _state(spark: SparkSession, path: str) -> TableState:
    state = table_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"there is no stored table at {path}")
    return state


def upsert_table(
    rows: DataFrame, path: str, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 32
) -> int:
    """Merge ``rows``, one for each key, into the table at ``path``, which is split into buckets by a hash of ``key``.

    The first rows of a table are written as they are.  Later, only buckets that
    hold a key of ``rows`` are read and written again: ``combine(old, rows)`` gives
    their new rows.  ``rows`` is then read twice, so it should be stored or cached.
    ``buckets`` counts for a new table only; choose it so that one bucket is a fair
    amount of work for one task.  Returns the number of buckets written.
    """
    spark = rows.sparkSession
    state = table_state(spark, path) or TableState(rows.schema, {}, buckets)
    if state.buckets is None:
        raise ValueError(f"the table at {path} is not split into buckets")
    bucket = F.pmod(F.xxhash64(key), F.lit(state.buckets)).cast("int")
    merged, kept = rows, {}
    if state.files:
        touched = {r[0] for r in rows.select(bucket).distinct().collect()}  # at most one row for each bucket
        if not touched:
            return 0
        kept = {name: b for name, b in state.files.items() if b not in touched}
        old = _read_files(spark, path, TableState(state.schema, {n: b for n, b in state.files.items() if b in touched}))
        merged = combine(old, rows)
    staged = stage_path(path)
    merged = merged.select(*state.schema.names).withColumn("bucket", bucket)
    merged.repartition("bucket").write.partitionBy("bucket").parquet(staged)
    publish(spark, path, staged, TableState(state.schema, kept, state.buckets))
    return len({b for name, b in table_state(spark, path).files.items() if name not in kept})
