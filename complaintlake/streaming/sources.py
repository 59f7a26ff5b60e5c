"""Streaming readers for the landed complaint feed and the fetched feed pages.

Both read Parquet files as they appear in a folder.  A path to a single file
is read as its folder restricted to that file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlake.functions.columns import blank_to_null
from complaintlake.schemas import FEED_PAGES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from complaintlake.storage import is_folder


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream of 15 text columns, empty strings read as NULL."""
    df = _file_stream(spark, path, RAW_SCHEMA, max_files_per_trigger)
    return df.select([blank_to_null(c).alias(c) for c in RAW_COLUMNS])


def read_pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched feed-page attempts as a stream."""
    return _file_stream(spark, path, FEED_PAGES_SCHEMA, max_files_per_trigger)
