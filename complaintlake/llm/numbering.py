"""Row numbers: gapless ones within keys, and one for each row of a table whose ids are not unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.llm.staging import Stages

ROWS_PER_BUCKET = 50_000


def number_rows(frame: DataFrame, keys: list[str], spread_by: list[str], total_rows: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each combination of ``keys``.

    Rows go to buckets by a hash of ``spread_by``, which should tell rows apart. Each bucket
    numbers its own rows, and the counts of the buckets before it, one small row for each key
    and bucket, are added. ``frame`` is read twice, so it should be a stored table.
    """
    buckets = total_rows // ROWS_PER_BUCKET + 8
    dealt = frame.withColumn("_bucket", F.pmod(F.xxhash64(*spread_by), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*spread_by)
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_row") + F.col("_offset")).cast("long"))
        .drop("_bucket", "_row", "_offset")
    )


def with_row_ids(frame: DataFrame, id_column: str, name: str = "_row") -> DataFrame:
    """Add ``name``, a number that no other row has, in the order of ``id_column`` with nulls last.

    Ids that are unique and not null are the numbers themselves. Otherwise the numbered rows are
    stored, so that every later read sees the same numbers.
    """
    own = F.col(id_column)
    if frame.groupBy(id_column).count().filter(own.isNull() | (F.col("count") > 1)).isEmpty():
        return frame.withColumn(name, own)
    # the second key spreads rows of one id, such as all null ones, over many tasks
    ordered = frame.withColumn(name, F.monotonically_increasing_id()).orderBy(own.asc_nulls_last(), name)
    return Stages(frame.sparkSession, "row-ids").keep("numbered", ordered.withColumn(name, F.monotonically_increasing_id()))
