"""Intermediate tables of a job, kept where every executor can read them.

A job that uses a costly result more than once writes it as Parquet below
``spark.checkpoint.dir`` and reads it back. A lost executor then costs only its
running tasks, and the lineage before the table is never run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlake.storage import new_store


class Stages:
    """The intermediate tables of one run of ``job``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_store(spark, job)
        self._written: set[str] = set()

    def keep(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as the table ``name`` of this run and return the stored rows."""
        path = f"{self.root}/{name}"
        frame.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Free the space of a table this run wrote and no longer reads."""
        self._written.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
