"""Where jobs keep the tables they write.

Jobs write their stage tables under a folder the caller names.  When none is
given they use a fresh folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this Spark application."""
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors "
            "or pass an explicit store folder to the job"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def new_store(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/complaintlake/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of the file system it names, which need not be a local one."""
    fs, hadoop_path, _ = _fs(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hadoop_path, _ = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


# A stored table is a folder that holds exactly the files of its current rows, so any Parquet reader
# can read it.  The newest file in ``_manifests`` names them; it decides what the table holds, also
# while files are moved.  New rows are written to a hidden folder, moved in and named in a new
# manifest; then the files they replace are moved to ``_replaced``.  A write stopped half way leaves
# the table as it was.  One job at a time may write a table.

NO_BUCKET = -1


@dataclass(frozen=True)
class TableState:
    """Schema and current files of a stored table; ``files`` maps each name to its bucket."""

    schema: T.StructType
    files: dict[str, int]
    buckets: int | None = None


def _manifests(spark: SparkSession, table: str) -> list[str]:
    fs, folder, _ = _fs(spark, f"{table}/_manifests")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))


def table_state(spark: SparkSession, table: str) -> TableState | None:
    """What the stored table holds now, or None if it was never written."""
    names = _manifests(spark, table)
    if not names:
        return None
    fs, path, jvm = _fs(spark, f"{table}/_manifests/{names[-1]}")
    stream = fs.open(path)
    try:
        stated = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return TableState(T.StructType.fromJson(stated["schema"]), stated["files"], stated["buckets"])


def stage_path(table: str) -> str:
    """A new hidden folder of ``table`` for rows that :func:`publish` will move in."""
    return f"{table}/_staged-{uuid.uuid4().hex[:12]}"


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"{source} could not be moved to {target}")


def publish(spark: SparkSession, table: str, staged: str, state: TableState) -> None:
    """Make the files in ``staged`` and those of ``state`` the table's current ones.

    ``staged`` holds files, or folders ``bucket=<n>`` of files; it is removed afterwards.
    """
    fs, root, jvm = _fs(spark, table)
    path = jvm.org.apache.hadoop.fs.Path
    files = dict(state.files)

    def move_in(folder, bucket: int) -> None:
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("bucket="):
                move_in(status.getPath(), int(name.split("=")[1]))
            elif status.isFile() and not name.startswith(("_", ".")):
                name = name if bucket == NO_BUCKET else f"bucket-{bucket:05d}-{name}"
                _move(fs, status.getPath(), path(root, name))
                files[name] = bucket

    move_in(path(staged), NO_BUCKET)
    folder, names = path(root, "_manifests"), _manifests(spark, table)
    fs.mkdirs(folder)
    unfinished = path(folder, f".{uuid.uuid4().hex}")
    out = fs.create(unfinished)
    out.write(json.dumps({"schema": state.schema.jsonValue(), "buckets": state.buckets, "files": files}).encode())
    out.close()
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    _move(fs, unfinished, path(folder, f"{number:012d}.json"))

    replaced = path(root, "_replaced")
    fs.mkdirs(replaced)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name not in files:
            _move(fs, status.getPath(), path(replaced, name))
    fs.delete(path(staged), True)


def _children(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, bool]]:
    """(name, finished) of the sub-folders of ``path`` whose name starts with ``prefix``."""
    fs, folder, jvm = _fs(spark, path)
    if not fs.exists(folder):
        return []
    out = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name, bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))))
    return out


def new_attempt_path(folder: str, tag: str) -> str:
    """A new, unused folder for one attempt at writing the part ``tag`` of a table."""
    return f"{folder}/{tag}-{uuid.uuid4().hex[:8]}"


def finished_attempt_paths(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """One finished attempt folder per part (``<tag>-<id>``) below ``folder``."""
    chosen: dict[str, str] = {}
    for name, done in sorted(_children(spark, folder, prefix)):
        tag = name.rsplit("-", 1)[0]
        if done and tag not in chosen:
            chosen[tag] = f"{folder}/{name}"
    return [chosen[t] for t in sorted(chosen)]
