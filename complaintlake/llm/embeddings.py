"""Near-duplicate embedding vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, where a cosine of c means a distance of sqrt(2 - 2c). A table
projects them onto a few random directions and cuts each projection into steps of equal width;
vectors that share all steps share a bucket. Within buckets every pair is compared exactly, in
double precision.

The number of directions grows with the logarithm of the table, so that a vector meets about as many
unrelated ones in a table of any size. The number of tables grows with it, slowly, so that a pair right
at the wanted cosine misses every bucket with probability ``MISSED``, and closer pairs less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.components import connected_components
from complaintlake.llm.staging import Stages

STEP = 1.8
MISSED = 3e-6
UNRELATED = 0.2  # unrelated vectors that share a vector's bucket, on average
BLOCK = 1_000  # vectors of a bucket that are compared with each other at once


def _same_step(distance: float) -> float:
    """The probability that two vectors at this distance fall into one step of a random direction."""
    ratio = STEP / distance if distance else math.inf
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def _settings(vectors: int, similarity: float) -> tuple[int, int]:
    """Tables, and directions in each, for so many vectors that may be compared."""
    directions = max(1, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(_same_step(math.sqrt(2)))))
    together = _same_step(math.sqrt(max(2 - 2 * similarity, 0))) ** directions
    return (math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1), directions


def _buckets(tables: int, directions: int):
    """Add ``keys``, the vector's bucket in each table."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = {}
        for batch in batches:
            vectors = batch["embedding"].to_pylist()
            keys = np.zeros((len(vectors), tables), np.int64)
            sizes = np.array([len(v) for v in vectors], int)
            for size in np.unique(sizes):
                if size not in drawn:
                    random = np.random.default_rng(size)
                    drawn[size] = (
                        random.normal(size=(size, tables * directions)),
                        random.uniform(0, STEP, tables * directions),
                        random.integers(1, 2**62, directions) * 2 + 1,
                    )
                lines, shift, mix = drawn[size]
                rows = np.array([v for v in vectors if len(v) == size], float)
                steps = np.floor((_unit(rows) @ lines + shift) / STEP).astype(np.int64)
                keys[sizes == size] = (steps.reshape(-1, tables, directions) * mix).sum(axis=2)
            yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    return add_keys


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Tables of whole runs of rows that are equal in the integer columns ``names``."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        new = np.zeros(max(len(rows) - 1, 0), bool)
        for name in names:
            values = rows[name].to_numpy()
            new |= values[1:] != values[:-1]
        cuts = np.flatnonzero(new) + 1
        if len(cuts):
            starts = [0, *cuts.tolist()]
            for start, end in zip(starts, starts[1:]):
                if end - start > 1:
                    yield rows.slice(start, end - start)
            rows = rows.slice(starts[-1])
        rest = rows
    if rest is not None and len(rest) > 1:
        yield rest


def _links(similarity: float):
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for rows in _groups(batches, ["label", "table", "key", "cell"]):
            ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
            vectors = np.array(rows["embedding"].to_pylist(), float)
            unit = _unit(vectors)
            near = unit @ unit.T >= similarity
            np.fill_diagonal(near, False)
            if rows["across"][0].as_py():  # pairs of one block are compared in the block's own cell
                near &= block[:, None] != block[None, :]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            keys, table = np.array(rows["keys"].to_pylist()), rows["table"][0].as_py()
            first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)  # else an earlier table has the pair
            links = np.bincount(a[first], copies[b[first]], len(ids)).astype(np.int64)
            label = np.arange(len(ids))
            while True:  # the smallest member that each can reach
                reached = label.copy()
                np.minimum.at(reached, a, label[b])
                if (reached == label).all():
                    break
                label = reached
            some = near.any(axis=1)
            found.append(np.stack([ids, links, ids[label]])[:, some])
            if len(found) >= 500:
                yield pa.record_batch(list(np.concatenate(found, axis=1)), schema=schema)
                found = []
        if found:
            yield pa.record_batch(list(np.concatenate(found, axis=1)), schema=schema)

    return compare


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Link the vectors of ``vectors`` (vec_id, embedding, label) whose cosine reaches ``similarity``.

    Only vectors with the same label and length are compared. A null label, a null, empty or zero
    vector, and one with null or non-finite components link with nothing. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id reachable by
    links, itself included) and ``kept`` (``vec_id`` is ``component_id``). Equal vectors are compared
    once and counted as often as they occur. Buckets of more than ``BLOCK`` vectors are split into
    cells, so that no task holds a whole large bucket.
    """
    stages = Stages(vectors.sparkSession, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    plain = F.transform("embedding", lambda x: x + F.lit(0).cast("float"))  # -0.0 becomes 0.0
    rows = vectors.filter(usable).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long"), "embedding", F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b")
    )
    same = ["label", "a", "b"]
    classes = rows.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("id", "embedding")).alias("first"))
    classes = classes.select(*same, "copies", "first.*")
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    add_keys = _buckets(*_settings(largest, similarity))
    hashed = stages.keep("hashed", classes.mapInArrow(add_keys, classes.schema.simpleString()[7:-1] + ",keys:array<bigint>"))

    # buckets are found from keys alone; vectors then go only to those they share with another
    dealt = hashed.select("id", "label", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    blocks = F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    sizes = stages.keep("sizes", dealt.groupBy(*bucket).count().filter("count > 1").select(*bucket, blocks))
    met = dealt.join(sizes, bucket).groupBy("id").agg(F.collect_list(F.struct("table", "key", "blocks")).alias("met"))
    placed = hashed.join(met, "id").select("id", "label", "copies", "embedding", "keys", F.inline("met"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cell = F.greatest("block", "other") * F.col("blocks") + F.least("block", "other")
    cells = placed.select("*", other).withColumn("cell", cell).withColumn("across", F.col("block") != F.col("other"))
    # a block meets itself in its own cell and each other block in one more
    order = [*bucket, "cell"]
    cells = cells.select("id", "copies", "embedding", "keys", "block", "across", *order).repartition(*order).sortWithinPartitions(*order)
    found = stages.keep("found", cells.mapInArrow(_links(similarity), "id long, links long, linked long"))

    components = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")), stages, "components")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        hashed.select(*same, "id", "copies")
        .join(links, "id", "left")
        .join(components, "id", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    own = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(rows.join(known, same).select(F.col("id").alias("vec_id"), "n_links", "component_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (F.col("vec_id") == own).alias("kept"))
    )
