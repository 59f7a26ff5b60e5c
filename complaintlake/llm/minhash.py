"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Groups of its minima decide which documents meet in
a band; for all others only the low ``BITS`` bits of each minimum are kept, packed into 64-bit
integers. Counting equal places of two packed signatures estimates their similarity, corrected for
places that are equal by chance. Pairs that pass are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.components import connected_components
from complaintlake.llm.staging import Stages

BANDS, ROWS = 50, 7  # a pair at similarity 0.8 shares a band with probability 0.99999, one at 0.3 with 0.01
MINIMA, BITS = 352, 4  # minima fill whole 64-bit integers; the last ones are in no band
MARGIN = 0.13  # over five standard deviations of an estimate by MINIMA places at similarity 0.8
BLOCK = 500  # documents that are compared with each other at once

_random = np.random.default_rng(11)
_BYTES = _random.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_PLACES = _random.integers(0, 2**64, 1 << 16, np.uint64) | np.uint64(1)
_ORDER = _random.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ROW_MIX = _random.integers(0, 2**64, ROWS, np.uint64) | np.uint64(1)
# Each minimum has factors of its own. With steady steps between them one shingle would stay the smallest over many places.
_LOW, _HIGH = _random.integers(0, 2**32, (2, MINIMA, 1), np.uint32) | np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``words`` words.

    Words are what stands between spaces, tabs and line ends, with A-Z lower-cased. Fewer words
    than a shingle has form one shorter shingle; a text without words has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else data
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = data[inside]
    first = np.cumsum(inside)[starts] - 1  # where each word begins among the letters
    place = np.arange(len(letters)) - np.repeat(first, np.diff([*first, len(letters)]))
    hashes = _mixed(np.add.reduceat(_BYTES[letters] * _PLACES[place & 0xFFFF], first))
    size = min(words, len(hashes))
    shingles = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        shingles += hashes[i : len(hashes) - size + 1 + i] * _ORDER[i]
    return np.unique(_mixed(shingles))


def _minima(hashes: np.ndarray) -> np.ndarray:
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.full(MINIMA, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 1024):  # a very long text takes no more memory at once
        mixed = low[i : i + 1024] * _LOW
        mixed += high[i : i + 1024] * _HIGH
        found = np.minimum(found, mixed.min(axis=1))
    return found.astype(np.uint64)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low ``BITS`` bits of every minimum, side by side in 64-bit integers."""
    places = np.arange(0, 64, BITS, dtype=np.uint64)
    return ((minima & np.uint64(2**BITS - 1)).reshape(-1, 64 // BITS) << places).sum(axis=1, dtype=np.uint64).view(np.int64)


def _releasing(work: Callable) -> Callable:
    """``work`` on Arrow batches that ends by giving unused memory back.

    Spark keeps the Python process for later tasks, and Arrow would keep the memory of its largest batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def _signatures(words: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingle_hashes(text.as_py(), words)
                minima = _minima(hashes)
                bands = _mixed((minima[: BANDS * ROWS].reshape(BANDS, ROWS) * _ROW_MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                ends = [np.bitwise_xor.reduce(hashes), np.add.reduce(_mixed(hashes))]
                rows.append((len(hashes), *np.array(ends, np.uint64).view(np.int64).tolist(), _packed(minima), bands.view(np.int64)))
            n, a, b, packed, bands = zip(*rows) if rows else ([],) * 5
            longs = pa.list_(pa.int64())
            yield pa.record_batch(
                [batch["id"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(packed, longs), pa.array(bands, longs)],
                ["id", "n", "a", "b", "packed", "bands"],
            )

    return _releasing(sign)


def _sets(words: int) -> Callable:
    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sets = [shingle_hashes(t.as_py(), words).view(np.int64) for t in part["text"]]
                yield pa.record_batch([part["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return _releasing(hash_sets)


def _differing(a: Column, b: Column) -> Column:
    """Number of places that differ in two integers of packed minima."""
    x = folded = a.bitwiseXOR(b)
    for shift in range(1, BITS):
        folded = folded.bitwiseOR(F.shiftrightunsigned(x, shift))
    return F.bit_count(folded.bitwiseAND(F.lit(sum(1 << i for i in range(0, 64, BITS)))))


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity by two packed signatures, corrected for chance collisions of ``BITS`` bits."""
    # a loop, as the compiler leaves longer unrolled code uncompiled
    differing = F.aggregate(F.zip_with(a, b, _differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _similar_in_numpy(packed: np.ndarray, one: np.ndarray) -> np.ndarray:
    """``estimated_similarity`` of one signature to many."""
    x = folded = (packed ^ one).view(np.uint64)
    for shift in range(1, BITS):
        folded = folded | (x >> np.uint64(shift))
    differing = np.bitwise_count(folded & np.uint64(sum(1 << i for i in range(0, 64, BITS)))).sum(axis=1, dtype=int)
    chance = 2.0**-BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _missing_links(percent: int) -> Callable:
    """Links between the components of one cell's documents.

    ``delta`` holds the shingles that only one of the document and its group's leader has. Two
    documents differ in the shingles that are in only one of their deltas. A found link joins its
    components, so a cell gives fewer links than it has documents.
    """

    def compare(rows: pa.Table) -> pa.Table:
        ids, component, n, block = (rows[c].to_numpy() for c in ("id", "component", "n", "block"))
        packed = np.array(rows["packed"].to_pylist(), np.int64)
        deltas = rows["delta"].combine_chunks()
        ends = deltas.offsets.to_numpy()
        _, shingles = np.unique(deltas.values.to_numpy()[ends[0] : ends[-1]], return_inverse=True)
        ends, component = ends - ends[0], component.copy()
        across, present, links = len(np.unique(block)) > 1, np.zeros(len(shingles) + 1, bool), []
        for i in range(len(ids) - 1):
            others = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
            if across:  # pairs of one block are compared in the block's own cell
                others = others[block[others] != block[i]]
            others = others[_similar_in_numpy(packed[others], packed[i]) >= percent / 100 - MARGIN]
            if not len(others):
                continue
            own = shingles[ends[i] : ends[i + 1]]
            present[own] = True
            for j in others:
                if component[j] != component[i]:
                    shared = np.count_nonzero(present[shingles[ends[j] : ends[j + 1]]])
                    apart = len(own) + ends[j + 1] - ends[j] - 2 * shared
                    if 100 * (n[i] + n[j] - apart) >= percent * (n[i] + n[j] + apart):
                        links.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
            present[own] = False
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (the id is its ``component_id``). Documents with equal sets are one class,
    compared once. Texts without words, null ones too, link with nothing. Extra columns are ignored.

    Two passes find the links. The first compares every class with the leader of each band it is in, the
    one with the smallest id. The second takes the bands whose classes are still in different components
    and compares all classes that share a leader, block by block and by their differences from the
    leader. So a large group of copies never makes all its pairs, and no link between components is missed.
    """
    stages = Stages(docs.sparkSession, "minhash")
    texts = docs.select(F.col(id_column).alias("id"), "text")
    signed = texts.mapInArrow(_signatures(shingle_words), "id long, n long, a long, b long, packed array<long>, bands array<long>")
    signed = stages.keep("signed", signed)

    content = ["n", "a", "b"]
    classes = signed.filter("n > 0").groupBy(*content).agg(F.min("id").alias("class"))
    classes = stages.keep("classes", classes)
    alone = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    banded = alone.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last").select("band", "leader")
    shared = stages.keep("shared", banded.join(leaders, "band"))

    pairs = shared.filter("leader < id").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    packed = signed.select("id", "packed")
    pairs = pairs.join(packed.toDF("b", "packed_b"), "b").join(packed.toDF("a", "packed_a"), "a")
    close = estimated_similarity(F.col("packed_a"), F.col("packed_b")) >= percent / 100 - MARGIN
    links = _confirmed(stages, texts, signed, pairs.filter(close).select("a", "b"), shingle_words, percent)
    components = connected_components(links, stages, "first-components")

    placed = shared.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    groups = stages.keep("groups", placed.join(mixed, "band", "left_semi").select("leader", "id", "component").distinct())
    more = _links_in_groups(stages, texts, signed, groups, shingle_words, percent)
    components = connected_components(links.unionByName(more), stages, "components")

    known = classes.join(components.withColumnRenamed("id", "class"), "class", "left")
    known = known.select(*content, F.coalesce("component", "class").alias("component_id"))
    own = F.coalesce("component_id", "id")
    return signed.select("id", *content).join(known, content, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), own.alias("component_id"), (F.col("id") == own).alias("kept")
    )


def _kept_sets(stages: Stages, name: str, texts: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle sets of some documents, as (id, shingles)."""
    sets = texts.join(ids.distinct(), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, shingles array<long>")
    return stages.keep(name, sets)


def _links_in_groups(stages: Stages, texts: DataFrame, signed: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between different components of the documents that share a leader."""
    sets = _kept_sets(stages, "group-sets", texts, groups.select("id"), shingle_words)
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "leader").join(signed.select("id", "n", "packed"), "id").join(sets, "id")
    members = members.join(sets.toDF("leader", "leading"), "leader")
    delta = F.concat(F.array_except("shingles", "leading"), F.array_except("leading", "shingles")).alias("delta")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    members = members.select("leader", "id", "component", "n", "packed", delta, block, "blocks")
    # a block meets itself in its own cell and each other block in one more
    cells = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = cells.withColumn("cell", F.greatest("block", "other") * F.col("blocks") + F.least("block", "other"))
    found = cells.drop("other", "blocks").groupBy("leader", "cell").applyInArrow(_missing_links(percent), "a long, b long")
    links = stages.keep("group-links", found)
    stages.drop("group-sets")
    return links


def _confirmed(
    stages: Stages, texts: DataFrame, signed: DataFrame, pairs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough."""
    sizes = signed.select("id", "n")
    pairs = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    # the overlap is at most the smaller set, the union at least the larger one
    pairs = pairs.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = stages.keep("pairs", pairs)
    sets = _kept_sets(stages, "pair-sets", texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), shingle_words)
    both = F.size(F.array_intersect("set_a", "set_b"))
    links = (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both))
    )
    links = stages.keep("links", links.select("a", "b"))
    stages.drop("pair-sets")
    return links
