"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are found by ball k-means. All parts that were last assigned to an entry form its ball.
Only an entry at most twice as far from the ball's own entry as a part is can be nearer to that part.
So the ball's radius names the entries that can matter to it at all; parts in the stable core have no
other candidate and skip the search; the rest lie in rings, each with its own number of neighbour
entries to compare. Distances are whole numbers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.staging import Stages

PARTS, ENTRIES, TURNS = 4, 256, 4
SCALE = 1024  # components are compared as floor(SCALE * x)
LARGEST = 1 << 22  # of a scaled component; squared distances then stay exact in double precision
RING = 512  # parts of a ball that are compared at once


class Balls:
    """One part's codebook with the distances between its entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(float)
        self.squares = (self.entries**2).sum(axis=1)
        between = self.squares[:, None] - 2 * self.entries @ self.entries.T + self.squares
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.neighbours, axis=1)

    def assign(self, parts: np.ndarray, balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (ties: the lower index) and the squared distance to it."""
        parts, codes = parts.astype(float), balls.copy()
        errors = ((parts - self.entries[balls]) ** 2).sum(axis=1)
        order = np.argsort(balls, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(balls[order])) + 1) if len(order) else ():
            ball = balls[members[0]]
            reach = np.searchsorted(self.between[ball], 4 * errors[members], side="right")
            outside = np.flatnonzero(reach > 1)  # the others form the stable core
            outside = outside[np.argsort(reach[outside], kind="stable")]
            for start in range(0, len(outside), RING):
                ring = outside[start : start + RING]
                near = np.sort(self.neighbours[ball, : reach[ring[-1]]])
                rows = parts[members[ring]]
                found = (rows**2).sum(axis=1)[:, None] - 2 * rows @ self.entries[near].T + self.squares[near]
                codes[members[ring]], errors[members[ring]] = near[found.argmin(axis=1)], found.min(axis=1)
        return codes, errors.astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assigned(books: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(book) for book in books]
        for batch in batches:
            vectors = _matrix(batch["vector"], books.shape[0] * books.shape[2])
            parts = np.split(vectors, len(books), axis=1)
            before = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, len(books))
            found = [b.assign(p, c.astype(np.int64)) for b, p, c in zip(balls, parts, before.T)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            columns = [batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))]
            yield pa.record_batch(columns, _NAMES)

    return assign


_NAMES = ["id", "label", "vector", "code", "error"]


def _entry_sums(shape: tuple[int, int, int]) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each entry that the task's parts are assigned to."""
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, shape[0])
            for part, rows in enumerate(np.split(_matrix(batch["vector"], shape[0] * shape[2]), shape[0], axis=1)):
                np.add.at(sums[part], codes[:, part], rows)
                counts[part] += np.bincount(codes[:, part], minlength=shape[1])
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, ["part", "entry", "n", "sums"])

    return add


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the middle of its parts, rounded down; unused ones stay."""
    sums = state.select("vector", "code").mapInArrow(_entry_sums(books.shape), "part long, entry long, n long, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])))
    books = books.copy()
    for part, entry, n, *total in totals.collect():  # at most one row for each entry
        books[part, entry] = [t // n for t in total]
    return books


def fit_codes(vectors: DataFrame, id_column: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Compress ``embedding`` of every row; returns the coded rows and the codebooks.

    Rows have ``id``, ``label`` (null where there is none), ``code`` (a byte for each part) and ``error`` (squared distance to the
    entries, summed over parts). The codebooks, an array of (part, entry, component), start as the parts
    of the rows with the smallest ids. Rows are left out if their vector is null, has null or non-finite
    components or another length than that of the smallest id. A null id counts as the greatest; rows
    with equal ids are coded each. Lengths must divide by ``PARTS``, and scaled components stay below
    ``LARGEST``; other input raises an error. An empty table gives no rows and empty codebooks.
    """
    stages = Stages(vectors.sparkSession, "codebooks")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(x.cast("double") * SCALE)
    small = F.forall("embedding", lambda x: F.abs(x) < LARGEST // SCALE)
    whole = F.when(small, F.transform("embedding", scaled)).otherwise(F.raise_error(F.lit("a component is too large to be coded")))
    rows = vectors.filter(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    rows = rows.select(F.col(id_column).alias("id"), "label", whole.alias("vector"))
    first = [r.vector for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    width = len(first[0]) if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    first = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, PARTS, width // PARTS)
    books = np.ascontiguousarray(first.transpose(1, 0, 2))

    start = F.lit(bytes(PARTS))
    state = rows.filter(F.size("vector") == width).select("*", start.alias("code"))
    for turn in range(TURNS + 1):
        state = state.mapInArrow(_assigned(books), f"id long, label {dict(rows.dtypes)['label']}, vector array<long>, code binary, error long")
        state = stages.keep(f"turn-{turn}", state)
        if turn:
            stages.drop(f"turn-{turn - 1}")
        if turn < TURNS and books.size:
            books = _moved(state, books)
    return state.drop("vector"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of equal label; null labels count as equal."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
