"""Remove every passage of 200 bytes or more that stands in the corpus more than once.

A full suffix array of the corpus would be many times its size, so this one holds only suffixes
that begin at anchors. Among the overlapping runs of ``GRAM`` bytes inside a window of 200 bytes the
one with the smallest hash is the window's anchor. Equal windows have the same anchor at the same
place, so no repeat is missed. The suffixes of an anchor are sorted, their common prefixes form a
tree of intervals, and a scan with a stack visits each interval once. Within an interval the bytes
left of the anchor are compared too: occurrences that extend to the same bytes on the left form one
maximal repeat, and all of its occurrences are reported.

One task scans all suffixes of an anchor. An anchor with more than ``COMMON`` different surroundings,
such as one inside a sentence that stands on every page, is therefore not scanned: each of its windows
is hashed, and the hashes are counted, which needs no task to hold them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.numbering import with_row_ids
from complaintlake.llm.staging import Stages

WINDOW, GRAM = 200, 48
WIDTH = WINDOW - GRAM + 1  # places an anchor can have in a window
COMMON = 10_000  # different surroundings of an anchor that one task may scan
BLOCK = 1 << 18  # window starts handled at once, so that a very long text takes no more memory

_random = np.random.default_rng(7)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(BLOCK + WINDOW + 1, _BASE, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(BLOCK + WINDOW + 1, pow(_BASE, -1, 2**64), np.uint64))
_PLACE = np.uint64((1 << 20) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each run of windows with one anchor: key, content, start, windows, anchor's distance from the start."""
    for begin in range(0, len(data) - WINDOW + 1, BLOCK):
        part = data[begin : begin + BLOCK + WINDOW - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[: len(part)])])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[: len(part) - GRAM + 1])
        smallest = (grams & ~_PLACE) | (_PLACE - np.arange(len(grams), dtype=np.uint64))
        width = 1
        while width < WIDTH:
            step = min(width, WIDTH - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        anchor = (_PLACE - (smallest & _PLACE)).astype(np.int64)
        cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        first, after = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]])
        place = anchor[first] - first
        content = (sums[after + WINDOW - 1] - sums[first]) * _INVERSES[first]
        content = _mixed(content + _mixed((after - first).astype(np.uint64) * np.uint64(1 << 20) + place.astype(np.uint64)))
        yield grams[anchor[first]].view(np.int64), content.view(np.int64), first + begin, after - first, place


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "key", "content", "start", "windows", "place"]
    for batch in batches:
        ids, found, size = batch["id"].to_pylist(), [], 0
        for i, text in enumerate(batch["text"]):
            for columns in _anchors(np.frombuffer((text.as_py() or "").encode(), np.uint8)):
                found.append((np.full(len(columns[0]), ids[i]), *columns))
                size += len(columns[0])
            if found and (size > 100_000 or i == len(ids) - 1):
                yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names)
                found, size = [], 0
        if found:
            yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names)


def _window_hashes(data: np.ndarray) -> list[int]:
    """A hash of every window of ``data``; equal windows have equal hashes wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[: len(data)])])
    return _mixed((sums[WINDOW:] - sums[:-WINDOW]) * _INVERSES[: len(data) - WINDOW + 1]).view(np.int64).tolist()


_LONG, _BINARY = pa.int64(), pa.binary()
_SUFFIX = pa.schema(
    [("key", _LONG), ("id", _LONG), ("anchor", _LONG), ("copies", _LONG), ("n_right", _LONG), ("n_left", _LONG)]
    + [("right", _BINARY), ("left", _BINARY), ("hashes", pa.list_(_LONG))]
)
_SUFFIXES = "key long, id long, anchor long, copies long, n_right long, n_left long, right binary, left binary, hashes array<long>"


def _cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes from each anchor on, and those before it from right to left, padded to full width.

    A common anchor gives the hashes of its windows instead.
    """

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SUFFIX)], schema=_SUFFIX)

    for batch in batches:
        rows = []
        for number, text, picked in zip(batch["id"].to_pylist(), batch["text"], batch["picked"]):
            data = text.as_py().encode()
            for p in picked.as_py():
                start, anchor, end = p["start"], p["start"] + p["place"], p["start"] + p["windows"] + WINDOW - 1
                right, left = data[anchor:end], data[start:anchor][::-1]
                if p["common"]:
                    context = None, None, _window_hashes(np.frombuffer(data[start:end], np.uint8))
                else:
                    context = right.ljust(WINDOW, b"\0"), left.ljust(WIDTH, b"\0"), None
                rows.append((p["key"], number, anchor, p["copies"], len(right), len(left), *context))
            if len(rows) > 20_000:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)


def _common(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the next."""
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))


def _intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The intervals of rows with a longer common prefix than their surroundings: (length, first, last)."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > length:
            value, first = stack.pop()
            yield value, first, i
        if not stack or stack[-1][0] < length:
            stack.append((length, first))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans (id, start, end) of repeats, from suffixes sorted by key and right context."""
    rest = None
    for batch in _with_end(batches):
        if batch is not None:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if rest is None or not len(rest):
            continue
        keys = rest["key"].to_numpy()
        whole = len(keys) if batch is None else int(np.flatnonzero(keys == keys[-1])[0])  # the last key may go on
        if whole:
            yield from _spans(rest.slice(0, whole))
            rest = rest.slice(whole)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    keys, ids, anchor, copies, n_right, n_left = (rows[c].to_numpy() for c in _SUFFIX.names[:6])
    right = np.frombuffer(b"".join(rows["right"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    left = np.frombuffer(b"".join(rows["left"].to_pylist()), np.uint8).reshape(-1, WIDTH)
    common = _common(right, n_right)
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    found = []
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        for length, first, last in _intervals(common[begin : end - 1].tolist()):
            members = np.arange(begin + first, begin + last + 1)
            if len(members) > 2:
                members = members[np.argsort(np.ascontiguousarray(left[members]).view(f"V{WIDTH}").ravel())]
            shared = _common(left[members], n_left[members])
            # the neighbours in this order share most on the left
            back = np.maximum(np.concatenate([[0], shared]), np.concatenate([shared, [0]]))
            repeated = (back + length >= WINDOW) & (copies[members] == 1)
            if repeated.any():
                who = members[repeated]
                found.append((ids[who], anchor[who] - back[repeated], anchor[who] + length))
    if found:
        yield pa.record_batch([np.concatenate(c) for c in zip(*found)], ["id", "start", "end"])


def _common_spans(suffixes: DataFrame, stages: Stages) -> DataFrame:
    """Spans (id, start, end) of windows of common anchors that stand at more than one place."""
    windows = suffixes.select("id", "copies", (F.col("anchor") - F.col("n_left")).alias("first"), F.posexplode("hashes").alias("n", "hash"))
    twice = stages.keep("twice", windows.groupBy("hash").count().filter("count > 1").select("hash"))
    start = F.col("first") + F.col("n")
    return windows.filter("copies = 1").join(twice, "hash").select("id", start.alias("start"), (start + WINDOW).alias("end"))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 512):
            part, rows = batch.slice(begin, 512), []
            for text, spans in zip(part["text"], part["spans"]):
                data, kept, reach, removed, runs = (text.as_py() or "").encode(), [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if start > reach or not runs:
                        kept.append(data[reach:start])
                        runs, removed, reach = runs + 1, removed + end - start, end
                    elif end > reach:
                        removed, reach = removed + end - reach, end
                rows.append((len(data), removed, runs, b"".join([*kept, data[reach:]])))
            columns = zip(*rows)
            yield pa.record_batch([part["id"], *map(pa.array, columns)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts anywhere else in ``text``.

    Texts are UTF-8 bytes; a match never crosses documents but may lie in one document twice, and
    all copies of a repeat are removed. Returns a row for every row of ``docs``, also when ids are null
    or repeated: ``id_column`` (whole numbers), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes. Null texts count as empty. Extra columns are ignored.
    """
    stages = Stages(docs.sparkSession, "repeats")
    rows = with_row_ids(docs.select(id_column, "text"), id_column)
    rows = rows.select(F.col("_row").cast("long").alias("id"), F.col(id_column).cast("long").alias("own_id"), "text")
    texts = rows.select("id", "text")
    anchors = texts.mapInArrow(_anchor_rows, "id long, key long, content long, start long, windows long, place long")
    anchors = stages.keep("anchors", anchors)
    # stored, so that both sides of the join are plain shuffles, of which Spark splits the hot keys
    repeated = stages.keep("repeated", anchors.groupBy("key").count().filter("count > 1").select("key"))
    shared = stages.keep("shared", anchors.join(repeated, "key"))
    stages.drop("anchors")

    # places with equal bytes around their anchor are one class, whose every window repeats
    place = F.struct("id", "start", "windows", "place")
    classes = shared.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    classes = stages.keep("classes", classes)
    copied = shared.join(classes.filter("copies > 1").select("key", "content"), ["key", "content"])
    copied = copied.select("id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    several = classes.groupBy("key").count().filter("count > 1").select("key", (F.col("count") > COMMON).alias("common"))
    several = stages.keep("several", several)
    picked = classes.join(several, "key").select("key", "copies", "common", "first.*")
    picked = picked.groupBy("id").agg(F.collect_list(F.struct("key", "start", "windows", "place", "copies", "common")).alias("picked"))
    suffixes = texts.join(picked, "id").mapInArrow(_cut_suffixes, _SUFFIXES)
    spans = copied
    if not several.filter("common").isEmpty():
        suffixes = stages.keep("suffixes", suffixes)
        spans = spans.unionByName(_common_spans(suffixes.filter("hashes is not null"), stages))
        suffixes = suffixes.filter("hashes is null")
    suffixes = suffixes.drop("hashes").repartition("key").sortWithinPartitions("key", "right")
    spans = suffixes.mapInArrow(_scan, "id long, start long, end long").unionByName(spans)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    found = rows.join(spans, "id", "left").select(F.col("own_id").alias("id"), "text", "spans")
    kept = found.mapInArrow(_removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_column)


def texts_without_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with repeats cut out of ``text``; every row and all other columns stay.

    A character of which a repeat holds only some bytes is cut out as a whole. Null texts stay null.
    """

    @F.arrow_udf("string")
    def readable(kept: pa.Array) -> pa.Array:
        return pa.array([None if k is None else k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())

    rows = with_row_ids(docs, id_column)
    kept = without_repeats(rows, "_row").filter("n_removed > 0").select("_row", readable(F.col("kept")).alias("_kept"))
    text = F.coalesce("_kept", F.col("text"))
    return rows.join(kept, "_row", "left").withColumn("text", text).select(*docs.columns)
