"""Audit how five document filters act on each other, in every order in which they can run.

Four filters look at one text alone; the fifth finds texts that an earlier document has too. For it,
radix tries hold the whole texts, with the smallest id of each text where it ends. Tries over single
batches come first, so that of many copies few are moved. The other texts are dealt to ranges, which
are bounded by the shortest prefixes that tell the texts of a sample apart; tries over a range then
find the remaining copies. What a document fails is a short string of letters, and counting these
strings is all that the orders need.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import permutations
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
SYMBOLS, CAPITALS = b"#$%&*|", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

RANGES_PER_PARTITION, SAMPLES_PER_RANGE = 4, 8
HEAD = 1_000  # bytes of a sampled text; texts that agree in all of them are told apart by checksum
BLOCK = 1 << 24  # bytes of text that one trie holds
_NO_ID = float("inf")


class _Node:
    """The end of one or more texts' common part; ``least`` is the smallest id of the texts that end here."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label, self.children, self.least = label, {}, _NO_ID


def _agreement(label: bytes, data: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``data`` from ``at`` on."""
    if data.startswith(label, at):
        return len(label)
    low, high = 0, 1
    while data.startswith(label[low:high], at + low):
        low, high = high, 2 * high
    high = min(high, len(label))
    while high - low > 1:  # the first difference lies in label[low:high]
        middle = (low + high) // 2
        if data.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


def _insert(root: _Node, data: bytes, number: float) -> _Node:
    """Add a text with its id and return the node where it ends."""
    node, at = root, 0
    while at < len(data):
        child = node.children.get(data[at])
        if child is None:
            child = node.children[data[at]] = _Node(data[at:])
        shared = _agreement(child.label, data, at)
        if shared < len(child.label):
            upper = node.children[data[at]] = _Node(child.label[:shared])
            child.label = child.label[shared:]
            upper.children[child.label[0]] = child
            child = upper
        node, at = child, at + shared
    node.least = min(node.least, number)
    return node


def failed_alone(text: str) -> str:
    """The letters of the filters that a text fails whatever other documents say."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    return "".join(
        letter
        for letter, fails in zip(
            FILTERS,
            (
                len(words) < LEAST_WORDS,
                100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
                100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text),
                len(data.translate(None, SYMBOLS)) < len(data),
            ),
        )
        if fails
    )


def _range_bounds(texts: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    """Bounds that deal texts to about equal ranges: a prefix, and a checksum where texts agree in their heads."""
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(texts.count(), 1))
    picked = texts.sample(share, seed=1).select(F.substring(F.col("text").cast("binary"), 1, HEAD), F.crc32("text"))
    sample = sorted({(bytes(head), crc) for head, crc in picked.collect()})
    bounds = []
    for i in range(1, ranges):
        place = i * len(sample) // ranges
        if place:
            (before, _), (head, crc) = sample[place - 1 : place + 1]
            bounds.append((head, crc) if head == before else (head[: len(commonprefix([before, head])) + 1], -1))
    return sorted(set(bounds))


def _check_texts(bounds: list[tuple[bytes, int]]) -> Callable:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [_NO_ID if n is None else n for n in batch["id"].to_pylist()]
            root, ends, fails, ranges = _Node(b""), [], [], []
            for number, value in zip(numbers, batch["text"]):
                text = value.as_py()
                data = text.encode()
                ends.append(_insert(root, data, number))
                fails.append(failed_alone(text))
                ranges.append(bisect_right(bounds, (data[:HEAD], zlib.crc32(data))))
            copies = [number > end.least for number, end in zip(numbers, ends)]
            # a known copy needs no text any more and may go anywhere
            ranges = [i % (len(bounds) + 1) if copy else r for i, (copy, r) in enumerate(zip(copies, ranges))]
            fails = [f + "E" if copy else f for copy, f in zip(copies, fails)]
            open_texts = pc.if_else(pa.array(copies, pa.bool_()), pa.scalar(None, batch["text"].type), batch["text"])
            columns = [batch["id"], batch["part"], pa.array(fails, pa.string()), pa.array(ranges, pa.int32()), open_texts]
            yield pa.record_batch(columns, ["id", "part", "fails", "range", "text"])

    return check


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete ``fails`` of rows sorted by text and id."""
    root, size, last = _Node(b""), 0, None
    for batch in batches:
        fails = batch["fails"].to_pylist()
        for i, (number, value) in enumerate(zip(batch["id"].to_pylist(), batch["text"])):
            if not value.is_valid:
                continue
            data = value.as_buffer().to_pybytes()
            number = _NO_ID if number is None else number
            if data != last and size > BLOCK:
                root, size = _Node(b""), 0
            size += len(data) if data != last else 0
            last = data
            if number > _insert(root, data, number).least:
                fails[i] += "E"
        yield pa.record_batch([batch["id"], batch["part"], pa.array(fails, pa.string())], ["id", "part", "fails"])


def filter_failures(docs: DataFrame, id_column: str = "doc_id", part_column: str = "lang") -> DataFrame:
    """Which filters each document fails, as ``id``, ``part`` and ``fails`` (letters of ``FILTERS``, in order).

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3 percent capitals A-Z. D: a
    character of ``#$%&*|``. E: a document with a smaller id has the same text. Words are what stands
    between ASCII white space. Null texts count as empty, a null part as the empty string. A null id is
    greater than all others, and equal ids are no copies of each other. Every row of ``docs`` gives one row.
    """
    text, part = F.coalesce("text", F.lit("")).alias("text"), F.coalesce(part_column, F.lit("")).alias("part")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), part, text)
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checked = texts.mapInArrow(_check_texts(_range_bounds(texts, ranges)), "id long, part string, fails string, range int, text string")
    sorted_texts = checked.repartition("range").sortWithinPartitions("text", F.col("id").asc_nulls_last())
    return sorted_texts.mapInArrow(_find_copies, "id long, part string, fails string")


def audit_filter_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each part of ``filter_failures``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1, null: unknown). Returns, for each
    ``part``, ``filter_order`` and ``step`` (from 1), documents that are left after it (``kept``), removed by
    it (``removed``), removed before although it would fail them too (``redundant``) or fail no other filter
    (``unique_fails``); among the removed those of good quality (``good_lost``) and toxic ones
    (``toxic_lost``); and the filter's removals summed over all orders (``shapley``).
    """
    one = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("long")).alias(name)
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(one("quality"), one("toxic"))
    counts = failures.join(known, "id", "left").groupBy("part", "fails")
    counts = counts.agg(F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = counts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own, before = F.substring("filter_order", F.col("step"), F.lit(1)), F.substring("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.withColumn("fails_it", F.contains("fails", own))
    steps = steps.withColumn("removed_before", F.call_function("translate", F.col("fails"), before, F.lit("")) != F.col("fails"))
    removed = F.col("fails_it") & ~F.col("removed_before")
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    # of k filters that a document fails, each comes first in an equal share of the orders
    share = F.lit(len(list(permutations(FILTERS)))) / F.length("fails")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails_it") & ~F.col("removed_before")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails_it") & F.col("removed_before")).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(F.col("fails_it"), F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )
