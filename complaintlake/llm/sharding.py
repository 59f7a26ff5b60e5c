"""Deal documents into shards of nearly equal size, with copies of a text kept together.

The atomic groups are the sets of equal texts. They are ordered by size, largest first, and
the order is cut into contiguous shards so that the largest shard is as small as possible: a
binary search finds the smallest capacity with which a greedy pass needs no more shards than
wanted. Groups of equal size are interchangeable, so the search needs only the number of groups
of each size. There are fewer than sqrt(2 x total bytes) different sizes, which bounds what
reaches the driver; the documents never do.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.numbering import number_rows
from complaintlake.llm.staging import Stages

RECORD_OVERHEAD = 8


class _Order:
    """Groups in order of falling size, as (size, number of groups) pairs."""

    def __init__(self, counts: dict[int, int]):
        self.sizes = sorted(counts, reverse=True)
        self.numbers = [counts[s] for s in self.sizes]
        self.ends = list(accumulate(s * n for s, n in zip(self.sizes, self.numbers)))
        self.total = self.ends[-1] if self.ends else 0

    def place(self, end: int) -> tuple[int, int]:
        """The last cut that leaves at most ``end`` bytes before it: (index of the size, groups of it before the cut)."""
        i = bisect_right(self.ends, end)
        if i == len(self.ends):
            return i, 0
        return i, (end - (self.ends[i - 1] if i else 0)) // self.sizes[i]

    def before(self, cut: tuple[int, int]) -> int:
        i, n = cut
        return (self.ends[i - 1] if i else 0) + (n * self.sizes[i] if n else 0)

    def next_size(self, at: int) -> int:
        i = bisect_right(self.ends, at)
        return self.sizes[i] if i < len(self.sizes) else 0

    def fits(self, at: int, capacity: int, shards: int) -> bool:
        """Whether a greedy pass from byte ``at`` needs at most ``shards`` shards of ``capacity``."""
        for _ in range(shards):
            if at >= self.total:
                return True
            if self.next_size(at) > capacity:
                return False
            at = self.before(self.place(at + capacity))
        return at >= self.total


def plan_cuts(counts: dict[int, int], shards: int) -> list[tuple[int, int]]:
    """Where shards 1, 2, ... begin: (group size, groups of that size that stay before the cut).

    ``counts`` holds the number of groups of each size. The largest shard is as small as the order
    allows; within that, each shard ends as near to an equal share of the rest as it can.
    """
    order, cuts, at = _Order(counts), [], 0
    for left in range(shards, 1, -1):
        rest = order.total - at
        if rest <= 0:
            break
        low, high = max(order.next_size(at), -(-rest // left)), rest
        while low < high:
            middle = (low + high) // 2
            if order.fits(at, middle, left):
                high = middle
            else:
                low = middle + 1
        share = order.before(order.place(at + max(-(-rest // left), order.next_size(at))))
        end = share if order.fits(share, low, left - 1) else order.before(order.place(at + low))
        i, n = order.place(end)
        if i == len(order.sizes):
            break
        cuts.append((order.sizes[i], n))
        at = end
    return cuts


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Assign every document a shard and a gapless slot in it.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text plus 8 for its record header),
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0). A null text counts as
    empty. Equal texts always share a shard; a group larger than an equal share has a shard to itself.
    With fewer groups than shards, the last shards are empty. An empty table gives an empty result.
    """
    stages = Stages(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column),
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_text_a"),
        F.xxhash64(F.lit(1), text).alias("_text_b"),
    )
    rows = stages.keep("rows", rows)
    group = ["_text_a", "_text_b", "size"]
    groups = rows.groupBy(*group).agg(F.count("*").alias("_copies"))
    groups = stages.keep("groups", groups.select(*group, (F.col("size") * F.col("_copies")).alias("_group_size")))

    counts = {r["_group_size"]: r["count"] for r in groups.groupBy("_group_size").count().collect()}
    cuts = plan_cuts(counts, shards)
    # only groups of a size that a cut divides need a rank among their equals
    divided = {size for size, before in cuts if before}
    ranked = number_rows(
        groups.filter(F.col("_group_size").isin(*divided)), ["_group_size"], ["_text_a", "_text_b"], sum(counts.values()), "_rank"
    )
    whole = groups.filter(~F.col("_group_size").isin(*divided)).withColumn("_rank", F.lit(0).cast("long"))
    shard = F.lit(0)
    for size, before in cuts:
        after_cut = (F.col("_group_size") < size) | ((F.col("_group_size") == size) & (F.col("_rank") >= before))
        shard = shard + after_cut.cast("int")
    placed = ranked.unionByName(whole).select(*group, shard.alias("shard"))

    assigned = stages.keep("assigned", rows.join(placed, group).drop("_text_a", "_text_b"))
    return number_rows(assigned, ["shard"], [id_column], sum(counts.values()), "slot").select(
        id_column, "size", "text_crc32", "shard", "slot"
    )
