import zlib
from collections import Counter, defaultdict
from itertools import combinations

from rows import TEXTS, documents

from complaintlake.llm.sharding import plan_cuts, shard_documents


def _smallest_capacity(sizes, shards):
    best = sum(sizes)
    for cuts in combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1):
        ends = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])))
    return best


def _shard_sizes(counts, shards):
    sizes = [s for s in sorted(counts, reverse=True) for _ in range(counts[s])]
    starts = [sum(c for s, c in counts.items() if s > size) + before for size, before in plan_cuts(counts, shards)]
    ends = [0, *starts, len(sizes)]
    return sizes, [sum(sizes[a:b]) for a, b in zip(ends, ends[1:])]


def test_the_largest_shard_is_as_small_as_the_order_allows():
    for counts in ({5: 3, 4: 1, 2: 4}, {100: 1, 3: 5, 1: 2}, {7: 9}, {9: 1, 8: 1, 7: 1, 1: 6}, {1: 1}):
        for shards in (1, 2, 3, 4):
            sizes, made = _shard_sizes(counts, shards)
            assert sum(made) == sum(sizes) and len(made) <= shards
            assert max(made) == _smallest_capacity(sizes, shards), (counts, shards)


def test_every_document_gets_one_slot_and_copies_stay_together(spark):
    texts = TEXTS + [f"text number {i} " * (i % 7 + 1) for i in range(300)] + ["copy"] * 40
    got = shard_documents(documents(spark, texts), 6).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots, of_text = defaultdict(list), defaultdict(set)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        of_text[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    bytes_by_shard = Counter()
    for r in got:
        bytes_by_shard[r.shard] += r.size
    small = [bytes_by_shard[s] for s in sorted(bytes_by_shard)][-3:]
    assert max(small) - min(small) < 0.1 * max(small)


def test_an_empty_table_gives_no_rows(spark):
    assert shard_documents(documents(spark, []), 4).count() == 0
