import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import TEXTS, documents

from complaintlake.llm import repeats
from complaintlake.llm.repeats import without_repeats


def _expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = {}
    for n, d in enumerate(data):
        covered = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        runs = sum(1 for i in range(len(d)) if covered[i] and not (i and covered[i - 1]))
        out[n] = (len(d), sum(covered), runs, bytes(b for b, c in zip(d, covered) if not c))
    return out


@pytest.mark.parametrize("common", [repeats.COMMON, 3, 0])
def test_removed_bytes_equal_those_of_comparing_all_windows(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    pick = random.Random(9)
    text = lambda n: "".join(pick.choice("abcdefghé ") for _ in range(n))
    passages = [text(n) for n in (190, 199, 200, 201, 260, 400, 900)]
    mixed = [text(pick.randrange(300)) + pick.choice(passages)[pick.randrange(40) :] + text(pick.randrange(300)) for _ in range(60)]
    texts = TEXTS + passages + mixed + [passages[4] + passages[4], "ab" * 300, "ab" * 101, "z" * 200, "y" * 201]
    got = without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == _expected(texts)


def test_rows_with_null_or_repeated_ids_are_all_returned(spark):
    texts = ["a text that stands once", "passage " * 50, "passage " * 50, "x" * 150]
    docs = documents(spark, texts).withColumn("doc_id", F.expr("case when doc_id < 2 then null else 7 end"))
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(docs).collect())
    assert got == [(0, 23, 0), (0, 400, 400), (7, 150, 0), (7, 400, 400)]


def test_an_empty_table_gives_no_rows(spark):
    assert without_repeats(documents(spark, [])).count() == 0
