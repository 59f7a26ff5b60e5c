import random
import re

from rows import TEXTS, documents

from complaintlake.llm import minhash
from complaintlake.llm.minhash import near_duplicates


def _set(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _expected(texts, size):
    sets = [_set(t, size) for t in texts]
    component = list(range(len(texts)))
    linked = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    links = [(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j])]
    for _ in texts:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def _near_copies():
    """Made-up documents: groups of copies with some words changed, in chains that drift apart."""
    pick = random.Random(3)
    texts = []
    for group in range(12):
        words = [f"g{group}w{pick.randrange(400)}" for _ in range(150)]
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(pick.randrange(6)):
                words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return texts


def test_components_equal_those_of_comparing_all_pairs(spark):
    texts = TEXTS + ["Two words", "two WORDS", "two\twords "] + _near_copies()
    for size in (4, 5):
        got = near_duplicates(documents(spark, texts), size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _expected(texts, size)


def test_no_pair_of_short_texts_at_the_threshold_is_lost(spark):
    # made-up pairs that share four of their five shingles
    pairs = [[f"p{i}w{j}" for j in range(9)] for i in range(5000)]
    texts = [" ".join(words[:size]) for words in pairs for size in (9, 8)]
    got = near_duplicates(documents(spark, texts)).filter("kept").collect()
    assert sorted(r.doc_id for r in got) == list(range(0, len(texts), 2))


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_the_python_process_gives_unused_memory_back_after_a_task(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(minhash.pa, "default_memory_pool", Pool)
    assert list(minhash._signatures(5)(iter([]))) == list(minhash._sets(5)(iter([]))) == []
    assert len(released) == 2
