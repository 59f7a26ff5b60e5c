import numpy as np
import pyarrow as pa
import pytest

from complaintlake.llm import embeddings
from complaintlake.llm.embeddings import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def _rows():
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 16))
    vectors = [base[i % 40] + random.normal(size=16) * [0.0, 0.02, 0.06, 0.12][i % 4] for i in range(400)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 3 if i % 11 else None, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], rows[1][1], rows[1][1]]
    return rows + [(1000 + i, v, 1, "y") for i, v in enumerate(odd)]


def _expected(rows, similarity):
    usable = {i: (k, np.array(v, float)) for i, v, k, _ in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links, component = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    for a, (label, x) in usable.items():
        for b, (other, y) in usable.items():
            if a != b and label == other and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= similarity:
                links[a].add(b)
    for _ in rows:
        component = {a: min([component[a], *(component[b] for b in links[a])]) for a in component}
    return {a: (len(links[a]), component[a], component[a] == a) for a in links}


def test_links_equal_those_of_comparing_all_pairs(spark):
    rows = _rows()
    expected = _expected(rows, 0.98)
    assert sum(n for n, _, _ in expected.values()) > 500
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected


def test_large_buckets_are_split_without_losing_a_pair(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 7)
    rows = _rows()
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _expected(rows, 0.98)


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1_000, 1_000_000])
def test_pairs_right_at_the_wanted_cosine_share_a_bucket_in_tables_of_any_size(size):
    random = np.random.default_rng(3)
    base, other = np.linalg.qr(random.normal(size=(2_000, 64, 2)))[0].transpose(2, 0, 1)
    near = 0.98 * base + np.sqrt(1 - 0.98**2) * other
    batches = [pa.record_batch([pa.array(v.tolist())], ["embedding"]) for v in (base, near, other)]
    keys = [np.array(b["keys"].to_pylist()) for b in embeddings._buckets(*embeddings._settings(size, 0.98))(iter(batches))]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert (keys[0] == keys[2]).any(axis=1).mean() < 0.02
