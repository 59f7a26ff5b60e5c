import numpy as np
import pytest

from complaintlake.llm import codebooks
from complaintlake.llm.codebooks import fit_codes, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _table(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [None if x is None else float(x) for x in v], i % 3 or None, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def _expected(vectors):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64)
    parts = whole.reshape(len(whole), 4, -1).transpose(1, 0, 2)
    books = parts[:, :256].copy()
    for turn in range(5):
        apart = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part in range(4) if turn < 4 else ():
            for entry in range(books.shape[1]):
                members = parts[part][codes[part] == entry]
                if len(members):
                    books[part, entry] = members.sum(axis=0) // len(members)
    return codes.T, apart.min(axis=2).sum(axis=0), books


def test_codes_equal_those_of_comparing_all_entries(spark):
    random = np.random.default_rng(5)
    middles = random.normal(size=(20, 16))
    vectors = middles[random.integers(0, 20, 900)] + random.normal(scale=0.2, size=(900, 16))
    vectors[300:360] = vectors[0]  # equal vectors and, in the first codebooks, equal entries
    vectors[5:20] = vectors[1]
    vectors = np.round(vectors, 1)  # many equal distances
    coded, books = fit_codes(_table(spark, vectors.tolist()).repartition(5))
    codes, errors, expected_books = _expected(vectors)
    got = {r.id: (list(r.code), r.error) for r in coded.collect()}
    assert got == {i: (codes[i].tolist(), errors[i]) for i in range(len(vectors))}
    assert (books == expected_books).all()
    totals = {r.id: r.label_error for r in with_label_errors(coded).collect()}
    assert totals == {i: errors[i % 3 :: 3].sum() for i in range(len(vectors))}


def test_unusable_vectors_are_left_out(spark):
    vectors = [[0.5] * 8, None, [0.5] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [0.5] * 4, [], [-0.0001] * 8]
    coded, books = fit_codes(_table(spark, vectors))
    assert {r.id: (r.code, r.error) for r in coded.collect()} == {0: (bytes(4), 0), 7: (bytes([1] * 4), 0)}
    assert books.shape == (4, 2, 2) and books.min() == -1
    with pytest.raises(Exception, match="too large"):
        fit_codes(_table(spark, [[1e9] * 8]))


def test_an_empty_table_gives_no_rows(spark):
    coded, books = fit_codes(_table(spark, []))
    assert coded.count() == 0 and not books.size


def test_parts_in_the_stable_core_keep_their_entry():
    balls = codebooks.Balls(np.array([[0, 0], [100, 0], [0, 100]]))
    codes, errors = balls.assign(np.array([[10, 0], [60, 0], [50, 0]]), np.zeros(3, np.int64))
    assert codes.tolist() == [0, 1, 0] and errors.tolist() == [100, 1600, 2500]
