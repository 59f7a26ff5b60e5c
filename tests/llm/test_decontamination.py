from pyspark.sql import functions as F
from rows import LONG, TEXTS, documents, words

from complaintlake.llm import decontamination
from complaintlake.llm.decontamination import contamination, without_benchmark_words, without_contaminated

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho"
ITEMS = [(1, ITEM), (2, "Short item, here"), (3, None), (4, ""), (5, " ".join(LONG.split()[100:140])), (12, ITEM), (6, "single"), (7, "one two")]
DOCS = TEXTS + [
    "x " + ITEM.upper() + " y",
    "alpha " * 5 + " ".join(ITEM.split()[2:15]),
    " ".join(ITEM.split()[:12]) + " mu2",
    "a short, item: here. SHORT ITEM HERE here",
    "filler " * 400 + ITEM,
    "single one two single",
]


def _expected(text):
    doc, hit, items = words(text), set(), set()
    for item_id, item in ITEMS:
        item_words = words(item)
        size = min(13, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == item_words[i : i + size]:
                    hit.update(range(j, j + size))
                    items.add(str(item_id))
    return len(doc), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(doc)


def test_hits_equal_those_of_comparing_every_window(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r.doc_id: r for r in contamination(documents(spark, DOCS), benchmark).collect()}
    assert len(got) == len(DOCS)
    for i, text in enumerate(DOCS):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == _expected(text), i


def test_a_benchmark_too_large_to_broadcast_gives_the_same_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(documents(spark, DOCS), benchmark).collect()}
    assert got == {i: _expected(text) for i, text in enumerate(DOCS)}


def test_rows_with_null_or_repeated_ids_keep_their_own_hits(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, [ITEM, "clean", ITEM + " end", "also clean"]).withColumn("doc_id", F.expr("case when doc_id > 1 then null else 7 end"))
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination(docs, benchmark).collect())
    assert got == [(0, 2, 0), (0, 18, 17), (7, 1, 0), (7, 17, 17)]
    left = sorted(r.text.strip() for r in without_benchmark_words(docs, benchmark).collect())  # spaces between words stay
    assert left == ["", "also clean", "clean", "end"]


def test_removing_documents_or_passages(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, DOCS)
    kept = {r.doc_id: r for r in without_contaminated(docs, benchmark).collect()}
    assert set(kept) == {i for i, t in enumerate(DOCS) if not _expected(t)[3]}
    cut = without_benchmark_words(docs, benchmark)
    assert cut.columns == docs.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[len(TEXTS)].split() == ["x", "y"]
    assert texts[0] is None and texts[4] == TEXTS[4]


def test_an_empty_benchmark_finds_nothing(spark):
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert contamination(documents(spark), benchmark).filter("n_hit > 0 or contaminated").count() == 0
    assert contamination(documents(spark, []), benchmark).count() == 0
