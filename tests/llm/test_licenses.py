from pyspark.sql import functions as F
from rows import TEXTS, documents, words

from complaintlake.llm.license_notices import NOTICES, PHRASES
from complaintlake.llm.licenses import scan_licenses

DOCS = TEXTS + [
    "Released under the MIT license. " * 3 + "under the under the mit license",
    "Redistribution and use in source and binary forms, with or without changes",
    "CC BY NC ND; cc-by-nc 4.0",
    "the license under mit version apache 2 nc by cc",
    "GNU General Public License",
    "mit",
]


def test_phrases_are_found_wherever_their_words_follow_each_other(spark):
    got = {r.doc_id: r for r in scan_licenses(documents(spark, DOCS)).collect()}
    assert len(got) == len(DOCS)
    for i, text in enumerate(DOCS):
        doc, places, labels = words(text), [], set()
        for phrase, label in PHRASES.items():
            key = phrase.split()
            found = [j for j in range(len(doc)) if doc[j : j + len(key)] == key]
            places += found
            labels |= {label} if found else set()
        row = got[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(doc), len(places), ",".join(sorted(labels))), i
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None)), i
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_add_labels(spark):
    got = [r.labels for r in scan_licenses(documents(spark, DOCS)).orderBy("doc_id").collect()][len(TEXTS) :]
    assert got[1] == "bsd" and got[4] == "gpl" and got[5] == ""


def test_every_notice_is_found_word_for_word_among_other_licence_words(spark):
    keys = {key: label for _, (label, key, _) in enumerate(NOTICES)} | PHRASES
    texts = [f"free software {text} license. {key} {text}" for _, key, text in NOTICES]
    texts += ["public license general gnu", "all rights; reserved all RIGHTS reserved", " ".join(keys) + " gnu general public"]
    for row in scan_licenses(documents(spark, texts)).collect():
        doc = words(texts[row.doc_id])
        expected = sorted((at, label) for key, label in keys.items() for at in range(len(doc)) if doc[at : at + len(key.split())] == key.split())
        assert sorted((p.at, p.label) for p in row.places) == expected
        assert row.doc_id >= len(NOTICES) or row.score > 0.8


def test_rows_with_null_or_repeated_ids_keep_their_own_notices(spark):
    texts = ["under the MIT license", "nothing", "CC BY-NC and CC BY-NC", "under the MIT license"]
    docs = documents(spark, texts).withColumn("doc_id", F.expr("case when doc_id > 1 then null else 7 end"))
    got = sorted((r.doc_id or 0, r.n_base, r.labels) for r in scan_licenses(docs).collect())
    assert got == [(0, 1, "mit"), (0, 2, "cc-by-nc"), (7, 0, ""), (7, 1, "mit")]


def test_an_empty_table_gives_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
