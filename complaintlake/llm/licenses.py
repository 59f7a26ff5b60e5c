"""Find licence notices in documents by a positional index of rare words.

Every notice has a key phrase that must stand in a document word for word. The phrase's rarest
words by inverse document frequency are its postings, each with its place in the phrase. Of a
document the rarest licence words are looked up, as many as the notices need that it may hold. Each
occurrence of a posting's word tells where the phrase would begin; the beginnings on which all
postings of a notice agree are then compared with the phrase word by word. A phrase that stands in
a document shows all of its postings, so none is missed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.license_notices import NOTICES, PHRASES
from complaintlake.llm.staging import Stages
from complaintlake.llm.words import word_array

POSTINGS = 3  # rare words of a notice that must agree on its place


@dataclass(frozen=True)
class Notice:
    """A licence notice: its key phrase and whole text as words; ``base`` if the phrase alone names the licence."""

    label: str
    key: list[str]
    text: list[str]
    base: bool


def _words(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text.lower())


def known_notices() -> list[Notice]:
    """All notices that the scan knows."""
    phrases = [Notice(label, _words(phrase), _words(phrase), True) for phrase, label in PHRASES.items()]
    return phrases + [Notice(label, _words(key), _words(text), False) for label, key, text in NOTICES]


def _array(values: list) -> Column:
    return F.array(*map(F.lit, values))


def _starts(notice: Notice, idf: dict[str, float], found: Column, words: Column) -> Column:
    """Where the notice's key phrase begins, from the places ``found`` of the document's rare words."""
    rarest = sorted(range(len(notice.key)), key=lambda i: (-idf[notice.key[i]], i))[:POSTINGS]
    agreed = None
    for place in rarest:
        hits = F.filter(found, lambda hit: (hit["word"] == notice.key[place]) & (hit["at"] >= place))
        begins = F.transform(hits, lambda hit: hit["at"] - place)
        agreed = begins if agreed is None else F.array_intersect(agreed, begins)
    return F.filter(agreed, lambda at: F.slice(words, at + 1, F.lit(len(notice.key))) == _array(notice.key))


def _match(notice: Notice, words: Column, at: Column) -> Column:
    """Share of the notice's distinct words that stand where its text would be."""
    if notice.base:
        return F.lit(1.0)
    before = next(i for i in range(len(notice.text)) if notice.text[i : i + len(notice.key)] == notice.key)
    first = F.greatest(at - before, F.lit(0))
    there = F.array_intersect(F.slice(words, first + 1, at - first + len(notice.text) - before), _array(notice.text))
    return F.size(there) / len(set(notice.text))


def _places(notice: Notice, idf: dict[str, float], found: Column, words: Column) -> Column:
    """All places where the notice stands, with what is there."""

    def place(at: Column) -> Column:
        named = [F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base")]
        return F.struct(at.cast("long").alias("at"), *named, _match(notice, words, at).alias("match"))

    return F.transform(_starts(notice, idf, found, words), place)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The licence notices of every document.

    Returns a row for every row of ``docs``, also when ids are null or repeated: ``id_column``,
    ``n_words``, ``n_base`` (places of the phrases in ``PHRASES``), ``first_word`` and ``last_word`` (their
    smallest and largest start, words counted from 0; null without any), ``base_labels``, ``labels``
    (those of all notices; both distinct, sorted, joined by commas), ``score`` (the best match of any
    notice found, 0 without one) and ``places``: ``at``, ``label``, ``base`` and ``match`` of every notice
    found. Null and empty texts have no words and no labels. Extra columns are ignored.
    """
    notices = known_notices()
    vocabulary = sorted({w for n in notices for w in n.key})
    words = docs.select(id_column, word_array(F.col("text")).alias("words"))
    known = words.select("*", F.array_intersect("words", _array(vocabulary)).alias("known"))
    # a document can hold a notice only if it has all words of its key phrase
    complete = [F.when(F.size(F.array_except(_array(n.key), "known")) == 0, i) for i, n in enumerate(notices)]
    possible = known.select(id_column, F.size("words").cast("long").alias("n_words"), "known", "words", F.array_compact(F.array(*complete)).alias("possible"))
    needed = F.when(F.size("possible") > 0, F.col("words")).alias("words")
    scanned = Stages(docs.sparkSession, "licenses").keep("scanned", possible.select(id_column, "n_words", "known", "possible", needed))

    total = scanned.count()
    seen = scanned.select(F.explode("known").alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in seen.collect()}  # at most one row for each word of the key phrases
    idf = {w: math.log((total + 1) / (frequency.get(w, 0) + 1)) for w in vocabulary}

    # the document's licence words, down to the most frequent posting of the notices it may hold
    least_idf = [sorted((idf[w] for w in n.key), reverse=True)[:POSTINGS][-1] for n in notices]
    cutoff = F.array_min(F.transform("possible", lambda i: F.get(_array(least_idf), i)))
    rarity = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair))
    looked_up = scanned.withColumn("cutoff", cutoff).withColumn("rare", F.filter("known", lambda w: F.try_element_at(rarity, w) >= F.col("cutoff")))
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    found = looked_up.withColumn("found", F.filter(numbered, lambda hit: F.array_contains("rare", hit["word"])))

    none = F.array().cast("array<struct<at:bigint,label:string,base:boolean,match:double>>")
    here = [_places(n, idf, F.col("found"), F.col("words")) for n in notices]
    places = [F.when(F.array_contains("possible", i), p).otherwise(none) for i, p in enumerate(here)]
    listed = found.select(id_column, "n_words", F.array_sort(F.concat(*places)).alias("places"))
    base = F.filter("places", lambda p: p["base"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return listed.select(
        id_column,
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["at"]).alias("first_word"),
        F.array_max(base["at"]).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["match"]), F.lit(0.0)).alias("score"),
        "places",
    )
