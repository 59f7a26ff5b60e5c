"""Find and remove benchmark passages in training documents.

Texts are compared as words with A-Z lower-cased. A benchmark window is 13 consecutive words of
an item; a shorter item is one window as a whole. Every window that occurs in a document holds a
run of a few words that begins at a multiple of a fixed step, so only those places of a document
are looked up in the hash set of the windows' runs, and each hit is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.numbering import with_row_ids
from complaintlake.llm.staging import Stages
from complaintlake.llm.words import word_array, word_count

WINDOW = 13
PROBE = 5
BROADCAST_BYTES = 256 << 20  # a larger hash set is joined by shuffling both sides


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``window`` (words) and ``items`` (the item_ids that hold it)."""
    words = benchmark.select("item_id", word_array(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    windows = words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, F.lit(WINDOW)).alias("window")
    )
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _probe(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.slice(words, at + 1, F.lit(length)))


def _places(last: Column, step: int, length: int) -> Column:
    """Every ``step``-th place up to ``last``, as place * 16 + length of the windows looked up there."""
    places = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)), lambda p: p * 16 + length)
    return F.when(last >= 0, places).otherwise(F.array().cast("array<int>"))


def _broadcast_bytes(probes: DataFrame) -> int:
    """Bytes that the rows of ``probes`` take in memory: fixed fields, and all words and item_ids."""
    words = F.octet_length(F.array_join("window", "")) + 16 * F.size("window")
    row = (words + 16 * F.size("items") + 120).cast("long")
    return probes.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every place of a document where a benchmark window occurs.

    Returns ``id_column``, ``at`` (first word, from 0), ``length`` (words) and ``items``.
    """
    windows = Stages(docs.sparkSession, "decontamination").keep("windows", benchmark_windows(benchmark))
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())  # 13 values at most
    texts = docs.select(id_column, word_array(F.col("text")).alias("words"))
    if not lengths:
        return texts.filter(F.lit(False)).select(
            id_column, F.lit(0).alias("at"), F.lit(0).alias("length"), F.array().cast("array<bigint>").alias("items")
        )
    probes, places = None, []
    for length in lengths:
        run = min(PROBE, length)
        step = length - run + 1
        inside = F.explode(F.sequence(F.lit(0), F.lit(step - 1))).alias("inside")
        keyed = windows.filter(F.size("window") == length).select("window", "items", inside)
        keyed = keyed.withColumn("key", _probe(F.col("window"), F.col("inside"), run)).withColumn("size", F.lit(length))
        probes = keyed if probes is None else probes.unionByName(keyed)
        places.append(_places(F.size("words") - run, step, length))
    if _broadcast_bytes(probes) <= BROADCAST_BYTES:
        probes = F.broadcast(probes)
    place, size = F.shiftright("code", 4), F.col("code").bitwiseAND(15)
    key = F.lit(None).cast("long")
    for length in lengths:
        key = F.when(size == length, _probe(F.col("words"), place, min(PROBE, length))).otherwise(key)
    looked_up = texts.select("*", F.explode(F.concat(*places)).alias("code")).select(
        id_column, "words", place.alias("place"), size.alias("size"), key.alias("key")
    )
    at = F.col("place") - F.col("inside")
    same = (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, F.col("size")) == F.col("window"))
    return looked_up.join(probes, ["key", "size"]).filter(same).select(id_column, at.alias("at"), F.col("size").alias("length"), "items")


def _covered(spans: Column) -> Column:
    """Number of words in the union of (at, length) spans sorted by their start."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("words"))

    def add(state: Column, span: Column) -> Column:
        end = span["at"] + span["length"]
        new = F.greatest(end - F.greatest(span["at"], state["reach"]), F.lit(0))
        return F.struct(F.greatest(end, state["reach"]).alias("reach"), (state["words"] + new).alias("words"))

    return F.aggregate(spans, start, add, lambda state: state["words"])


def _hit_words(rows: DataFrame, benchmark: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and what ``contamination`` tells of every row; ``_row`` tells the rows apart."""
    hits = benchmark_hits(rows, benchmark, "_row")
    found = hits.groupBy("_row").agg(
        F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items"),
    )
    counted = rows.select("_row", *columns, word_count(F.col("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long")
    return (
        counted.join(found, "_row", "left")
        .withColumn("n_hit", n_hit)
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .select("_row", *columns, "n_words", "n_hit", "spans", "items", "contaminated")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """For each document, the benchmark words it holds.

    Returns a row for every row of ``docs``, also when ids are null or repeated: ``id_column``,
    ``n_words``, ``n_hit`` (words inside an occurring window), ``spans`` (at, length), ``items`` (the
    item_ids, sorted as strings) and ``contaminated``: at least one word in twenty is hit. Null and
    empty texts have no words and are clean, as is every document when the benchmark has no words.
    Extra columns are ignored.
    """
    rows = with_row_ids(docs.select(id_column, "text"), id_column)
    return _hit_words(rows, benchmark, id_column).drop("_row")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns."""
    rows = with_row_ids(docs, id_column)
    bad = _hit_words(rows, benchmark).filter("contaminated").select("_row")
    return rows.join(bad, "_row", "left_anti").select(*docs.columns)


def without_benchmark_words(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """All documents, with the words of occurring benchmark windows cut out of ``text``.

    What stands between words stays. Documents without a hit keep their text byte for byte.
    """
    rows = with_row_ids(docs, id_column)
    found = _hit_words(rows, benchmark).filter("n_hit > 0")
    # number the words of the hit documents, drop the hit ones and put the rest together again
    piece = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1))
    pieces = rows.join(found.select("_row", "spans"), "_row").select("_row", "spans", F.posexplode(piece).alias("at", "piece"))
    is_word = F.col("piece").rlike(r"^[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    word = F.when(is_word, F.floor(F.col("at") / 2).cast("int"))
    hit = F.exists("spans", lambda s: (F.col("word") >= s["at"]) & (F.col("word") < s["at"] + s["length"]))
    kept = (
        pieces.withColumn("word", word)
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.when(F.coalesce(~hit, F.lit(True)), F.struct("at", "piece")))).alias("kept"))
        .select("_row", F.array_join(F.transform("kept", lambda k: k["piece"]), "").alias("_kept_text"))
    )
    text = F.coalesce("_kept_text", F.col("text"))
    return rows.join(kept, "_row", "left").withColumn("text", text).select(*docs.columns)
