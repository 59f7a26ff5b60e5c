"""The operators applied to whole tables; each job takes a SparkSession and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm.bpe import encode_documents
from complaintlake.llm.codebooks import codebook_digest, fit_codes, with_label_errors
from complaintlake.llm.decontamination import contamination
from complaintlake.llm.embeddings import near_duplicate_vectors
from complaintlake.llm.filters import audit_filter_orders, filter_failures
from complaintlake.llm.licenses import scan_licenses
from complaintlake.llm.minhash import near_duplicates
from complaintlake.llm.pages import extract_articles, fit_labeller
from complaintlake.llm.quality import NeighbourVote, fit_quality, score_quality
from complaintlake.llm.repeats import without_repeats
from complaintlake.llm.sharding import shard_documents
from complaintlake.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 24


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def shard_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of nearly equal bytes."""
    return shard_documents(_table(spark, tables, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document are passages of the benchmark, and of which items."""
    found = contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(_table(spark, tables, "documents")).drop("places")


def encode_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document and digests of its token ids and of the text they decode to."""
    encoded = encode_documents(_table(spark, tables, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of all embedding vectors with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, tables, "embeddings"), 0.98)


def link_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of all documents whose sets of four-word shingles overlap by 80 percent or more."""
    return near_duplicates(_table(spark, tables, "documents"), shingle_words=4, percent=80)


def remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat in the corpus."""
    kept = without_repeats(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables: str) -> NeighbourVote:
    """The quality model of the labelled documents, without those held out to measure it."""
    return fit_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels").filter(~_held_out()))


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    scored = score_quality(_table(spark, tables, "documents").select("doc_id", "text"), quality_model(spark, tables))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    pages = _table(spark, tables, "pages").select("page_id", "url", "html")
    articles = extract_articles(pages, fit_labeller(pages))
    return articles.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, by language."""
    return audit_filter_orders(filter_failures(_table(spark, tables, "documents")), _table(spark, tables, "labels"))


def compress_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Four-byte code of every embedding vector, with its error and that of all vectors of its label."""
    coded, books = fit_codes(_table(spark, tables, "embeddings"))
    return with_label_errors(coded).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )


def score_corpus_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, by a model that has seen none of the held-out documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.filter(~_held_out()), _table(spark, tables, "labels").filter(~_held_out()))
    return score_toxicity(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")
