"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, tables), where ``docs`` is what the stage before it kept, and
returns a DataFrame. Its result is stored and read again for the next stage, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm.bpe import encode_documents
from complaintlake.llm.decontamination import without_contaminated
from complaintlake.llm.jobs import quality_model
from complaintlake.llm.minhash import near_duplicates
from complaintlake.llm.numbering import with_row_ids
from complaintlake.llm.quality import score_quality
from complaintlake.llm.repeats import texts_without_repeats
from complaintlake.llm.staging import Stages


def accept_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return score_quality(docs, quality_model(spark, tables)).filter("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 percent or more.

    Every row is a document of its own, so of equal rows one stays, and rows without an id take part.
    """
    rows = with_row_ids(docs, "doc_id")
    kept = near_duplicates(rows, id_column="_row").filter("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that stand in the corpus more than once."""
    return texts_without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return without_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of every text, decode them again and fail if a text doesn't come back whole."""
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    lost = F.raise_error(F.lit("token ids don't decode to their text")).cast("array<int>")
    ids = F.when(whole, F.col("token_ids")).otherwise(lost)
    return encode_documents(docs).withColumn("token_ids", ids).drop("decoded")


STAGES = [
    ("quality classifier", accept_quality),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", decontaminate),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    stages, docs = Stages(spark, "corpus"), spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, apply) in enumerate(STAGES):
        docs = stages.keep(f"stage-{number}", apply(spark, docs, tables))
    return docs
