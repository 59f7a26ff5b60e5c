import corpus_pipeline
import pytest
from helpers import tables_dir
from pyspark.sql import functions as F


def test_stages_keep_the_documents_columns_and_end_with_token_ids(spark):
    tables = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = corpus_pipeline.run(spark, tables)
    assert got.columns == [*docs.columns, "token_ids"]
    assert 0.5 * docs.count() < got.count() < docs.count()
    assert got.filter("token_ids is null or n_chars <> length(text)").count() == 0


def test_repeated_rows_stay_once_and_rows_without_an_id_go_through_all_stages(spark):
    tables = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    whole = corpus_pipeline.run(spark, tables).join(docs.select("doc_id", "text"), ["doc_id", "text"])
    twice, *unnamed = [r.doc_id for r in whole.filter("n_chars > 300").orderBy(F.desc("doc_id")).limit(3).collect()]
    texts = {r.doc_id: r.text for r in docs.filter(F.col("doc_id").isin(twice, *unnamed)).collect()}

    own_id = F.when(~F.col("doc_id").isin(unnamed), F.col("doc_id"))
    got = docs.unionByName(docs.filter(F.col("doc_id") == twice)).withColumn("doc_id", own_id)
    for _, apply in corpus_pipeline.STAGES:
        got = apply(spark, got, tables).cache()
    found = got.filter((F.col("doc_id") == twice) | F.col("doc_id").isNull()).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(twice, texts[twice]), *((0, texts[i]) for i in unnamed)])


def test_contaminated_rows_without_an_id_are_dropped(spark):
    tables = tables_dir("sf0.001")
    passages = spark.read.parquet(f"{tables}/benchmark.parquet").filter("length(text) > 100").limit(2)
    docs = passages.select(F.lit(None).cast("long").alias("doc_id"), "text")
    clean = spark.createDataFrame([(None, "Nothing of this stands in it.")], docs.schema)
    assert corpus_pipeline.decontaminate(spark, docs.unionByName(clean), tables).collect() == clean.collect()


def test_token_ids_that_do_not_decode_to_their_text_stop_the_job(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Ein Satz, 日本"), (2, ""), (3, None)], "doc_id long, text string")
    assert [len(r.token_ids) > 0 for r in corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect()] == [True, False, False]
    encode = corpus_pipeline.encode_documents
    cut = lambda docs: encode(docs).withColumn("decoded", F.substring("decoded", 1, 3))
    monkeypatch.setattr(corpus_pipeline, "encode_documents", cut)
    with pytest.raises(Exception, match="decode to their text"):
        corpus_pipeline.encode(spark, docs, "").collect()
