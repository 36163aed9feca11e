"""Each stage's decisions take effect on its own input, and clean documents reach the windows."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from docframe.llm.decontamination import contamination
from docframe.llm.personal_data import exact_spans
from docframe.llm.simhash import near_duplicates


def test_stages_on_the_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.columns == before.columns
        kept[name] = before, docs
    before, after = kept["language"]
    assert after.count() == before.where(F.col("text").rlike(r"\p{L}")).count()
    before, after = kept["near_duplicates"]
    assert after.count() == near_duplicates(before).select("component_id").distinct().count()
    before, after = kept["decontamination"]
    assert before.count() - after.count() == contamination(before, spark.read.parquet(f"{sf001}/benchmark.parquet")).where("n_hit > 0").count() > 0
    before, after = kept["personal_data"]
    texts = {r["doc_id"]: r["text"] for r in before.collect()}
    changed = 0
    for r in after.collect():
        spans = exact_spans(texts[r["doc_id"]])
        assert not exact_spans(r["text"]) and r["n_chars"] == len(r["text"])
        assert spans or r["text"] == texts[r["doc_id"]] or "<secret>" in r["text"]
        changed += bool(spans)
    assert changed > 5 and len(texts) == after.count()
    windows = run(spark, sf001)
    assert {r[0] for r in windows.select("doc_id").distinct().collect()} == set(texts)


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, None, None), (2, "", "en"), (3, "a word", None), (3, "a word", None)]])
def test_odd_documents(spark, sf001, rows):
    docs = spark.createDataFrame([(*r, "s", 0, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, row string")
    for _, stage in STAGES:
        stage(spark, docs, sf001).count()


def test_documents_without_languages_reach_the_windows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 40").withColumn("lang", F.lit(None).cast("string"))
    docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(-1).cast(docs.schema["doc_id"].dataType)).withColumn("text", F.lit("12 + 30 = 42")))
    kept = STAGES[0][1](spark, docs, sf001)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0
    clean = kept.limit(1).withColumn("text", F.lit("A plain sentence about the weather in the hills."))
    for _, stage in STAGES:
        clean = stage(spark, clean, sf001)
    assert clean.count() > 0


def test_text_in_no_learned_language_is_left_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    foreign = docs.limit(1).withColumn("doc_id", F.lit(-1).cast(docs.schema["doc_id"].dataType)) \
        .withColumn("text", F.lit("Все люди рождаются свободными и равными в своем достоинстве и правах."))
    assert STAGES[0][1](spark, docs.union(foreign), sf001).where("doc_id = -1").count() == 0


def test_columns_named_like_the_spans_keep_their_values(spark, sf001):
    """The address is made up for the test."""
    docs = spark.createDataFrame([(1, "write to a.b@example.org", "mine", 7), (2, None, None, None)], "doc_id long, text string, pii_spans string, Exact_Spans int")
    masked = dict(STAGES)["personal_data"](spark, docs, sf001)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "write to <email>", "mine", 7), (2, None, None, None)]


def test_very_long_text_passes_every_stage(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source")
    clean = contamination(labelled, spark.read.parquet(f"{sf001}/benchmark.parquet")).where("n_hit = 0").select("doc_id")
    words = labelled.join(clean, "doc_id").where(r"text not rlike '[0-9@]' and lang = 'en'").orderBy(F.length("text").desc(), "doc_id").first()["text"]
    text = " ".join([words] * (2_000_000 // len(words)))
    docs = labelled.union(spark.createDataFrame([(-1, text, None, "s")], labelled.schema))
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    assert docs.where("doc_id = -1").first()["text"] == text
    pieces = STAGES[-1][1](spark, docs.where("doc_id = -1"), sf001).agg(F.sum("length"), F.max("doc_tokens")).first()
    assert pieces[0] == pieces[1] > 300_000
