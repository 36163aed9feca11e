"""Languages of held-out documents, spans of mixed text, and the label search against brute force."""

import itertools
from pydoc_data.topics import topics

import numpy as np
import pytest
from pyspark.sql import functions as F

from docframe.llm.language import LanguageModel, Words, best_labels, document_languages, language_of, with_language


@pytest.mark.parametrize("n, labels", [(1, 2), (2, 3), (5, 3), (7, 3)])
def test_best_labels_equal_brute_force(n, labels):
    draw = np.random.default_rng(n)
    for _ in range(20):
        scores, costs = draw.normal(0, 2, (n, labels)), draw.choice([0.0, 1.0, 3.0], n)
        worth = lambda p: sum(scores[i, x] - (i > 0 and x != p[i - 1]) * costs[i] for i, x in enumerate(p))
        best = max(itertools.product(range(labels), repeat=n), key=worth)
        assert worth(best_labels(scores, costs)) == pytest.approx(worth(best))


def test_held_out_accuracy(spark, data_dir):
    rows = document_languages(spark, f"{data_dir}/sf0.1").join(
        spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.98 and 0 <= right[1] <= right[2] <= 1


def test_spans_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    samples = {lang: docs.where((F.col("lang") == lang) & (F.length("text") > 800) & ~F.col("text").rlike("[0-9#]")).orderBy("doc_id").first()["text"][:600]
               for lang in ("en", "de", "fr")}
    model = LanguageModel.train(docs)
    mixed = samples["en"] + "\n" + samples["de"] + "\n" + samples["fr"][:300]
    texts = [None, "", "123 !?", mixed, "Привет, мир", samples["de"] * 2000, samples["fr"]]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["id"]: r["l"] for r in frame.select("id", language_of(spark, model, F.col("text")).alias("l")).collect()}
    assert [found[i]["lang"] for i in range(3)] == ["und"] * 3 and found[1]["score"] == 0
    assert [s["lang"] for s in found[3]["spans"]] == ["en", "de", "fr"]
    assert abs(found[3]["spans"][1]["start"] - 601) < 30 and abs(found[3]["spans"][1]["end"] - 1201) < 30
    assert found[4]["lang"] in model.languages and found[4]["spans"][0]["end"] == 11
    assert found[5]["lang"] == "de" and found[5]["score"] > 0.99 and found[6]["lang"] == "fr"


def test_script_excludes_languages(spark):
    rows = [("привет мир как дела", "ru"), ("hello world how are you", "en"), ("hallo welt wie geht es", "de")]
    model = LanguageModel.train(spark.createDataFrame(rows, "text string, lang string"))
    assert [s["lang"] for s in model.spans(["неизвестное слово and more of the world"], 5.0)[0]] == ["ru", "en"]


def test_score_falls_for_text_in_no_learned_language(spark):
    english = [text for _, text in sorted(topics.items())]
    model = LanguageModel.train(spark.createDataFrame([(t, "en") for t in english[:60]], "text string, lang string"))
    texts = ["All human beings are born free and equal in dignity and rights.", english[-1], "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "人人生而自由，在尊严和权利上一律平等。", "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan."]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scores = [r[1] for r in sorted(frame.select("id", language_of(spark, model, F.col("text")).alias("l")).select("id", "l.score").collect())]
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x"), (None, "more", None, "y"), (1, "some text", None, "x")],
                                 "doc_id long, text string, lang string, score string")
    rows = with_language(docs).collect()
    assert [(r["language"]["lang"], r["score"]) for r in rows] == [("und", "x"), ("und", "y"), ("und", "x")]
    assert with_language(docs.limit(0)).count() == 0


def test_word_positions():
    words = Words.of(["ab, cd", None, "", "é!"])
    assert (words.starts - words.origin[words.text]).tolist() == [0, 4, 0]
    assert words.text.tolist() == [0, 0, 3] and words.letters.tolist() == [2, 2, 1]
