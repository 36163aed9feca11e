"""Text counts equal plain Python; cutoffs keep their promise on labelled documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docframe.llm.quality_thresholds import binomial_tail, certified_cutoffs, judge_quality, quality_verdicts, text_signals

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_of(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_on_the_documents(spark, sf001):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = quality_verdicts(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[c] for c in COUNTS) == counts_of(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t ", "a a a a a a a", "a b c d e x a b c d e", "l\n\nl \nl\r\nl\n", "É\x0b|<\xa0>  #", "x" * 500_000, "w " * 30_000]
    rows = text_signals(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    assert [tuple(r[c] for c in COUNTS) for r in rows] == [counts_of(texts[r["id"]]) for r in rows]


@pytest.mark.parametrize("n, rate", [(5, 0.3), (40, 0.1), (900, 0.02), (100_000, 0.01)])
def test_binomial_tail(spark, n, rate):
    hits = sorted({0, 1, int(n * rate * 0.5), int(n * rate * 0.9)})
    log = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log(1 - rate)
    frame = spark.createDataFrame([(h, n) for h in hits], "h long, n long").select("h", binomial_tail(F.col("h"), F.col("n"), rate).alias("p"))
    for r in frame.collect():
        expected = 1.0 if r["h"] >= n * rate else math.fsum(math.exp(log(k)) for k in range(r["h"] + 1))
        assert r["p"] == pytest.approx(expected, rel=1e-7)


def test_cutoffs_stop_at_the_first_unproven(spark):
    rows = [("a", 0.01 if i % 50 else 0.12) for i in range(4000)] + [("b", 0.0)] * 20
    found = certified_cutoffs(spark.createDataFrame(rows, "stratum string, share double"), ["share"]).collect()
    assert [(r["stratum"], r["cutoffs"]) for r in found] == [("a", {"share": 0.03})]
    found = certified_cutoffs(spark.createDataFrame(rows, "stratum string, share double"), ["share"], max_rejection=0.01).collect()
    assert [(r["stratum"], r["cutoffs"]) for r in found] == [("a", {"share": 0.15})]


def test_good_documents_stay_and_bad_ones_go(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed")
    by_label = {r[0]: r[1] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert by_label[1] > 0.95 and by_label[0] < 0.5
    assert judge_quality(docs.limit(0), labels).count() == 0
