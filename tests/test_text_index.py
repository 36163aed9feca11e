"""A refreshed text index equals a fresh one, and shared spellings find all typos."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from docframe.operators import text_search as ts
from docframe.operators.text_index import merge_text_index, refresh_text_index, stored_postings, stored_vocabulary
from docframe.plans import movies
from docframe.sources.tables import read_collection


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()))


def test_refreshed_index_equals_a_fresh_one(spark, odd_dir, scratch):
    new = read_collection(spark, odd_dir, "movies").drop("plot_embedding")
    last = F.substring("_id", -1, 1)
    old = new.where(last != "0").withColumn("title", F.when(last == "1", F.reverse("title")).otherwise(F.col("title")))
    new, paths, index = new.where(last != "2"), movies.text_paths(new), f"{scratch}/index"
    refresh_text_index(old, index, paths)
    changed = refresh_text_index(new, index, paths)
    assert 0 < changed < new.count() / 2
    assert refresh_text_index(new, index, paths) == 0
    merge_text_index(spark, index, f"{scratch}/merged")
    occurrences = ts.token_occurrences(new, paths)
    for stored in (index, f"{scratch}/merged"):
        assert rows(stored_postings(spark, stored), "path", "term", "doc_id") == rows(ts.postings(occurrences), "path", "term", "doc_id")
        columns = ("path", "term", "doc_count", "occurrences")
        assert rows(stored_vocabulary(spark, stored), *columns) == rows(ts.vocabulary(occurrences), *columns)
    # Only the changed documents were split into terms again.
    assert spark.read.parquet(f"{index}/postings/part=1").select("doc_id").distinct().count() <= changed


def test_spellings_find_every_near_word(spark, scratch):
    pick = random.Random(4)
    words = sorted({"".join(pick.choice("abé") for _ in range(pick.choice([1, 2, 3, 4, 9, 10, 11, 14]))) for _ in range(600)} | {"a" * 5000})
    vocabulary = spark.createDataFrame([("title", w) for w in words] + [("plot", "other")], "path string, term string")
    ts.spelling_index(vocabulary).write.parquet(f"{scratch}/spellings")
    index = spark.read.parquet(f"{scratch}/spellings")
    query = " ".join(pick.sample(words, 8) + ["ab", "b", "zz"])
    for edits in (0, 1, 2, 3):
        found = rows(ts.expand_by_spelling(index, "title", query, edits), "query_term", "term", "distance")
        assert found == rows(ts.expand_fuzzy_terms(vocabulary.where("path = 'title'").select("term"), query, edits), "query_term", "term", "distance")
    assert ts.expand_by_spelling(index, "title", "", 2).count() == 0
