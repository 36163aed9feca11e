"""Text search checked against a brute-force scan in plain Python: the same
tokenization rule, and a textbook Levenshtein distance."""

from __future__ import annotations

import os

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from docframe.functions.text import tokens
from docframe.plans import movies

TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def py_tokens(text):
    return None if text is None else TOKEN.findall(text.lower())


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def titles(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "movies.parquet"), columns=["_id", "title"])


def brute_fuzzy(root: str, query: str, max_edits: int, every: bool) -> set[str]:
    terms = sorted(set(py_tokens(query)))
    out = set()
    for _id, title in titles(root).itertuples(index=False):
        toks = py_tokens(title)
        if toks is None or not terms:
            continue
        hits = [any(levenshtein(t, q) <= max_edits for t in toks) for q in terms]
        if (all(hits) if every else any(hits)):
            out.add(_id)
    return out


def test_tokens_follow_unicode_rules(spark):
    # Made-up titles with accents, combining marks, digits and punctuation.
    texts = ["Café Über-Straße 2049", "école  du  soir!", None, "", "ÆON_flux"]
    got = [r["t"] for r in spark.createDataFrame([(t,) for t in texts], "s string")
           .select(tokens(F.col("s")).alias("t")).collect()]
    assert got == [py_tokens(t) for t in texts]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,max_edits", [("citadl", 2), ("lantrn hiest", 1), ("zzzzzzzzzz", 2), ("", 2)])
def test_fuzzy_any_matches_brute_force(spark, request, which, query, max_edits):
    root = request.getfixturevalue(which)
    got = {r["_id"] for r in movies.search_fuzzy(spark, root, query, max_edits).collect()}
    assert got == brute_fuzzy(root, query, max_edits, every=False)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,max_edits", [("lantrn hiest", 2), ("citadl the", 1)])
def test_fuzzy_all_matches_brute_force(spark, request, which, query, max_edits):
    root = request.getfixturevalue(which)
    got = {r["_id"] for r in movies.search_fuzzy_all(spark, root, query, max_edits).collect()}
    assert got == brute_fuzzy(root, query, max_edits, every=True)


def test_fuzzy_term_expansion_matches_brute_force(spark, sf001):
    query = "citadl lantrn citadl"
    got = {(r["query_term"], r["term"], r["distance"])
           for r in movies.fuzzy_term_expansion(spark, sf001, query, 2).collect()}
    vocab = {t for title in titles(sf001)["title"] for t in (py_tokens(title) or [])}
    want = {(q, t, levenshtein(t, q)) for q in set(py_tokens(query)) for t in vocab if levenshtein(t, q) <= 2}
    assert got == want


def test_index_search_equals_scan_search(spark, sf001, scratch):
    from docframe.operators import text_search as ts

    df = movies.movies(spark, sf001)
    post = ts.postings(ts.token_occurrences(df, [("title", False)]))
    for query, match in [("heist", "any"), ("citadel marauder", "any"), ("lantern heist", "all"), ("", "any")]:
        scan = {r["_id"] for r in ts.search_text(df, "title", query, match=match).collect()}
        index = {r["_id"] for r in ts.search_postings(df, post, "title", query, match=match).collect()}
        assert scan == index


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("search,query", [
    (movies.search_term, "heist"), (movies.search_any, "citadel marauder"), (movies.search_all, "lantern heist"),
    (movies.search_fuzzy, "citadl"), (movies.search_fuzzy_all, "lantrn hiest"), (movies.search_any, ""),
])
def test_index_search_equals_scan(spark, request, scratch, which, search, query):
    root = request.getfixturevalue(which)
    index_path = f"{scratch}/text_index_{which}"
    if not os.path.exists(index_path):
        movies.build_text_index(spark, root, index_root=index_path)
    scan = sorted(r["_id"] for r in search(spark, root, query).collect())
    indexed = sorted(r["_id"] for r in search(spark, root, query, index_path=index_path).collect())
    assert indexed == scan


@pytest.mark.parametrize("which, query", [("sf001", "Heist zu"), ("odd_dir", "war the"), ("sf001", "!")])
def test_search_in_every_text_field(spark, request, which, query):
    root, terms = request.getfixturevalue(which), set(py_tokens(query))
    want = set()
    for m in spark.read.parquet(f"{root}/movies.parquet").drop("plot_embedding").collect():
        for path in ("title", "plot", "fullplot", "genres"):
            texts = m[path] if path == "genres" else [m[path]]
            if any(terms & set(py_tokens(t) or ()) for t in texts or ()):
                want.add((m["_id"], path))
    rows = movies.text_search_all_fields(spark, root, query)
    assert {(r["_id"], r["path"]) for r in rows.collect()} == want
    titles_only = rows.where("path = 'title'").select("_id", "title", "year", "plot")
    assert sorted(map(str, titles_only.collect())) == sorted(map(str, movies.search_any(spark, root, query).select("_id", "title", "year", "plot").collect()))
