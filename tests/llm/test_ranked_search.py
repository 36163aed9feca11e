"""Results of the stratified index equal scoring every document."""

import math
import random
import re
from collections import Counter, defaultdict

from docframe.llm.ranked_search import build_index, search


def terms_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def brute(docs, items, k=10):
    counts = [(d, Counter(terms_of(t))) for d, t in docs]
    counts = [(d, c, c.total()) for d, c in counts if c]
    held, total = Counter(t for _, c, _ in counts for t in c), sum(n for *_, n in counts)
    out = []
    for item, text in set(items):
        scores = []
        for doc, tf, n in counts:
            m = 100 - 75 + 75 * n * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (1000000000 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms_of(text) if tf[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, scratch, block_postings=3000, **options):
    build_index(docs, block_postings).write.parquet(scratch)
    return sorted(map(tuple, search(spark.read.parquet(scratch), items, **options).collect()), key=str)


def test_documents_equal_brute_force(spark, sf001, scratch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert found(spark, docs, items, f"{scratch}/index", 20_000, group_queries=15) == expected


def test_odd_texts(spark, scratch):
    """Made-up texts over few words, so that equal scores, lengths and copies abound."""
    pick = random.Random(3)
    some = lambda n: " ".join(pick.choice(["a", "b", "Ä", "ä", "c3", "-", "B,", "d", "rare"][:8 + (pick.random() < .01)]) for _ in range(n))
    docs = [(i, some(pick.randrange(40))) for i in range(800)] + [(900, "a b"), (900, "a b"), (None, "rare a"), (901, None), (902, "?!"), (903, "d " * 400_000)]
    items = [(i, some(n)) for i, n in enumerate([1, 2, 3, 5, 9, 30, 60])] + [(7, None), (8, ""), (9, "unknown"), (10, "rare"), (10, "rare"), (10, "d"), (None, "b")]
    docs_frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3)
    items_frame = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    assert found(spark, docs_frame, items_frame, f"{scratch}/index", group_queries=4) == brute(docs, items)
    assert found(spark, docs_frame, items_frame.limit(0), f"{scratch}/none") == []
    assert found(spark, docs_frame.limit(0), items_frame, f"{scratch}/empty") == []


def test_strata_below_the_results_are_not_visited(spark, scratch):
    from docframe.llm import ranked_search

    docs = [("target words here", 0)] + [("target " + "filler " * n, n) for n in range(1, 300)]
    index = build_index(spark.createDataFrame(docs, "text string, doc_id long").coalesce(1)).toArrow().to_pylist()
    listed = next(r for r in index if not r["term"])
    np = ranked_search.np
    strata, starts = np.unique(listed["m"], return_index=True)
    visited = defaultdict(int)

    class Parts(dict):
        def get(self, stratum):
            visited[stratum] += 1
            return super().get(stratum)

    weights = []
    for row in index:
        if row["term"] in ("target", "words"):
            postings = ranked_search._Postings(*(np.array(row[c]) for c in ("m", "tf", "sizes", "docs")), strata)
            postings.parts = Parts(postings.parts)
            weights.append((postings, 10))
    ids, _ = ranked_search.best_documents(weights, np.append(starts, len(docs)), np.array(listed["docs"]), 1)
    assert ids.tolist() == [0] and len(visited) < len(strata) / 4
