"""Benchmark windows in documents equal a brute-force search over all windows."""

import random
import re
from collections import defaultdict

import numpy as np

from docframe.llm.decontamination import contamination
from docframe.llm.textbytes import sliding_min


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def brute(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[doc] = (len(words), len(hit), sorted(str(i) for i in found if i is not None))
    return out


def rows_of(frame):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in frame.collect()}


def test_documents_equal_brute_force(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute(docs.select("doc_id", "text").toLocalIterator(), items.select("item_id", "text").collect())
    assert sum(n > 0 for _, n, _ in expected.values()) > 5
    assert rows_of(contamination(docs, items)) == expected


def test_odd_texts(spark):
    """Made-up texts over few words, so that short windows and repeats abound."""
    pick = random.Random(2)
    some = lambda n: " ".join(pick.choice(["a", "b", "Ä", "c3", "-", "B,"]) for _ in range(n))
    docs = [(i, some(pick.randrange(60))) for i in range(150)] + [(150, None), (151, ""), (152, "?!"), (153, "x" * 3_000_000)]
    items = [(i, some(n)) for i, n in enumerate([4, 5, 7, 9, 12, 14, 30, 30])] + [(8, None), (9, ""), (None, some(8)), (1, some(11))]
    docs_frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, windows string")
    items_frame = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(contamination(docs_frame, items_frame)) == brute(docs, items)
    assert contamination(docs_frame.limit(0), items_frame).count() == 0
    assert contamination(docs_frame, items_frame.limit(0)).where("n_hit > 0").count() == 0


def test_sliding_min():
    values = np.random.default_rng(1).integers(0, 99, 50)
    for width in (1, 2, 3, 6, 8, 27):
        assert sliding_min(values, width).tolist() == [min(values[i:i + width]) for i in range(51 - width)]
