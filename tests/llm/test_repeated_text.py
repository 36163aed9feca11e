"""Removed bytes equal a brute-force search over all windows."""

import hashlib
import random

import numpy as np

import docframe.llm.repeated_text as repeated_text
from docframe.llm.repeated_text import documents_without_repeats, previous_factors, remove_repeated_text, suffix_order


def brute(docs, length):
    """``docs`` are pairs of id and bytes; returns what each row keeps."""
    first = {}
    for doc, text in docs:
        for i in range(len(text) - length + 1 if doc is not None else 0):
            window = text[i:i + length]
            first[window] = min(doc, first.get(window, doc))
    kept = []
    for doc, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1 if doc is not None else 0):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = b"\x01" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept.append((doc, len(text), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    return kept


def test_documents_equal_brute_force(spark, sf001):
    docs = [(r[0], (r[1] or "").encode()) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = [tuple(r) for r in documents_without_repeats(spark, sf001).collect()]
    assert sorted(found) == sorted(brute(docs, 50)) and sum(r[2] > 0 for r in found) > 20


def test_odd_texts(spark, monkeypatch):
    """Made-up texts over few letters, with short blocks so that k-grams go on from one to the next."""
    monkeypatch.setattr(repeated_text, "BLOCK_SUFFIXES", 50)
    pick = random.Random(4)
    some = lambda n: "".join(pick.choice("abé") for _ in range(n))
    parts = [some(n) for n in (3, 8, 12, 20, 30)]
    docs = [(pick.randrange(60), "".join(pick.choice([*parts, some(4)]) for _ in range(pick.randrange(12)))) for _ in range(90)]
    docs += [(70, None), (71, ""), (None, parts[4] * 2), (None, None), (72, "a" * 3000), (73, "a" * 2000), (-5, parts[3]), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, gram string")
    rows = remove_repeated_text(frame, length=12, gram=5).collect()
    found = [(r["doc_id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), hashlib.sha256(r["kept"]).hexdigest()) for r in rows]
    key = lambda row: tuple(map(str, row))
    assert sorted(found, key=key) == sorted(brute([(d, (t or "").encode()) for d, t in docs], 12), key=key)
    assert remove_repeated_text(frame.limit(0)).count() == 0


def test_previous_factors_equal_brute_force():
    pick = random.Random(5)
    rows = sorted(("".join(pick.choice("ab") for _ in range(6)), pick.randrange(9)) for _ in range(400))
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    expected = [max((shared(a, b) for b, other in rows if other < doc), default=0) for a, doc in rows]
    suffixes = np.frombuffer("".join(t for t, _ in rows).encode(), np.uint8).reshape(-1, 6)
    assert previous_factors(suffixes, np.array([d for _, d in rows])).tolist() == expected


def test_suffix_order_is_stable_and_by_all_columns():
    draw = np.random.default_rng(7)
    for high in (1, 2, 4, 50):
        words = draw.integers(0, high, (3000, 5)).astype(np.uint64)
        assert suffix_order(words).tolist() == np.lexsort(words.T[::-1]).tolist()
    assert suffix_order(words[:1]).tolist() == [0]


def test_long_text_in_chunks(spark):
    """Texts over the size that is handled at once; one repeats a passage of the other."""
    pick = random.Random(6)
    text = "".join(map(chr, pick.choices(range(97, 123), k=2_500_000)))
    passage = text[2_200_000:2_200_080]
    rows = spark.createDataFrame([(1, text), (2, "!" * 30 + passage + "!"), (3, text)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["removed"]] for r in remove_repeated_text(rows).collect()}
    assert found == {1: [], 2: [(30, 110)], 3: [(0, len(text))]}
