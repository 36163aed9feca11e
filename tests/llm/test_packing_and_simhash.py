"""Packing keeps every token once in full windows; SimHash components equal brute force."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from docframe.llm.components import connected_components
from docframe.llm.packing import pack_documents, packed_pieces
from docframe.llm.simhash import near_duplicate_documents, near_duplicates, trie_links

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def reference_ids(texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    return [e.ids + [1] for e in encoder.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_windows(pieces, documents):
    """Each document's ids lie once each in its pieces; windows are gapless and full."""
    ids = {k: np.array(v, "<u4") for k, v in documents.items()}
    covered, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(whole)
        assert p["ids_crc32"] == zlib.crc32(whole[p["start"]:p["start"] + p["length"]].tobytes())
        covered[p["doc_id"]].append((p["start"], p["length"]))
        windows[p["sequence_id"]].append((p["offset"], p["length"], p["window"]))
    for key, whole in ids.items():
        at = 0
        for start, length in sorted(covered[key]):
            assert start == at and length > 0
            at += length
        assert at == len(whole)
    short = 0
    for rows in windows.values():
        at = 0
        for offset, length, _ in sorted(rows):
            assert offset == at
            at += length
        assert at <= rows[0][2]
        short += at < rows[0][2]
    return short


def test_packing_fills_windows_on_the_documents(spark, sf001):
    rows = packed_pieces(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    short = check_windows(rows, dict(zip([d[0] for d in docs], reference_ids([d[1] for d in docs]))))
    assert short <= len({r["sequence_id"] >> 36 for r in rows})
    assert {r["window"] for r in rows} == {256, 512, 1024, 2048}
    tokens = defaultdict(int)
    for r in rows:
        tokens[r["step_group"]] += r["length"]
    assert max(tokens.values()) == 32 * 2048


def test_packing_odd_rows(spark):
    texts = [None, "", "  \n ", "<|endoftext|> á İstanbul it's x \x1c y", "wort " * 9000, "a", "a"]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, ids string, window int")
    from pyspark.sql import functions as F

    pieces = pack_documents(docs, TOKENIZER).withColumn("ids_crc32", F.crc32("ids"))
    check_windows(pieces.collect(), dict(enumerate(reference_ids(texts))))
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def brute_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", lowered) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, distance):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def near_copies(count, seed=3):
    """Made-up words in groups of near copies."""
    pick = random.Random(seed)
    texts = []
    while len(texts) < count:
        words = [f"w{pick.randrange(900)}" for _ in range(pick.randrange(1, 90))]
        for _ in range(pick.randrange(1, 6)):
            if pick.random() < 0.7:
                words[pick.randrange(len(words))] = f"W{pick.randrange(900)}"
            texts.append(" ".join(words))
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", " \t\n", "One", "one", "Ä ä b c d e"] + near_copies(400)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    expected = [brute_fingerprint(t) for t in texts]
    assert [rows[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == expected
    assert [rows[i]["component_id"] for i in range(len(texts))] == brute_components(expected, 4)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_split_groups_lose_no_link(spark):
    from docframe.llm.simhash import fingerprint_links

    pick = random.Random(5)
    values = list({0x1234567812345678 ^ sum(1 << pick.randrange(64) for _ in range(5)) & (2 ** 64 - 1) for _ in range(300)})
    signed = [(i, v - 2 ** 64 if v >= 2 ** 63 else v) for i, v in enumerate(values)]
    links = fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"), 4, group_limit=40)
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == brute_components(values, 4)


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_trie_walk(distance):
    pick = random.Random(distance)
    centres = [pick.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(6))) for c in centres for _ in range(15)})
    found = trie_links(np.array(values, np.uint64), np.zeros(len(values), int), distance)
    assert found.tolist() == brute_components(values, distance)


def test_documents_have_one_row_each(spark, sf001):
    rows = near_duplicate_documents(spark, sf001)
    assert rows.count() == 1000 and rows.where("component_id > doc_id").count() == 0
    assert rows.where("component_id < doc_id").count() > 50
