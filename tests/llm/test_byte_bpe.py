"""Token ids equal those of the tiktoken library, and decode to the same text."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from docframe.llm.byte_bpe import PATTERN, EncodedText, decode_texts, encode_texts, load_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: Made-up fragments that meet at awkward places.
FRAGMENTS = ["the", " the", "'re", "'", "r", "e", " ", "  ", "\n", "\t ", "Ärger", "ß", "中文字", "🙂", "1", "2026", "...", "<|endoftext|>",
             "aaaaaa", "zxqj", " ", "é", "=====", "ing", "tion", "'ll", "\0", "İ"]


@pytest.fixture(scope="module")
def known():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def test_documents_equal_the_library(spark, odd_dir, known):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "source")
    rows = decode_texts(encode_texts(docs, PATH), PATH).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert ids_of(row["ids"]) == known.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_odd_texts(spark, known):
    pick = random.Random(4)
    texts = ["".join(pick.choice(FRAGMENTS) for _ in range(pick.randrange(30))) for _ in range(3000)]
    texts += [None, "", " " * 5000, "ab" * 100_000, "".join(chr(pick.randrange(97, 123)) for _ in range(200_000)), "word " * 300_000]
    rows = spark.createDataFrame([(t, "kept", i) for i, t in enumerate(texts)], "text string, decoded string, n int")
    found = {r["n"]: r["ids"] for r in encode_texts(rows, PATH).collect()}
    assert all(ids_of(found[i]) == known.encode_ordinary(t or "") for i, t in enumerate(texts))
    assert encode_texts(rows.limit(0), PATH).count() == 0


def test_merged_tokens_without_cuts(known):
    """Long pieces, where tokens meet in every combination."""
    encoder, pick = load_encoder(PATH), random.Random(5)
    vocabulary = sorted(t for t in encoder.ranks if t.isalpha())
    for _ in range(3000):
        text = b"".join(pick.choice(vocabulary) for _ in range(pick.randrange(2, 9))).decode()
        assert ids_of(encoder.encode(text)) == known.encode_ordinary(text)


def test_edits_equal_encoding_anew(known):
    encoder, pick = load_encoder(PATH), random.Random(6)
    for fragments in (FRAGMENTS, ["ab", "the", "tion", "x"]):  # the second gives one long piece
        text = EncodedText(encoder, "".join(pick.choice(fragments) for _ in range(400)))
        for _ in range(400):
            start = pick.randrange(len(text.text) + 1)
            end = min(len(text.text), start + pick.choice([0, 0, 1, 2, 30]))
            text.replace(start, end, "".join(pick.choice(fragments) for _ in range(pick.choice([0, 1, 1, 3, 20]))))
            text.append(pick.choice(fragments))
            assert ids_of(text.ids()) == known.encode_ordinary(text.text)
    text.replace(0, len(text.text), "")
    assert text.ids() == b""


def test_an_edit_encodes_only_what_is_near(known):
    encoder = load_encoder(PATH)
    text, steps = EncodedText(encoder, "abcdefgh" * 20_000), []
    extend = encoder.extend
    try:
        encoder.extend = lambda last, piece, end=None: (extend(last, piece, end), steps.append(end))
        text.replace(80_000, 80_001, "xyz")
        text.append("tail")
    finally:
        del encoder.extend
    assert len(steps) < 12
    assert ids_of(text.ids()) == known.encode_ordinary(text.text)
