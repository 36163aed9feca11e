"""Exact spans equal the plain patterns; voted spans find made-up credentials, names and numbers."""

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from docframe.llm.personal_data import EXACT_KINDS, KINDS, candidates, exact_spans, find_personal_data, personal_data_spans, redacted, vote_posteriors


def luhn(found):
    digits = [int(c) for c in found if c.isdigit()]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    return [(k, *m.span()) for k, (p, valid) in enumerate(PLAIN.values()) for m in re.finditer(p, text or "") if valid(m.group())]


# Made up for the test.
ODD = ["", "a@b", "a@b.c@d.e", "x a@b.c.@q.r.s", "@a.b", "a@@b.c", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.001.2.3", "1..2.3.4 1.2.3.4.",
       "4539 1488-0343 6467 1", "4539148803436467", "+1 (23) 456-78-90 +1(((", "+49 30 1234567, +1 2", "ä.b@c.d é 10.0.0.1", "+44 4539148803436467", "%a+b@c-d.e-f"]


@pytest.mark.parametrize("text", ODD)
def test_exact_spans_equal_plain_patterns(text):
    assert exact_spans(text) == plain_spans(text)


def test_long_texts_take_linear_time():
    for text in ("x" * 3_000_000, "1" * 3_000_000, "a@" * 500_000, "1." * 500_000, "+1" + " " * 3_000_000, "A1" * 1_000_000):
        exact_spans(text)


def test_spans_on_the_documents(spark, sf001):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = personal_data_spans(spark, sf001).collect()
    assert len(rows) == len(texts)
    tokens = found = others = 0
    for r in rows:
        plain, text = plain_spans(texts[r["doc_id"]]), texts[r["doc_id"]]
        names = [f"{EXACT_KINDS[k]}:{a}:{b}" for k, a, b in plain]
        assert r["base_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert [r[f"n_{name}"] for name in EXACT_KINDS] == [sum(k == i for k, *_ in plain) for i in range(4)]
        spans = r["spans"].split(",") if r["spans"] else []
        assert spans[:len(names)] == names
        secrets = {f"secret:{m.start(1)}:{m.end(1)}" for m in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text or "")}
        tokens, found = tokens + len(secrets), found + len(secrets & set(spans))
        others += len(set(spans[len(names):]) - secrets)
    assert tokens > 5 and found == tokens and others == 0


def test_votes_and_context_decide(spark):
    """Credentials, names and numbers here are made up for the test."""
    draw = np.random.default_rng(5)
    hexes = lambda n: "".join(draw.choice(list("0123456789abcdef"), n))
    texts = [f'set password = "{hexes(32)}" now' for _ in range(60)] + [f"see commit {hexes(40)} for the change" for _ in range(60)] \
        + ["please call (555) 234-9876 today", "contact Mr Peter Sommer there", "we met at a-b-c-d-e-f-g-h-i-2024-report then"] * 20
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, "", texts[0]])], "doc_id int, text string, row string")
    rows = {r["doc_id"]: r for r in find_personal_data(frame).withColumn("clean", redacted("text", "pii_spans")).collect()}
    kinds = [[KINDS[s["kind"]] for s in rows[i]["pii_spans"]] for i in range(len(rows))]
    assert kinds[:60] == [["secret"]] * 60 and kinds[60:120] == [[]] * 60
    assert kinds[120:123] == [["local_phone"], ["person"], []]
    assert kinds[-3:] == [[], [], ["secret"]] and rows[0]["row"] == "x"
    assert rows[0]["clean"] == 'set password = "<secret>" now' and rows[180]["clean"] is None
    assert find_personal_data(frame.limit(0)).count() == 0


def test_names_need_not_be_listed(spark):
    """The persons here are made up for the test."""
    texts = ["Dear Mr Kevin Baker, thank you", "the patient Olumide Adeyemi came back", "a letter to Mrs Thandiwe Nkosi-Brown today", "we saw Peter Sommer there",
             "supported by the Apache License here", "then Green Hills came in sight"] * 20
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r["clean"] for r in find_personal_data(frame).withColumn("clean", redacted("text", "pii_spans")).collect()}
    assert [rows[i] for i in range(6)] == ["Dear Mr <person>, thank you", "the patient <person> came back", "a letter to Mrs <person> today", "we saw <person> there", *texts[4:6]]


def test_posteriors_find_the_reliable_labelers():
    draw = np.random.default_rng(3)
    truth = draw.random(20_000) < 0.4
    right = draw.random((20_000, 4)) < [0.9, 0.85, 0.8, 0.55]
    votes, back, counts = np.unique(np.where(right == truth[:, None], 1, -1), axis=0, return_inverse=True, return_counts=True)
    chance = vote_posteriors(votes, counts)[back.reshape(-1)]
    assert ((chance > 0.5) == truth).mean() > 0.92 and abs(chance.mean() - 0.4) < 0.05


def test_candidates_keep_clear_of_exact_spans():
    """The persons and addresses here are made up for the test."""
    text = " ".join(f"Peter Sommer p{i}@mail{i}.org +49 30 1234{i:06d}" for i in range(300)) + " 1234567890abcdefghijk@mail.org"
    taken = exact_spans(text)
    found = [(c["start"], c["end"]) for c in candidates(text, taken)]
    free = [(c["start"], c["end"]) for c in candidates(text, [])]
    assert found == [(a, b) for a, b in free if not any(a < end and start < b for _, start, end in taken)]
    assert 300 <= len(found) < len(free)


def test_long_contact_lists_take_linear_time():
    """The persons and addresses here are made up for the test."""
    text = "\n".join(f"Peter Sommer, p{i}@example.org" for i in range(100_000))
    start = time.process_time()
    assert sum(1 for _ in candidates(text, exact_spans(text))) == 100_000
    assert time.process_time() - start < 60
