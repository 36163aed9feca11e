"""The trained encoder brings texts on one subject together, also without a common word."""

from __future__ import annotations

import random

import numpy as np

from docframe.operators.text_encoder import load_text_encoder, train_text_encoder
from docframe.plans import semantic


def subjects(pick):
    """Made-up words of eight subjects, and fillers that occur everywhere."""
    words = ["".join(pick.choice("bcdfglmnprst") + pick.choice("aeiou") for _ in range(4)) for _ in range(330)]
    return [words[i * 40:i * 40 + 40] for i in range(8)], words[320:]


def test_held_out_texts_on_one_subject_are_close(spark, scratch):
    pick = random.Random(1)
    groups, fillers = subjects(pick)
    text = lambda words, n: " ".join(pick.sample(words, n) + pick.choices(fillers, k=n))
    rows = [(text(pick.choice(groups), 8),) for _ in range(1500)] + [(None,), ("",), ("once",)]
    train_text_encoder(spark.createDataFrame(rows, "text string"), f"{scratch}/encoder", dims=16)
    encoder = load_text_encoder(spark, f"{scratch}/encoder")
    near, far = [], []
    for _ in range(200):
        own, other = pick.sample(groups, 2)
        words = pick.sample(own, 10)
        a, b, c = encoder.encode([" ".join(words[:5]), " ".join(words[5:]), " ".join(pick.sample(other, 5))])
        near.append(a @ b)
        far.append(a @ c)
    assert np.mean(np.array(near) > np.array(far)) > 0.97
    assert np.mean(near) > 0.5 > np.mean(far) + 0.2
    unknown = encoder.encode(["", "once", "unknown"])
    assert unknown.shape == (3, 16) and not unknown.any()


def test_directions_equal_a_direct_decomposition(spark, scratch):
    """With all directions kept, similarities are those of the weighted word counts."""
    texts = ["red blue blue", "red green", "green blue yellow", "yellow red", "blue yellow yellow"]
    train_text_encoder(spark.createDataFrame([(t,) for t in texts], "text string"), f"{scratch}/encoder", dims=4)
    encoded = load_text_encoder(spark, f"{scratch}/encoder").encode(texts)
    words = sorted({w for t in texts for w in t.split()})
    counts = np.array([[t.split().count(w) for w in words] for t in texts], float)
    counts *= np.log(6 / (counts > 0).sum(0))
    counts /= np.linalg.norm(counts, axis=1, keepdims=True)
    assert np.allclose(encoded @ encoded.T, counts @ counts.T, atol=1e-5)


def test_plots_and_prompts_share_one_stored_encoder(spark, sf001, scratch):
    rows = semantic.train_text_encoder(spark, sf001, f"{scratch}/encoder")
    plots = {r["id"]: r["embedding"] for r in rows.where("kind = 'plot'").collect()}
    again = semantic.embed_movie_plots(spark, sf001, encoder_path=f"{scratch}/encoder").collect()
    assert plots == {r["_id"]: r["plot_embedding"] for r in again}
    assert all((r["plot_embedding"] is None) == (not r["plot"]) for r in again)
    prompts = semantic.embed_prompts(spark, sf001, encoder_path=f"{scratch}/encoder").collect()
    assert all(len(r["embedding"]) == semantic.DIMS for r in prompts if r["prompt"])


def test_without_texts(spark, scratch):
    train_text_encoder(spark.createDataFrame([], "text string"), f"{scratch}/encoder")
    assert not load_text_encoder(spark, f"{scratch}/encoder").encode(["word"]).any()
