"""Embeddings and vector search checked against NumPy brute force: exact top-k
on built vectors (ties, repeats, fewer candidates than k, more blocks than
one), approximate top-k recall on the movie catalog, and embedding rules."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docframe.operators import vector_search as vs
from docframe.operators.embed import HashingEncoder, OnnxEncoder, embed_column
from docframe.plans import semantic


def brute_topk(queries: dict[int, np.ndarray], docs: dict[str, np.ndarray], k: int):
    ids = sorted(docs)
    mat = np.stack([docs[i] / np.linalg.norm(docs[i]) for i in ids])
    out = {}
    for qid, q in queries.items():
        s = mat @ (q / np.linalg.norm(q))
        order = sorted(range(len(ids)), key=lambda j: (-round(float(s[j]), 12), ids[j]))[:k]
        out[qid] = [(ids[j], float(s[j])) for j in order]
    return out


def frames(spark, queries, docs):
    q = spark.createDataFrame([(int(k), [float(x) for x in v]) for k, v in queries.items()], "qid bigint, vec array<float>")
    d = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in docs.items()], "doc_id string, vec array<float>")
    return q, d


@pytest.mark.parametrize("k, ship_bytes", [(5, vs.QUERY_SHIP_BYTES), (3, 200), (50, 200)])
def test_exact_topk_matches_brute_force(spark, k, ship_bytes):
    rng = np.random.default_rng(3)
    docs = {f"d{i:03d}": rng.normal(size=8).astype(np.float32) for i in range(40)}
    docs["dup1"] = docs["d001"].copy()     # identical vectors tie; id breaks the tie
    docs["dup2"] = docs["d001"] * 3        # same direction, same cosine
    queries = {i: rng.normal(size=8).astype(np.float32) for i in range(9)}
    queries[100] = docs["d001"].copy()
    q, d = frames(spark, queries, docs)
    got = vs.exact_topk(q, d, k, ship_bytes=ship_bytes).collect()
    want = brute_topk({k_: v.astype(np.float64) for k_, v in queries.items()},
                      {k_: v.astype(np.float64) for k_, v in docs.items()}, k)
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append(r)
    assert set(by_q) == set(want)
    for qid, rows in by_q.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(want[qid]) + 1))
        assert [r["doc_id"] for r in rows] == [w[0] for w in want[qid]]
        for r, (_, s) in zip(rows, want[qid]):
            assert math.isclose(r["score"], s, abs_tol=1e-9)


def test_shipped_queries_merge_many_batches_per_task(spark):
    rng = np.random.default_rng(5)
    docs = {f"d{i:03d}": rng.normal(size=6).astype(np.float32) for i in range(60)}
    docs["twin"] = docs["d007"].copy()
    queries = {i: rng.normal(size=6).astype(np.float32) for i in range(4)}
    queries[9] = docs["d007"].copy()
    q, d = frames(spark, queries, docs)
    d = d.coalesce(1)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "4")
    try:
        got = vs.exact_topk(q, d, 3).collect()
    finally:
        spark.conf.set(key, old)
    want = brute_topk({k_: v.astype(np.float64) for k_, v in queries.items()},
                      {k_: v.astype(np.float64) for k_, v in docs.items()}, 3)
    by_q = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_q.setdefault(r["qid"], []).append(r["doc_id"])
    assert by_q == {qid: [w[0] for w in rows] for qid, rows in want.items()}


def _exact_and_ann(spark, root, k):
    exact = semantic.vector_search_exact(spark, root, k).collect()
    ann = semantic.vector_search_ann(spark, root, k).collect()
    return exact, ann


def test_ann_recall_and_true_scores(spark, sf001):
    k = 5
    exact, ann = _exact_and_ann(spark, sf001, k)
    truth = {}
    for r in exact:
        truth.setdefault(r["prompt_id"], set()).add(r["_id"])
    got = {}
    for r in ann:
        got.setdefault(r["prompt_id"], []).append(r)
    assert set(got) == set(truth)
    recalls = []
    qv = {r["qid"]: np.asarray(r["vec"], dtype=np.float64) for r in semantic.query_vectors(spark, sf001).collect()}
    dv = {r["doc_id"]: np.asarray(r["vec"], dtype=np.float64)
          for r in semantic.candidate_vectors(spark, sf001).collect()}
    for pid, rows in got.items():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) == min(k, len(dv))
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["_id"] for r in rows}) == len(rows)
        scores = [r["score"] for r in rows]
        assert scores == sorted(scores, reverse=True)
        for r in rows:
            a, b = qv[pid], dv[r["_id"]]
            assert math.isclose(r["score"], float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), abs_tol=1e-6)
        recalls.append(len({r["_id"] for r in rows} & truth[pid]) / len(truth[pid]))
    assert sum(recalls) / len(recalls) >= 0.9


def test_ann_fills_short_queries_exactly(spark):
    # Two tight clusters of very different sizes: with one probed cell, a query
    # near the small cluster sees fewer than k vectors there.
    rng = np.random.default_rng(11)
    big = rng.normal(size=8)
    small = -big
    docs = {f"b{i:02d}": (big + 0.01 * rng.normal(size=8)).astype(np.float32) for i in range(30)}
    docs.update({f"s{i}": (small + 0.01 * rng.normal(size=8)).astype(np.float32) for i in range(2)})
    queries = {1: small.astype(np.float32), 2: big.astype(np.float32)}
    q, d = frames(spark, queries, docs)
    index, centroids = vs.build_ivf_index(d, n_cells=2)
    k = 5
    got = vs.ann_topk(q, index, centroids, k, nprobe=1, docs=d).collect()
    want = brute_topk({k_: v.astype(np.float64) for k_, v in queries.items()},
                      {k_: v.astype(np.float64) for k_, v in docs.items()}, k)
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append(r)
    assert {qid: len(rows) for qid, rows in by_q.items()} == {1: k, 2: k}
    for qid, rows in by_q.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["doc_id"] for r in rows] == [w[0] for w in want[qid]]
        for r, (_, s) in zip(rows, want[qid]):
            assert math.isclose(r["score"], s, abs_tol=1e-6)


def test_vector_index_assigns_every_valid_vector_once(spark, sf001, scratch):
    index = semantic.build_vector_index(spark, sf001, index_path=f"{scratch}/idx")
    ids = [r["doc_id"] for r in index.select("doc_id").collect()]
    valid = semantic.candidate_vectors(spark, sf001).count()
    assert len(ids) == len(set(ids)) == valid
    assert semantic.load_centroids(spark, f"{scratch}/idx").shape[1] == semantic.DIMS


def test_embeddings_keep_rows_and_null_for_missing_text(spark):
    # Made-up plot texts, with a null and an empty one.
    rows = [("m1", "A heist in the citadel."), ("m2", None), ("m3", ""), ("m4", "A heist in the citadel.")]
    df = spark.createDataFrame(rows, "_id string, plot string").withColumn("v", embed_column("plot"))
    out = {r["_id"]: r["v"] for r in df.collect()}
    assert out["m2"] is None and out["m3"] is None
    assert len(out["m1"]) == 384 and out["m1"] == out["m4"]
    assert math.isclose(float(np.linalg.norm(out["m1"])), 1.0, rel_tol=1e-5)
    direct = HashingEncoder().encode(["A heist in the citadel."])[0]
    assert np.allclose(out["m1"], direct, atol=1e-6)


def test_embed_movie_plots_keeps_every_movie(spark, sf001, scratch):
    out = semantic.embed_movie_plots(spark, sf001)
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    assert out.count() == movies.count()
    no_plot = out.where(F.col("plot").isNull() | (F.col("plot") == ""))
    assert no_plot.where(F.col("plot_embedding").isNotNull()).count() == 0
    with_plot = out.where(F.col("plot").isNotNull() & (F.col("plot") != ""))
    assert with_plot.where(F.size("plot_embedding") != semantic.DIMS).count() == 0


def test_hybrid_ranks_are_a_permutation_per_prompt(spark, sf001):
    k = 10
    rows = semantic.hybrid_search(spark, sf001, k).collect()
    per = {}
    for r in rows:
        per.setdefault(r["prompt_id"], []).append(r)
    assert per
    for pid, rs in per.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= k
        assert len({r["_id"] for r in rs}) == len(rs)
        scores = [r["score"] for r in rs]
        assert scores == sorted(scores, reverse=True)


def test_hybrid_finds_a_title_whose_plot_is_distant(spark, sf001, scratch):
    """A movie that holds every prompt word in its title wins over near plots."""
    movies, prompts = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("movies", "prompts"))
    vector = semantic.query_vectors(spark, sf001).orderBy("qid").first()
    prompt = prompts.where(F.col("prompt_id") == vector["qid"]).first()
    far = movies.limit(1).withColumn("_id", F.lit("f" * 24)).withColumn("title", F.lit(prompt["prompt"].upper())) \
        .withColumn("plot_embedding", F.lit([-x for x in vector["vec"]]).cast("array<float>"))
    movies.unionByName(far).write.parquet(f"{scratch}/movies.parquet")
    prompts.write.parquet(f"{scratch}/prompts.parquet")
    rows = semantic.hybrid_search(spark, scratch, 5, text_weight=3.0).where(F.col("prompt_id") == vector["qid"]).collect()
    assert "f" * 24 in {r["_id"] for r in rows}


def test_vector_text_is_read_to_its_end(spark):
    good = "[" + ",".join(["1.5E-002"] * 384) + "]"
    rows = spark.createDataFrame([(1, "p", good), (2, "p", good + " tail"), (3, "p", "[1]"), (4, "p", None)], "prompt_id long, prompt string, query_vector string")
    assert [r["status"] for r in semantic.parsed_prompts(rows).orderBy("prompt_id").collect()] == ["ok", "unparseable", "bad_dimension", "missing"]


def test_ann_recall_report(spark, sf001):
    k = 5
    report = {r["prompt_id"]: r for r in semantic.ann_recall(spark, sf001, k).collect()}
    exact, ann = _exact_and_ann(spark, sf001, k)
    sets = {}
    for name, rows_ in (("exact", exact), ("ann", ann)):
        for r in rows_:
            sets.setdefault(r["prompt_id"], {"exact": set(), "ann": set()})[name].add(r["_id"])
    assert set(report) == set(sets)
    for pid, s in sets.items():
        r = report[pid]
        assert (r["exact_hits"], r["ann_hits"], r["shared"]) == (len(s["exact"]), len(s["ann"]),
                                                                 len(s["exact"] & s["ann"]))
        assert math.isclose(r["recall"], len(s["exact"] & s["ann"]) / len(s["exact"]))
    assert sum(r["recall"] for r in report.values()) / len(report) >= 0.9


def test_few_vectors_are_scored_in_full(spark, scratch):
    """Random directions are the hardest to tell apart by codes."""
    rng = np.random.default_rng(8)
    docs = {f"d{i:04d}": rng.normal(size=65).astype(np.float32) for i in range(3000)}
    queries = {i: rng.normal(size=65).astype(np.float32) for i in range(20)}
    q, d = frames(spark, queries, docs)
    index = semantic.write_vector_index(d, f"{scratch}/index", n_cells=12)
    centroids = semantic.load_centroids(spark, f"{scratch}/index")
    candidates = vs.code_candidates(q, index, centroids, 5 * vs.CANDIDATES, nprobe=12).groupBy("qid").count().collect()
    assert len(candidates) == 20 and all(r["count"] <= 0.05 * len(docs) for r in candidates)
    found = {(r["qid"], r["doc_id"]) for r in vs.ann_topk(q, index, centroids, 5, nprobe=12, docs=d).collect()}
    want = {(qid, doc) for qid, rows in brute_topk(queries, docs, 5).items() for doc, _ in rows}
    assert len(found) == 100 and len(found & want) >= 90
    # Only the probed cells of the stored index are read, and codes without their vectors.
    plan = index.where(F.col("cell").isin([0])).select("doc_id", "code")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cell" in plan and "ReadSchema: struct<doc_id:string,code:binary>" in plan


def test_centroid_tree_finds_near_centroids():
    rng = np.random.default_rng(9)
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    centroids = unit(rng.normal(size=(400, 12)))
    tree, mat = vs.CentroidTree(centroids), unit(rng.normal(size=(300, 12)))
    found, best = tree.nearest(mat, 40), np.argsort(-(mat @ centroids.T), axis=1)
    assert np.mean([len(set(a) & set(b[:40])) for a, b in zip(found, best)]) > 36
    assert (tree.nearest(mat, 400) == best).all()
    assert vs.CentroidTree(centroids[:1]).nearest(mat, 3).tolist() == [[0]] * 300


def test_onnx_encoder_reads_long_texts_to_their_end(tmp_path, monkeypatch):
    """A stand-in for the model gives each token a direction of its own, so the mean shows which tokens were read."""
    from types import SimpleNamespace

    import onnxruntime
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"[PAD]": 0, "a": 1, "b": 2, "c": 3}, unk_token="[PAD]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    session = SimpleNamespace(get_inputs=lambda: [SimpleNamespace(name="input_ids")], run=lambda _, feeds: [np.eye(4)[feeds["input_ids"]]])
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda path: session)
    found = OnnxEncoder("model", str(tmp_path / "tokenizer.json"), max_length=4, batch_pieces=2).encode(["a a a a b b b b c", "b", "a c"])
    expected = np.array([[0, 4, 4, 1], [0, 0, 1, 0], [0, 1, 0, 1]], dtype=float)
    assert np.allclose(found, expected / np.linalg.norm(expected, axis=1, keepdims=True))


def _peak_mb(work) -> float:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


@pytest.mark.parametrize("text_weight", [0.0, 0.5])
def test_many_queries_do_not_add_up_in_memory(text_weight):
    """All scores of this search at once would take 480 MB."""
    vectors = np.random.default_rng(1).normal(size=(20_000, 4))
    docs = pd.DataFrame({"doc_id": [f"d{i:05}" for i in range(20_000)], "vec": list(vectors), "words": [[f"w{i % 9}"] for i in range(20_000)]})
    asked = docs.iloc[:3000].assign(qid=range(3000))
    assert _peak_mb(lambda: vs.local_topk(asked, docs, 3, text_weight)) < 100
    found = vs.local_topk(asked, docs, 1, text_weight)
    assert list(found["doc_id"]) == list(asked["doc_id"])


def test_query_vectors_do_not_add_up_in_memory():
    """The normalised vectors of all queries at once would take 92 MB."""
    vectors = np.random.default_rng(4).normal(size=(1000, 384))
    docs = pd.DataFrame({"doc_id": [f"d{i:04}" for i in range(1000)], "vec": list(vectors)})
    asked = pd.DataFrame({"qid": range(30_000), "vec": list(vectors) * 30})
    assert _peak_mb(lambda: vs.local_topk(asked, docs, 1)) < 70


def test_many_cells_do_not_add_up_in_memory():
    """All similarities of these vectors and centroids at once would take 320 MB."""
    vectors = np.random.default_rng(2).normal(size=(10_000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = vs.CentroidTree(vectors[:4000])
    assert _peak_mb(lambda: tree.nearest(vectors, 8)) < 100
    assert (tree.nearest(vectors[:4000], 1)[:, 0] == np.arange(4000)).mean() > 0.99


def test_cells_are_assigned_once_per_reading(spark):
    """The vectors are read for the sizes of the cells and for the index itself."""
    _, docs = frames(spark, {0: [1.0, 0.0]}, {"a": [1.0, 0.0], "b": [0.0, 1.0]})
    index = vs.index_rows(vs.assigned_cells(docs, np.eye(2)))
    assert index._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 2
    assert {r["doc_id"]: r["cell"] for r in index.collect()} == {"a": 0, "b": 1}


def test_codes_are_decoded_in_place():
    """The offsets take 61 MB; a copy for every step of the sum would take twice that."""
    codes = pd.Series(vs.encoded_offsets(np.ones((20, 384))) * 1000)
    assert _peak_mb(lambda: vs.decoded_offsets(codes, 384)) < 100
    assert np.allclose(vs.decoded_offsets(codes[:20], 384), 1)
