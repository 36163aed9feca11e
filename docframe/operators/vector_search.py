"""Cosine top-k search: exact (blocked) and approximate (inverted-file index).

Exact search must score every query against every candidate, but it never
materialises those pairs as rows. The queries, in blocks of bounded size, go to
the tasks that read the candidates. A task multiplies the two normalised
matrices with NumPy and keeps each query's local top k; a window per query
keeps the global top k of what the tasks return.

The approximate path trains cluster centroids (``pyspark.ml`` KMeans with the
cosine measure), stores every valid vector under its nearest centroid's cell,
and sends each query only to the cells of its ``nprobe`` nearest centroids,
which a tree of centroids finds. Cells are searched by codes, which hold each
value's offset from the centroid in four bits, an eighth of its size; only the
few best candidates are then scored by their full vectors. Large cells are split into sub-blocks, so a cell
holding a third of the vectors is still spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docframe.session import shared_dir

#: Scores that a task holds at once (float64: 16 MB).
SCORES_AT_ONCE = 2_000_000
#: Vectors in one sub-block of a large index cell.
DOC_BLOCK_ROWS = 20_000

#: Largest query set (float64 vectors) that ships with the scoring function to
#: every task, so candidates are scored where they are read.
QUERY_SHIP_BYTES = 32 * 1024 * 1024

#: Candidates per result that are scored in full after the search by codes.
CANDIDATES = 4

_HITS_SCHEMA = "qid long, doc_id string, score double"


def valid_vector(vec: Column, dims: int) -> Column:
    """Vector has exactly ``dims`` non-null finite elements and is not all zeros."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    nonzero = F.exists(vec, lambda x: x != 0)
    return F.coalesce((F.size(vec) == dims) & finite & nonzero, F.lit(False))


def vector_norm(vec: Column) -> Column:
    """Euclidean length, accumulated in double."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def encoded_offsets(offsets: np.ndarray) -> list[bytes]:
    """Each row in four bits a value, two to a byte, behind the size of a step."""
    steps = np.abs(offsets).max(axis=1, initial=0).astype(np.float32) / 7
    rounded = np.rint(offsets / np.where(steps > 0, steps, 1)[:, None]).astype(np.int8) + 8
    rounded = np.pad(rounded, ((0, 0), (0, offsets.shape[1] % 2)), constant_values=8).astype(np.uint8)
    return [step.tobytes() + row.tobytes() for step, row in zip(steps, rounded[:, ::2] << 4 | rounded[:, 1::2])]


def decoded_offsets(codes: pd.Series, width: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    steps = packed[:, :4].copy().view(np.float32)
    values = np.stack((packed[:, 4:] >> 4, packed[:, 4:] & 15), axis=2).reshape(len(codes), -1)[:, :width]
    offsets = values.astype(np.float64)
    offsets -= 8
    offsets *= steps
    return offsets


def _matrix(series: Sequence[np.ndarray | None]) -> np.ndarray:
    """The vectors as rows of unit length, made in place; null vectors are zero."""
    mat = np.zeros((len(series), next((len(v) for v in series if v is not None), 0)))
    for row, vector in zip(mat, series):
        if vector is not None:
            row[:] = vector
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))[:, None]
    mat /= np.where(norms > 0, norms, 1)
    return mat


def local_topk(queries: pd.DataFrame, docs: pd.DataFrame, k: int, text_weight: float = 0.0) -> pd.DataFrame:
    """Top ``k`` documents per query by cosine, ties by document id. With a
    ``text_weight``, the share of the query's ``words`` in the document counts
    that much.

    Scores are rounded to 1e-12 before ranking so that identical vectors tie
    exactly, whatever the order of floating-point summation. At most
    ``SCORES_AT_ONCE`` are held at a time, whatever the number of queries, and
    only the normalised vectors of the queries that they belong to.
    """
    if queries.empty or docs.empty:
        return pd.DataFrame({"qid": pd.Series([], dtype="int64"), "doc_id": pd.Series([], dtype="object"),
                             "score": pd.Series([], dtype="float64")})
    dm = _matrix(docs["vec"])
    ids = docs["doc_id"].to_numpy()
    order_ids = np.argsort(ids, kind="stable")
    rank_of_id = np.empty(len(ids), dtype=np.int64)
    rank_of_id[order_ids] = np.arange(len(ids))
    n = len(ids)
    holders = _word_holders(docs["words"]) if text_weight else {}
    at_once = max(1, SCORES_AT_ONCE // n)
    out_q, out_d, out_s = [], [], []
    for i, qid in enumerate(queries["qid"].to_numpy()):
        at = i % at_once
        if at == 0:
            asked = queries.iloc[i:i + at_once]
            scores = _matrix(asked["vec"]) @ dm.T if dm.shape[1] else np.zeros((len(asked), n))
            if text_weight:
                scores += text_weight * word_shares(asked["words"], holders, n)
        row = np.round(scores[at], 12)
        if n > k:
            kth = np.partition(row, n - k)[n - k]
            cand = np.nonzero(row >= kth)[0]
        else:
            cand = np.arange(n)
        picked = cand[np.lexsort((rank_of_id[cand], -row[cand]))][:k]
        out_q.append(np.full(len(picked), qid, dtype=np.int64))
        out_d.append(ids[picked])
        out_s.append(scores[at, picked])
    return pd.DataFrame({"qid": np.concatenate(out_q), "doc_id": np.concatenate(out_d),
                         "score": np.concatenate(out_s)})


def global_topk(hits: DataFrame, k: int) -> DataFrame:
    """Keep the best ``k`` hits per query (score descending, then id), with rank.

    Spark plans this as a window group limit: each task drops rows beyond the
    k-th before the shuffle by query.
    """
    w = Window.partitionBy("qid").orderBy(F.round("score", 12).desc(), F.col("doc_id").asc())
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def _blocks(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


def _keep_best(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best ``k`` rows per query of ``hits``: rounded score descending, then id."""
    keyed = hits.assign(__key=-np.round(hits["score"].to_numpy(dtype=np.float64), 12))
    keyed = keyed.sort_values(["qid", "__key", "doc_id"], kind="stable")
    return keyed.groupby("qid", sort=False).head(k).drop(columns="__key")


def _word_holders(docs: pd.Series) -> dict[str, list[int]]:
    """For each word, the positions of the documents that have it."""
    holders: dict[str, list[int]] = {}
    for at, words in enumerate(docs):
        for word in words if words is not None else ():
            holders.setdefault(word, []).append(at)
    return holders


def word_shares(queries: pd.Series, holders: dict[str, list[int]], n: int) -> np.ndarray:
    """For each query and each of ``n`` documents, the share of the query's words that the document has."""
    shares = np.zeros((len(queries), n), np.float32)
    for row, words in zip(shares, queries):
        for word in words if words is not None else ():
            row[holders.get(word, [])] += 1
        row /= max(1, len(words) if words is not None else 0)
    return shares


def _scan_topk(queries: pd.DataFrame, docs: DataFrame, k: int, text_weight: float) -> DataFrame:
    """Per task, the top ``k`` of its candidates for every query.

    The task keeps a running best ``k`` per query and emits it once, so at most
    ``queries x k`` rows leave each task.
    """
    def score(batches):
        best = None
        for batch in batches:
            local = local_topk(queries, batch, k, text_weight)
            best = local if best is None else _keep_best(pd.concat([best, local], ignore_index=True), k)
        if best is not None and not best.empty:
            yield best

    return docs.mapInPandas(score, _HITS_SCHEMA)


def exact_topk(queries: DataFrame, docs: DataFrame, k: int, *, text_weight: float = 0.0,
               ship_bytes: int = QUERY_SHIP_BYTES) -> DataFrame:
    """Exact top-k for every query, by cosine.

    ``queries``: ``(qid bigint, vec array)``; ``docs``: ``(doc_id string, vec
    array)``; both already restricted to valid vectors. Returns ``(qid, doc_id,
    score, rank)``. With a ``text_weight``, both have ``words`` (distinct) too,
    and the share of the query's words in the document counts that much; then
    a document's ``vec`` may be null and has cosine 0.

    The queries are cut into blocks of about ``ship_bytes``. Each block goes
    with the scoring function to the tasks that read the documents, so the
    documents are never shuffled and are read once per block.
    """
    columns = ["vec", "words"] if text_weight else ["vec"]
    stats = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("d")).first()
    blocks = _blocks(stats["n"] * max(stats["d"] or 0, 1) * 8, max(ship_bytes, 1))
    hits = []
    for block in range(blocks):
        shipped = queries.where(F.pmod(F.xxhash64("qid"), F.lit(blocks)) == block).select("qid", *columns).toPandas()
        hits.append(_scan_topk(shipped, docs.select("doc_id", *columns), k, text_weight))
    return global_topk(reduce(DataFrame.unionAll, hits), k)


# --- inverted-file index -----------------------------------------------------------

def train_centroids(docs: DataFrame, n_cells: int, *, seed: int = 7, max_train_rows: int = 200_000,
                    max_iter: int = 20) -> np.ndarray:
    """Cluster centroids of the (normalised) vectors, cosine measure.

    Training reads a random sample of at most ``max_train_rows`` vectors, as
    centroids need a representative sample, not every vector; every vector is
    still assigned to a cell afterwards. Returns unit-length centroids.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    n = docs.count()
    sample = docs if n <= max_train_rows else docs.sample(fraction=max_train_rows / n, seed=seed)
    # KMeans passes over its input once per iteration: keep the (bounded)
    # training sample in executor storage instead of re-reading the source.
    # Unit length by ML's vector normaliser: one pass per vector on the JVM.
    raw = sample.select(array_to_vector(F.col("vec")).alias("raw"))
    train = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(raw) \
        .select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=n_cells, distanceMeasure="cosine", seed=seed, maxIter=max_iter,
                       featuresCol="features").fit(train)
    finally:
        train.unpersist()
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    return centers / np.linalg.norm(centers, axis=1, keepdims=True)


class CentroidTree:
    """Finds the nearest of many centroids by way of groups of them.

    A vector is compared with the centre of each group, and then with the
    centroids of the nearest groups only: those that hold several times as many
    as are asked for, and an eighth of all at least.
    """

    def __init__(self, centroids: np.ndarray, rounds: int = 8):
        self.centroids = centroids
        groups = max(1, round(math.sqrt(len(centroids))))
        self.centres = centroids[np.linspace(0, len(centroids) - 1, groups).astype(int)]
        for _ in range(rounds):
            member = np.argmax(centroids @ self.centres.T, axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, member, centroids)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), self.centres)
        member = np.argmax(centroids @ self.centres.T, axis=1)
        self.groups = [np.flatnonzero(member == g) for g in range(groups)]

    def nearest(self, mat: np.ndarray, count: int) -> np.ndarray:
        """Per row of the normalised ``mat``, its ``count`` most similar centroids.

        At most ``SCORES_AT_ONCE`` similarities are held at a time."""
        count, rows = min(count, len(self.centroids)), max(1, SCORES_AT_ONCE // len(self.centroids))
        parts = [self._nearest(mat[at:at + rows], count) for at in range(0, len(mat), rows)]
        return np.concatenate(parts) if parts else np.zeros((0, count), np.int32)

    def _nearest(self, mat: np.ndarray, count: int) -> np.ndarray:
        order = np.argsort(-(mat @ self.centres.T), axis=1, kind="stable")
        sizes = np.array([len(g) for g in self.groups])[order]
        before = np.cumsum(sizes, axis=1) - sizes
        visited = np.zeros(order.shape, bool)
        np.put_along_axis(visited, order, before < max(6 * count, len(self.centroids) // 8), axis=1)
        scores = np.full((len(mat), len(self.centroids)), -np.inf)
        for group, members in enumerate(self.groups):
            rows = np.flatnonzero(visited[:, group])
            scores[np.ix_(rows, members)] = mat[rows] @ self.centroids[members].T
        return np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)


def nearest_cells(vec: Column, centroids: np.ndarray, nprobe: int) -> Column:
    """Ids of the ``nprobe`` centroids most similar to ``vec`` (best first).

    The tree is bounded by the number of cells (a parameter, not the data size)
    and ships with the function to every task.
    """
    tree = CentroidTree(centroids)

    @F.pandas_udf("array<int>")
    def cells(vs: pd.Series) -> pd.Series:
        if len(vs) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(tree.nearest(_matrix(vs), nprobe)))

    return cells(vec)


def default_cells(n: int) -> int:
    """Number of cells: about the square root of the vector count."""
    return int(min(4096, max(1, round(math.sqrt(n)))))


def build_ivf_index(docs: DataFrame, *, n_cells: int | None = None, seed: int = 7,
                    block_rows: int = DOC_BLOCK_ROWS) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to its nearest centroid's cell.

    Returns ``(index, centroids)``; the index has ``(cell, sub, subs, doc_id,
    code, vec)``, where ``sub`` splits cells larger than ``block_rows`` into hash
    sub-blocks.
    Store the index with ``partitionBy("cell")`` so a search reads only the
    probed cells.
    """
    n = docs.count()
    cells = n_cells or default_cells(n)
    centroids = train_centroids(docs, min(cells, max(1, n)), seed=seed)
    return index_rows(assigned_cells(docs, centroids), block_rows), centroids


def assigned_cells(docs: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(doc_id, vec)`` with the nearest ``cell`` and a ``code`` of the vector's
    offset from that cell's centroid."""
    tree = CentroidTree(centroids)

    @F.pandas_udf("cell int, code binary")
    def assign(vs: pd.Series) -> pd.DataFrame:
        mat = _matrix(vs)
        cells = tree.nearest(mat, 1)[:, 0] if len(vs) else np.zeros(0, int)
        return pd.DataFrame({"cell": cells.astype(np.int32), "code": encoded_offsets(mat - centroids[cells]) if len(vs) else []})

    # Called nondeterministic so that Spark does not run it again for a filter on
    # the cell, in a second Python worker of the same task.
    found = assign.asNondeterministic()("vec")
    return docs.select("doc_id", "vec", found.alias("a")).select("doc_id", "vec", "a.cell", "a.code")


def index_rows(assigned: DataFrame, block_rows: int = DOC_BLOCK_ROWS) -> DataFrame:
    """Index rows of ``(doc_id, vec, cell, code)``: cells larger than ``block_rows``
    are split into sub-blocks by a hash of the id."""
    sizes = assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("subs", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_rows))).cast("int"))
    # One row per cell: bounded by the number of cells.
    index = assigned.join(F.broadcast(sizes.select("cell", "subs")), "cell")
    index = index.withColumn("sub", F.pmod(F.xxhash64("doc_id"), F.col("subs")).cast("int"))
    return index.select("cell", "sub", "subs", "doc_id", "code", "vec")


def ann_topk(queries: DataFrame, index: DataFrame, centroids: np.ndarray, k: int,
             nprobe: int, docs: DataFrame | None = None) -> DataFrame:
    """Approximate cosine top-k through an inverted-file index.

    Each query visits the cells of its ``nprobe`` nearest centroids (and every
    sub-block of them). Their codes give ``CANDIDATES`` times ``k`` candidates;
    those are scored by their full vectors, so returned scores are true cosines
    and only recall is approximate. Only the probed cells of a stored index are
    read, and full vectors only of cells with candidates.

    When ``docs`` (the indexed ``(doc_id, vec)`` rows) is given, every query
    gets ``min(k, number of vectors)`` hits: queries whose probed cells hold
    fewer vectors than that are answered by the exact search instead.
    """
    shared_dir(queries.sparkSession)
    candidates = code_candidates(queries, index, centroids, k * CANDIDATES, nprobe).checkpoint()
    cells = [r["cell"] for r in candidates.select("cell").distinct().collect()]  # at most the number of cells
    vectors = index.where(F.col("cell").isin(cells)).select("doc_id", F.col("vec").alias("doc_vec"))
    hits = candidates.select("qid", "doc_id").join(vectors, "doc_id").join(queries.select("qid", "vec"), "qid") \
        .select("qid", "doc_id", cosine(F.col("vec"), F.col("doc_vec")).alias("score"))
    hits = global_topk(hits, k)
    if docs is None:
        return hits
    # At most k rows per query; stored once so the completeness check and the
    # result read the same hits.
    hits = hits.checkpoint()
    need = min(k, index.count())
    full = hits.groupBy("qid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= need).select("qid")
    short = queries.join(full, "qid", "left_anti")
    kept = hits.join(full, "qid", "left_semi")
    if short.isEmpty():
        return kept
    return kept.unionByName(exact_topk(short, docs, k))


def cosine(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((_matrix(a) * _matrix(b)).sum(axis=1) if len(a) else [], dtype="float64")

    return score(a, b)


def code_candidates(queries: DataFrame, index: DataFrame, centroids: np.ndarray, count: int, nprobe: int) -> DataFrame:
    """``(qid, cell, doc_id, score)`` of the ``count`` best documents per query
    by their codes in the probed cells."""
    probes = queries.select("qid", "vec", F.explode(nearest_cells(F.col("vec"), centroids, nprobe)).alias("cell")).checkpoint()
    cells = [r["cell"] for r in probes.select("cell").distinct().collect()]  # at most the number of cells
    probed = index.where(F.col("cell").isin(cells))
    subs = probed.select("cell", "subs").distinct()  # one row per cell
    probes = probes.join(F.broadcast(subs), "cell") \
        .select("qid", "vec", "cell", F.explode(F.sequence(F.lit(0), F.col("subs") - 1)).alias("sub"))

    def score(keys: tuple, asked: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        if len(asked) and len(docs):
            vectors = decoded_offsets(docs["code"], centroids.shape[1])
            vectors += centroids[keys[0]]
            docs = docs.assign(vec=list(vectors))
        return local_topk(asked, docs, count).assign(cell=keys[0])[["qid", "cell", "doc_id", "score"]]

    hits = probes.groupBy("cell", "sub").cogroup(probed.select("cell", "sub", "doc_id", "code").groupBy("cell", "sub")) \
        .applyInPandas(score, "qid long, cell int, doc_id string, score double")
    return global_topk(hits, count)
