"""Whitening of embeddings: components with unit variance and no correlation.

The scatter matrix is summed over distinct vectors, in the tasks that read
them. It is as small as the embeddings are wide, so it is factored on the
driver: pivoted Cholesky gives a triangular factor of the covariance, and
one-sided Jacobi rotations make that factor's columns orthogonal. Their squared
norms are the eigenvalues and their directions the components. The covariance's
condition enters only by its square root this way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.sources.tables import read_collection, write_version

#: Steps per unit that entries are rounded down to.
STEPS = 256
#: Components that are returned.
COMPONENTS = 4


@dataclass
class Whitening:
    """Statistics of the distinct vectors, and the components by falling eigenvalue."""
    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # one per column
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exactly."""
        return self.n * x - self.sums

    def __call__(self, x: np.ndarray, k: int) -> np.ndarray:
        return self.centred(x) / self.n @ self.components[:, :k] / np.sqrt(self.eigenvalues[:k])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix`` and a column per rank.

    Rows keep the matrix's order; sorted by pivot the factor is triangular.
    """
    rest, columns = np.diag(matrix).copy(), np.zeros((len(matrix), 0))
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    while columns.shape[1] < len(matrix) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0
        rest = np.maximum(rest - column * column, 0)
        rest[pivot] = 0
        columns = np.column_stack((columns, column))
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal, the longest first.

    Each step rotates disjoint pairs; a sweep of steps meets every pair once.
    """
    columns = factor.copy()
    count = columns.shape[1]
    ring = np.arange(count + count % 2)
    rotated = count > 1
    while rotated:
        rotated = False
        for _ in range(len(ring) - 1):
            p, q = ring[:len(ring) // 2], ring[:len(ring) // 2 - 1:-1]
            p, q = np.minimum(p, q)[(p < count) & (q < count)], np.maximum(p, q)[(p < count) & (q < count)]
            left, right = columns[:, p], columns[:, q]
            a, b, ab = (left * left).sum(0), (right * right).sum(0), (left * right).sum(0)
            turn = np.abs(ab) > len(columns) * np.finfo(float).eps * np.sqrt(a * b)
            if turn.any():
                rotated = True
                zeta = (b - a)[turn] / (2 * ab[turn])
                tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.sqrt(1 + zeta * zeta))
                cosine = 1 / np.sqrt(1 + tangent * tangent)
                sine = cosine * tangent
                columns[:, p[turn]] = cosine * left[:, turn] - sine * right[:, turn]
                columns[:, q[turn]] = sine * left[:, turn] + cosine * right[:, turn]
            ring[1:] = np.roll(ring[1:], 1)
    return columns[:, np.argsort(-(columns * columns).sum(0), kind="stable")]


def stepped(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the entries in whole steps, and drop rows whose vector is
    null, empty, or holds a null or non-finite entry."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = vectors.withColumn("x", F.col(column).cast("array<double>")).where((F.size("x") > 0) & F.forall("x", entry))
    return usable.withColumn("x", F.transform("x", lambda c: F.floor(c * STEPS)))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        yield batch, batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(fit: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], float]:
    """Entries of the matrix ``of(vectors)``, summed over all vectors: one matrix per task, then Spark's sum."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(x) for _, x in _matrices(batches, width)), start=np.zeros((1, 1), np.int64))
        if total.shape[1] > 1 or total.any():
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "value": total.ravel()})

    rows = fit.select("x").mapInArrow(partial, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(r["i"], r["j"]): r["value"] for r in rows.collect()}  # at most width * width rows


def _as_matrix(entries: dict[tuple[int, int], float], rows: int, columns: int, kind: type) -> np.ndarray:
    return np.array([[entries.get((i, j), 0) for j in range(columns)] for i in range(rows)], kind)


def fit_whitening(fit: DataFrame) -> Whitening | None:
    """Fit to a stored table of distinct vectors ``x`` of one width; ``None`` without any."""
    first = fit.first()
    if first is None:
        return None
    width, n = len(first["x"]), fit.count()
    sums = _as_matrix(_summed(fit, width, lambda x: x.sum(0, keepdims=True), "long"), 1, width, np.int64)[0]
    middle = np.rint(sums / n).astype(np.int64)  # whole, so that products of centred entries are exact

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)
        return centred.T @ centred

    off = (sums - n * middle) / n
    covariance = _as_matrix(_summed(fit, width, scatter, "double"), width, width, float) / n - np.outer(off, off)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns * columns).sum(0)
    return Whitening(n, sums, eigenvalues, columns / np.sqrt(eigenvalues), float(np.trace(covariance)))


def identity_error(fit: DataFrame, model: Whitening, k: int) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    k = min(k, len(model.eigenvalues))
    products = _summed(fit, len(model.sums), lambda x: (w := model(x, k)).T @ w, "double")
    return float(np.abs(_as_matrix(products, k, k, float) / model.n - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, k: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Per usable row of ``vectors`` (``vec_id``, ``column``): ``whitened``, its
    ``k`` values; ``deviation``, the squared distance of ``n * x`` from the sum
    of all vectors; ``explained``, each component's share of the variance; ``n``
    and ``identity_error``.

    The fit counts equal vectors once, however often they are repeated, while
    every row gets its result. Rows with a null, empty or non-finite vector are
    left out, and so are those of another width than most distinct vectors (the
    wider, if equally many). There are no more components than the vectors span: equal
    vectors have none. ``deviation`` is null beyond a long. Other columns are
    ignored; an empty table gives no rows.
    """
    rows = stepped(vectors.select("vec_id", F.col(column).alias("embedding")))
    distinct = write_version(rows.select("x").distinct(), "distinct_vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    fit = distinct.where(F.size("x") == width)
    model = fit_whitening(fit)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(fit, model, k), min(k, len(model.eigenvalues))
    explained = model.eigenvalues[:k] / (model.trace or 1)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, width):
            centred = model.centred(x)
            beyond = (centred.astype(float) ** 2).sum(1) >= 2.0 ** 63
            lists = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(np.full(len(x), model.n)), pa.array((centred * centred).sum(1), mask=beyond),
                lists(model(x, k)), lists(np.tile(explained, len(x))), pa.array(np.full(len(x), error))], [c.split()[0] for c in schema.split(", ")])

    return rows.where(F.size("x") == width).select(F.col("vec_id").cast("long"), "x").mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding, a row each."""
    rows = whiten(read_collection(spark, root, "embeddings"))
    return rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))) \
        .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
