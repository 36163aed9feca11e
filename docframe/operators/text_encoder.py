"""A text encoder that is trained on a collection's own texts.

Words are weighted by their rarity, and the matrix of texts and words is reduced
by a truncated singular value decomposition. Words that keep the same company
get similar vectors, so two texts on one subject are close even when they share
no word. A text's embedding is the sum of its words' vectors, at unit length.

The decomposition multiplies the matrix with a few hundred directions at once.
Each pass reads the training texts in Spark tasks; only the word vectors, whose
number is bounded, pass through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators.embed import TOKEN_RE
from docframe.session import shared_dir

#: Width of an embedding.
DIMS = 384
#: Words with a vector: those in most texts.
VOCABULARY = 20_000
#: Texts read for training; more are sampled. Word statistics settle well below that.
TRAINING_TEXTS = 200_000
#: Passes over the training texts. Each brings the directions closer to the leading ones.
PASSES = 4
#: Directions beyond ``DIMS`` that are carried along, which speeds up the approach.
SPARE = 16
#: Tasks that sum over the training texts, each into a matrix of its own.
TRAINING_TASKS = 16
_BLOCK = 1000  # words whose sums travel together

_WORD = regex.compile(TOKEN_RE)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class WordVectorEncoder:
    """Encoder over broadcast word vectors: ``(numbers by word, matrix)``."""

    words: Broadcast

    def encode(self, texts: list[str]) -> np.ndarray:
        numbers, vectors = self.words.value
        out = np.zeros((len(texts), vectors.shape[1]))
        for row, text in enumerate(texts):
            counts = Counter(numbers[w] for w in words_of(text) if w in numbers)
            if counts:
                out[row] = np.fromiter(counts.values(), float) @ vectors[list(counts)]
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=out, where=norms > 0)


def _vocabulary(texts: DataFrame, size: int) -> tuple[dict[str, int], np.ndarray]:
    """Numbers of the ``size`` words in most texts, at least two, and their weights."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(set(words_of(text.as_py())))
            if len(counts) > 500_000:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = texts.mapInArrow(held, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where("n > 1").orderBy(F.desc("n"), "word").limit(size).collect()
    return {r["word"]: i for i, r in enumerate(rows)}, np.log((1 + texts.count()) / np.array([r["n"] for r in rows], float))


def _multiplied(texts: DataFrame, numbers: Broadcast, directions: np.ndarray) -> np.ndarray:
    """``A.T @ A @ directions``, where ``A`` has a unit row of weighted word counts per text."""
    shared = texts.sparkSession.sparkContext.broadcast(directions)
    width = directions.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, weights), total = numbers.value, np.zeros_like(shared.value)
        for batch in batches:
            for text in batch.column(0):
                counts = Counter(words[w] for w in words_of(text.as_py()) if w in words)
                at = list(counts)
                row = np.fromiter(counts.values(), float) * weights[at]
                if norm := np.linalg.norm(row):
                    row /= norm
                    total[at] += np.outer(row, row @ shared.value[at])
        starts = range(0, len(total), _BLOCK)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(starts)), pa.int32()), "sums": [total[s:s + _BLOCK].tobytes() for s in starts]})

    def added(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s.as_py()) for s in table.column("sums"))
        return pa.table({"block": table.column("block")[:1], "sums": [sums.tobytes()]})

    schema = "block int, sums binary"
    blocks = texts.mapInArrow(multiply, schema).groupBy("block").applyInArrow(added, schema).orderBy("block").collect()
    shared.destroy()
    return np.concatenate([np.frombuffer(b["sums"]).reshape(-1, width) for b in blocks])


def train_text_encoder(texts: DataFrame, path: str, column: str = "text", dims: int = DIMS, vocabulary: int = VOCABULARY,
                       training_texts: int = TRAINING_TEXTS, seed: int = 7) -> None:
    """Train on ``column`` of ``texts`` and store the word vectors at ``path``.

    Null and empty texts teach nothing, equal texts count once. Words of a
    single text get no vector. Texts without two of them in common train an
    encoder without words, which gives zero vectors.
    """
    spark = texts.sparkSession
    shared_dir(spark)
    known = texts.select(F.col(column).alias("text")).where("text <> ''").distinct()
    share = training_texts / max(known.count(), 1)
    known = known if share >= 1 else known.sample(share, seed)
    known = known.repartition(TRAINING_TASKS).checkpoint()
    words, weights = _vocabulary(known, vocabulary)
    vectors = np.zeros((len(words), dims))
    if words:
        numbers = spark.sparkContext.broadcast((words, weights))
        directions = np.random.default_rng(seed).normal(size=(len(words), min(dims + SPARE, len(words))))
        for _ in range(PASSES):
            directions = np.linalg.qr(_multiplied(known, numbers, directions))[0]
        strength, turn = np.linalg.eigh(directions.T @ _multiplied(known, numbers, directions))
        leading = (directions @ turn[:, np.argsort(-strength)])[:, :dims]
        vectors[:, :leading.shape[1]] = leading * weights[:, None]
    rows = [(w, v.tolist()) for w, v in zip(words, vectors)]
    spark.createDataFrame(rows, "word string, vector array<float>").write.parquet(path)


def load_text_encoder(spark: SparkSession, path: str) -> WordVectorEncoder:
    """The encoder stored at ``path``; its words are at most ``VOCABULARY``."""
    rows = spark.read.parquet(path).collect()
    matrix = np.array([r["vector"] for r in rows], np.float32) if rows else np.zeros((0, DIMS), np.float32)
    return WordVectorEncoder(spark.sparkContext.broadcast(({r["word"]: i for i, r in enumerate(rows)}, matrix)))
