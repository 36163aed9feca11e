"""Benchmark passages in training documents, found by winnowing.

Every window of consecutive benchmark words is represented by the least hash of
its k-grams. A training document's windows are represented in the same way, so
a shared window always has the same fingerprint on both sides. Windows whose
fingerprints meet are compared word for word, and the words of all equal
windows together are the extent of the hits.

A bit map of the benchmark's fingerprints, of fixed size, goes to the tasks
that read the documents. It only saves work: documents' windows that it lets
pass are joined with the benchmark's windows, so its false hits change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.textbytes import mixed, sliding_min, span_hashes, text_chunks
from docframe.session import shared_dir
from docframe.sources.tables import read_collection

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Bits of the fingerprint map: 4 MB, whatever the size of the benchmark.
MAP_BITS = 25

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_WINDOWS = "array<struct<at: long, n: int, words: string>>"


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-cased texts, and each text's first word."""
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    change = inside[1:] != inside[:-1]
    # A word ends with its text, also where the next text goes on without a gap.
    joints = offsets[(offsets > 0) & (offsets < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts = np.sort(np.concatenate((np.flatnonzero(change & inside[1:]), np.unique(joints))))
    ends = np.sort(np.concatenate((np.flatnonzero(change & inside[:-1]), np.unique(joints))))
    return starts, ends, np.searchsorted(starts, offsets)


def window_fingerprints(words: np.ndarray, length: int, gram_words: int) -> np.ndarray:
    """For each window of ``length`` word hashes, the least hash of its k-grams."""
    gram = min(gram_words, length)
    if len(words) < length:
        return np.zeros(0, np.uint64)
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x100000001B3) + words[k:len(words) - gram + 1 + k]
    return sliding_min(mixed(grams), length - gram + 1)


def _windows(texts: DataFrame, key: str, lengths: list[int] | None, window_words: int, gram_words: int,
             wanted: np.ndarray | None) -> DataFrame:
    """Per row: ``key``, ``n_words`` and its windows of the given lengths whose
    fingerprints are ``wanted``. Without ``lengths``, a text has windows of
    ``window_words`` words, or one of all its words if they are fewer."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                data = _LOWER[data]
                starts, ends, first = word_spans(data, offsets)
                counts, hashes = np.diff(first), span_hashes(data, starts, ends)
                windows: list[list] = [[] for _ in counts]
                for length in lengths or range(1, window_words + 1):
                    prints = window_fingerprints(hashes, length, gram_words)
                    at = np.arange(len(prints))
                    if wanted is not None:
                        at = at[wanted[prints >> np.uint64(64 - MAP_BITS)]]
                    text = np.searchsorted(first, at, "right") - 1
                    fits = at + length <= first[text + 1]
                    if lengths is None and length < window_words:
                        fits &= counts[text] == length
                    for i, t in zip(at[fits].tolist(), text[fits].tolist()):
                        words = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i:i + length], ends[i:i + length]))
                        windows[t].append({"at": i - int(first[t]), "n": length, "words": words.decode("utf-8", "replace")})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(counts)), pa.array(counts),
                    pa.array(windows, pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int32()), ("words", pa.string())])))],
                    [key, "n_words", "windows"])

    kind = dict(texts.dtypes)[key]
    return texts.select(key, F.col("text").cast("binary")).mapInArrow(found, f"`{key}` {kind}, n_words long, windows {_WINDOWS}")


def fingerprint_map(windows: DataFrame, gram_words: int = GRAM_WORDS) -> np.ndarray:
    """Which fingerprints, by their first bits, occur among ``windows`` (``words``)."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, offsets, data in text_chunks(batch.column(0)):
                starts, ends, first = word_spans(data, offsets)
                hashes = span_hashes(data, starts, ends)
                out += [int(window_fingerprints(hashes[a:b], b - a, gram_words)[0]) >> (64 - MAP_BITS)
                        for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64())], ["slot"])

    packed = windows.select(F.col("words").cast("binary")).mapInArrow(slots, "slot long") \
        .groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
    words = np.zeros(1 << MAP_BITS - 6, np.int64)
    for row in packed.toLocalIterator():  # at most 2 ** (MAP_BITS - 6) rows
        words[row["word"]] = row["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  gram_words: int = GRAM_WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``, ``n_hit`` (words
    inside any window of a benchmark text), ``items`` (the ids, as strings, of
    the benchmark texts with a window here, sorted) and ``spans`` (first word
    and word count of each equal window).

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z. A benchmark text (``item_id``, ``text``) shorter than a
    window is one window. Null and empty texts have no words. Repeated rows are
    judged each; a benchmark text without id counts towards hits but is not
    listed. Without documents the result is empty, without benchmark texts
    nothing is hit.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    windows = _windows(benchmark, "item_id", None, window_words, gram_words, None) \
        .select(F.col("item_id").cast("string"), F.explode("windows").alias("w")) \
        .groupBy("w.words", "w.n").agg(F.sort_array(F.collect_set("item_id")).alias("items")).checkpoint()
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # at most window_words rows
    wanted = spark.sparkContext.broadcast(np.packbits(fingerprint_map(windows, gram_words)))
    read = docs.select("doc_id", "text")
    rows = _read_windows(read, lengths, window_words, gram_words, wanted) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    hits = rows.select("row", F.explode("windows").alias("w")).select("row", "w.*") \
        .join(windows.select("words", "items"), "words")
    by_row = hits.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "n"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    reach = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["at"] + s["n"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["at"] + s["n"] - F.greatest(a["end"], s["at"]))).alias("n")), lambda a: a["n"])
    return rows.drop("windows").join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce(reach, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")


def _read_windows(docs: DataFrame, lengths: list[int], window_words: int, gram_words: int, wanted) -> DataFrame:
    class Shared:
        """The broadcast map, unpacked once per task."""
        bits = None

        def __getitem__(self, slots):
            if self.bits is None:
                self.bits = np.unpackbits(wanted.value).astype(bool)
            return self.bits[slots]

    return _windows(docs, "doc_id", lengths or [window_words], window_words, gram_words, Shared())


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and a
    digest of the benchmark texts concerned."""
    found = contamination(read_collection(spark, root, "documents"), read_collection(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
