"""Exact removal of passages that an earlier document holds already.

A passage is a string of at least ``length`` bytes. To find all of them without
sorting every suffix of the corpus, each window of that length is represented
by its least k-gram. Equal windows have the same k-gram, so only windows whose
k-gram occurs in several documents can repeat. The suffixes that start there
are brought together by k-gram and sorted. In this suffix order, the nearest
suffixes of earlier documents on both sides share the longest prefixes with a
suffix: its longest previous factor. Where that is at least ``length`` bytes
long, the window is a later copy and goes; the first document keeps it.

Whole texts that an earlier document has too go first. They lose everything, and
what they share with others the earlier document shares as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from docframe.llm.textbytes import span_hashes, text_chunks
from docframe.operators.lookup import RIGHT_KEY, join_grouped
from docframe.session import shared_dir
from docframe.sources.tables import read_collection, write_version

#: Bytes that a passage must share with an earlier document.
PASSAGE_BYTES = 50
#: Bytes of the k-grams that bring windows together.
GRAM_BYTES = 16
#: Copies of one text that are compared with its first document in one task.
SPLIT_COPIES = 10_000
#: Suffixes that are sorted together; those of one k-gram go on into the next block.
BLOCK_SUFFIXES = 1 << 19


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one least k-gram: the text of each run,
    its first window's start in the text, its windows, how far after that start
    the k-gram begins, and the k-gram's hash."""
    width = length - gram + 1
    starts = np.arange(max(0, len(data) - gram + 1))
    least, at = span_hashes(data, starts, starts + gram), starts
    done = 1
    while done < width and len(least) > 1:
        step = min(done, width - done)
        first = least[:-step] <= least[step:]
        least, at = np.where(first, least[:-step], least[step:]), np.where(first, at[:-step], at[step:])
        done += step
    windows = np.arange(max(0, len(data) - length + 1))
    text = np.searchsorted(offsets, windows, "right") - 1
    inside = windows + length <= offsets[text + 1]
    least, at, windows, text = least[:len(windows)][inside], at[:len(windows)][inside], windows[inside], text[inside]
    begins = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])))) if len(at) else np.zeros(0, np.int64)
    return text[begins], windows[begins] - offsets[text[begins]], np.diff(np.append(begins, len(at))), (at - windows)[begins], least[begins]


def _runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``gram`` (hash), ``doc_id`` and ``run`` of every run. ``run`` is one number,
    since that takes less room in the shuffle: start, windows and the place of
    the k-gram, as digits to the base ``length``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, offsets, data in text_chunks(batch.column(1)):
                text, start, windows, place, grams = window_runs(data, offsets, length, gram)
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams.view(np.int64)), pa.array(ids[row + text]), pa.array((start * length + windows) * length + place)],
                    ["gram", "doc_id", "run"])

    return docs.mapInArrow(found, "gram long, doc_id long, run long")


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each position the nearest one before it with a smaller value, else -1.

    All pointers jump at once over positions whose values are too large; what a
    pointer has jumped over is never smaller than the value it came from.
    """
    before = np.arange(len(values)) - 1
    todo = np.flatnonzero(before >= 0)
    while len(todo := todo[values[before[todo]] >= values[todo]]):
        before[todo] = before[before[todo]]
        todo = todo[before[todo] >= 0]
    return before


def previous_factors(suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The longest previous factor of each suffix (sorted rows of bytes, cut to
    one length): the bytes it shares with a suffix of an earlier document."""
    factors, whole = np.zeros(len(docs), np.int64), suffixes.shape[1]
    after = len(docs) - 1 - nearest_smaller(docs[::-1])[::-1]
    for other in nearest_smaller(docs), np.where(after < len(docs), after, -1):
        rows = np.flatnonzero((other >= 0) & (factors < whole))
        differ = suffixes[rows] != suffixes[other[rows]]
        factors[rows] = np.maximum(factors[rows], np.where(differ.any(axis=1), differ.argmax(axis=1), whole))
    return factors


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The order of rows of numbers by all columns, equal rows as they came.

    The first column settles most of it. By each further one, only those groups
    of equal beginnings are sorted that are not in order yet.
    """
    order = np.argsort(words[:, 0], kind="stable")
    same = np.diff(words[order, 0]) == 0
    for column in words.T[1:]:
        values = column[order]
        wrong = np.flatnonzero(same & (values[1:] < values[:-1]))
        if len(wrong):
            group = np.concatenate(([0], np.cumsum(~same)))
            unsorted = np.zeros(group[-1] + 1, bool)
            unsorted[group[wrong]] = True
            rows = np.flatnonzero(unsorted[group])
            order[rows] = order[rows[np.lexsort((values[rows], group[rows]))]]
            values = column[order]
        same &= values[1:] == values[:-1]
    return order


def copied_suffixes(suffixes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes (rows of bytes, cut to one length) an earlier document
    has too, and the positions of the first of each kind. Equal suffixes come in
    the order of their documents."""
    padded = np.zeros((len(suffixes), -(-suffixes.shape[1] // 8) * 8), np.uint8)
    padded[:, :suffixes.shape[1]] = suffixes
    words = padded.view(">u8").astype(np.uint64)
    order = suffix_order(words)
    words = words[order]
    fresh = np.concatenate(([True], (words[1:] != words[:-1]).any(axis=1)))
    copied = np.zeros(len(order), bool)
    copied[order] = previous_factors(suffixes[order], docs[order]) == suffixes.shape[1]
    return copied, order[fresh]


def _copied(length: int):
    """For runs sorted by k-gram and document: the spans that earlier documents hold."""
    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, known_docs, last = np.zeros((0, length), np.uint8), np.zeros(0, np.int64), None
        for frame in frames:
            sizes = frame["bytes"].str.len().to_numpy() - length + 1
            blocks = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + BLOCK_SUFFIXES, BLOCK_SUFFIXES))
            for lo, hi in zip(blocks, blocks[1:]):
                part, size = frame.iloc[lo:hi], sizes[lo:hi]
                if not len(part):
                    continue
                data = np.frombuffer(b"".join(part["bytes"]), np.uint8)
                nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                begins = np.repeat(np.cumsum(size + length - 1) - size - length + 1, size) + nth
                grams, docs = np.repeat(part["gram"].to_numpy(), size), np.repeat(part["doc_id"].to_numpy(), size)
                if grams[0] != last:
                    known, known_docs = known[:0], known_docs[:0]
                suffixes = np.concatenate((known, np.lib.stride_tricks.sliding_window_view(data, length)[begins]))
                copied, firsts = copied_suffixes(suffixes, all_docs := np.concatenate((known_docs, docs)))
                copied = copied[len(known):]
                last = grams[-1]
                carried = firsts[np.concatenate((np.full(len(known), grams[0]), grams))[firsts] == last]
                known, known_docs = suffixes[carried], all_docs[carried]
                # Neighbouring copied windows of a run make one span.
                row, edges = np.repeat(np.arange(len(part)), size), np.flatnonzero(copied)
                apart = (np.diff(edges) > 1) | (np.diff(row[edges]) > 0)
                heads, tails = edges[np.append(True, apart)] if len(edges) else edges, edges[np.append(apart, True)] if len(edges) else edges
                start = part["start"].to_numpy()
                yield pd.DataFrame({"doc_id": docs[heads], "text_hash": part["text_hash"].to_numpy()[row[heads]],
                                    "start": start[row[heads]] + nth[heads], "end": start[row[tails]] + nth[tails] + length})
    return judged


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans, which may overlap, and the merged spans."""
    rows = []
    for text, found in zip(texts, spans):
        text, merged = text.as_py() or b"", []
        for span in sorted(found.as_py() or [], key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append({"start": span["start"], "end": span["end"]})
        edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(text)]
        rows.append({"kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), "removed": merged})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def _later_copies(named: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and the digests of its texts that an earlier document has whole."""
    texts = named.where(F.octet_length("text") >= length).select("doc_id", F.md5("text").alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select(F.col("digest").alias(RIGHT_KEY), "first")
    return join_grouped(texts, firsts, "digest", "doc_id", SPLIT_COPIES).where("doc_id > first") \
        .groupBy("doc_id").agg(F.collect_set("digest").alias("copies"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` and read them again. Spark removes the files of the
    shuffles behind them as soon as they are written, which frees that disk."""
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        return write_version(rows, name)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def remove_repeated_text(docs: DataFrame, length: int = PASSAGE_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes) and
    ``removed`` (spans of bytes, none touching another) for every row of ``docs``.

    Documents are compared in the order of ``doc_id``, a bigint. Rows with one id never
    remove each other's text; a row without id keeps all of its own and removes
    nothing. Null and empty texts stay empty. Other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    read = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    named, same_gram = read.where("doc_id is not null"), Window.partitionBy("gram")
    # All joins deal the same rows out by id, so Spark does that once.
    dealt = named.join(_later_copies(named, length), "doc_id", "left") \
        .select("doc_id", "text", F.hash("text").alias("text_hash"), F.coalesce(F.array_contains("copies", F.md5("text")), F.lit(False)).alias("copy"))
    single = dealt.where("not copy").select("doc_id", "text", "text_hash")
    marks = _runs(single.select("doc_id", "text"), length, gram).withColumns({"first": F.min("doc_id").over(same_gram), "last": F.max("doc_id").over(same_gram)}) \
        .where("first < last").groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    marks = _stored(marks, "shared_runs")  # the k-grams of all windows take more room than the texts

    marked = single.join(marks, "doc_id").select("doc_id", "text", "text_hash", F.explode("runs").alias("run")) \
        .withColumn("start", F.expr(f"int(run div {length * length})")) \
        .where(f"start + int(run div {length} % {length}) + {length - 1} <= octet_length(text)")  # else of another text with this id
    # A short hash is enough to bring equal k-grams together.
    suffixes = marked.select(F.expr(f"hash(substring(text, start + 1 + int(run % {length}), {gram}))").alias("gram"), "doc_id", "text_hash", "start",
                             F.expr(f"substring(text, start + 1, int(run div {length} % {length}) + {length - 1})").alias("bytes"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = suffixes.repartition(partitions, "gram").sortWithinPartitions("gram", "doc_id") \
        .mapInPandas(_copied(length), "doc_id long, text_hash int, start int, end int") \
        .groupBy("doc_id").agg(F.collect_set(F.struct("text_hash", "start", "end")).alias("spans"))
    listed = F.transform(F.filter("spans", lambda s: s["text_hash"] == F.col("text_hash")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    own = F.when(F.col("copy"), F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end")))).otherwise(listed)
    cut = arrow_udf(_cut, "kept binary, removed array<struct<start: int, end: int>>").asNondeterministic()
    unnamed = read.where("doc_id is null").withColumns({"text_hash": F.lit(0), "copy": F.lit(False), "spans": F.lit(None).cast(spans.schema["spans"].dataType)})
    return dealt.join(spans, "doc_id", "left").unionByName(unnamed).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", own).alias("c")) \
        .select("doc_id", "n_bytes", "c.kept", "c.removed")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of the rest."""
    found = remove_repeated_text(read_collection(spark, root, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
