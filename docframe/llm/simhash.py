"""Near-duplicate documents by SimHash and a self-join of binary tries.

A document's fingerprint holds, for each of 64 bits, what most of its word
shingles' hashes hold. Documents whose fingerprints differ in few bits are
linked, and linked documents form a component.

Links come from a trie self-join: pairs of trie nodes are walked down together,
their differing bits are added up, and a pair is dropped as soon as it exceeds
the allowed distance. To spread the work, the 64 bits are cut into one block
more than that distance. Two fingerprints within the distance agree on at least
one whole block, so for every block a trie is built over each group of
fingerprints that agree there. Groups above a fixed size are split into parts
that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.components import connected_components
from docframe.session import shared_dir
from docframe.sources.tables import read_collection

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints of a group that meet in one task; larger groups are split.
GROUP_LIMIT = 500_000
#: Node pairs that are walked down at once, and leaf pairs compared at once.
PAIRS_AT_ONCE = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_U64 = np.uint64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """Fingerprint of a UTF-8 text as an unsigned 64-bit number; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[:1 - shingle_words], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 100_000):
        spans = zip(starts[at:at + 100_000].tolist(), ends[at:at + 100_000].tolist())
        hashes = np.fromiter((digest(line[a:b], seed) for a, b in spans), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = np.fromiter((simhash(t or b"", shingle_words) for t in texts), _U64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(hashed, "doc_id long, fingerprint long")


def trie_links(values: np.ndarray, groups: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value, the position of one value of its cluster within its group.

    ``values`` are sorted within ``groups``. All groups' tries are walked at
    once. A node is a range of the sorted values that share their first bits;
    linked positions are merged as they are found, so dense clusters never
    become lists of pairs.
    """
    n = len(values)
    cluster = np.arange(n)
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if n else np.zeros(0, np.int64)
    last = np.append(first[1:], n)[:len(first)]
    ones: dict[int, np.ndarray] = {}

    def split(lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
        if depth not in ones:
            bit = (values >> _U64(63 - depth)) & _U64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        return hi - (ones[depth][hi] - ones[depth][lo])

    stack = [(0, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, pairs[:, PAIRS_AT_ONCE:]), (depth, pairs[:, :PAIRS_AT_ONCE])]
            continue
        a, a_end, b, b_end, differing = pairs
        few = (a_end - a) * (b_end - b) <= 16
        if depth == 64 or few.any():
            done = few | (depth == 64)
            _merge_leaves(values, cluster, pairs[:, done], max_distance)
            a, a_end, b, b_end, differing = pairs[:, ~done]
        if not len(a):
            continue
        mid, b_mid, other = split(a, a_end, depth), split(b, b_end, depth), a != b
        below = np.concatenate([
            np.stack([a, mid, b, b_mid, differing]),
            np.stack([mid, a_end, b_mid, b_end, differing]),
            np.stack([a, mid, b_mid, b_end, differing + 1]),
            np.stack([mid, a_end, b, b_mid, differing + 1])[:, other],
        ], axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_distance)
        stack.append((depth + 1, below[:, alive]))
    return cluster


def _merge_leaves(values: np.ndarray, cluster: np.ndarray, pairs: np.ndarray, max_distance: int) -> None:
    """Compare the values below node pairs and merge the clusters of those that link."""
    sizes = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + 1, PAIRS_AT_ONCE), "right")
    for lo, hi in zip(cuts, [*cuts[1:], len(sizes)]):
        a, _, b, b_end, _ = pairs[:, lo:hi]
        size, width = sizes[lo:hi], np.repeat(b_end - b, sizes[lo:hi])
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        i, j = np.repeat(a, size) + nth // width, np.repeat(b, size) + nth % width
        near = np.bitwise_count(values[i] ^ values[j]) <= max_distance
        i, j = i[near], j[near]
        while len(i):
            x, y = cluster[i], cluster[j]
            np.minimum.at(cluster, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := cluster[cluster], cluster):
                cluster[:] = up
            open_ = cluster[i] != cluster[j]
            i, j = i[open_], j[open_]


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE,
                      group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``distinct`` (``node``,
    ``fingerprint``) whose fingerprints differ in at most ``max_distance`` bits."""
    blocks = max_distance + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    # Rotated left until the block comes first: the trie then starts with the bits that agree.
    turned = [F.struct(F.lit(k).alias("block"), (
        F.shiftleft("fingerprint", lo).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - lo)) if lo else F.col("fingerprint")
    ).alias("bits"), F.lit(hi - lo).alias("width")) for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    rows = distinct.select("node", F.explode(F.array(*turned)).alias("t")).select(
        "node", "t.block", "t.bits", F.expr("shiftrightunsigned(t.bits, 64 - t.width)").alias("agreed"))
    # At most 2 ** width rows per block, whatever the number of documents.
    parts = rows.groupBy("block", "agreed").agg(F.ceil(F.count("*") / group_limit).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.greatest(part, other) * F.col("parts") + F.least(part, other)))
    rows = rows.join(F.broadcast(parts), ["block", "agreed"], "left").withColumn("meeting", F.explode(meets))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"node": [], "bits": [], "group": []}, dtype=np.int64), *frames])
        bits, group = frame["bits"].to_numpy().view(_U64), frame["group"].to_numpy()
        order = np.lexsort((bits, group))
        node = frame["node"].to_numpy()[order]
        cluster = trie_links(bits[order], group[order], max_distance)
        moved = cluster != np.arange(len(cluster))
        yield pd.DataFrame({"a": node[moved], "b": node[cluster[moved]]})

    group = F.xxhash64("block", "agreed", "meeting").alias("group")
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select("node", "bits", group).repartition(partitions, "group").mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` linked directly or through others, for every row of ``docs``.

    A text without words (null, empty or blank) has fingerprint 0 and links
    like any other. Repeated rows stay and share their component. A row without
    ``doc_id`` keeps a null component unless a document with an id links to it.
    Other columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(fingerprint_links(distinct.where("node is not null"), max_distance))
    component = distinct.join(found, distinct["node"] == found["id"], "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(read_collection(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
