"""Ranked lexical search through a length-stratified index.

A document's length enters its score only through the normaliser ``m``.
Documents with equal ``m`` form a stratum, and the postings of a term are
grouped by stratum and, within it, by how often the term occurs (``tf``). So
each group's share of a score, its impact, is computed once for all its
documents. The greatest impacts of a stratum bound every score in it; strata
are visited from the highest bound down, until no bound reaches the results
found so far.

The index is made of blocks of documents, each small enough for one task. Any
number of documents with one term or one length is spread over many blocks, and
each block gives only its best documents per query.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.session import shared_dir
from docframe.sources.tables import read_collection, write_version

#: Results per query.
RESULTS = 10
#: Postings in one block of the index; a longer document is a block of its own.
BLOCK_POSTINGS = 4_000_000
#: Queries that meet a block together.
GROUP_QUERIES = 1000

#: ``groups`` lists stratum, ``tf`` and size of each run of ``docs``, which are
#: positions in the block. The row with the empty term lists the block's
#: documents: their ids in ``docs`` and their normalisers in ``m``.
INDEX = "block long, term string, documents int, m array<long>, tf array<int>, sizes array<int>, docs array<long>"

_FOLDED = bytes(b if b > 0x7F or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A-Z lower-cased."""
    return (text or "").encode().translate(_FOLDED).split()


def collection_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and all their terms with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(terms_of(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, lengths))], "terms": [sum(lengths)]})

    sums = docs.select(F.col("text").cast("string")).mapInArrow(count, "documents long, terms long") \
        .agg(F.sum("documents"), F.sum("terms")).first()
    return sums[0] or 0, sums[1] or 0


class _Block:
    """Documents gathered by one task, until they are turned into index rows."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.terms, self.tf, self.distinct = array("i"), array("i"), array("i")
        self.ids: list[int | None] = []
        self.m = array("q")

    def add(self, doc_id: int | None, counts: Counter, m: int) -> None:
        numbers = self.numbers
        self.terms.extend([numbers.setdefault(t, len(numbers)) for t in counts])
        self.tf.extend(counts.values())
        self.distinct.append(len(counts))
        self.ids.append(doc_id)
        self.m.append(m)

    def rows(self, block: int) -> pa.RecordBatch:
        m, terms, tf = np.array(self.m), np.array(self.terms), np.array(self.tf)
        by_m = np.argsort(m, kind="stable")
        place = np.empty(len(m), np.int64)
        place[by_m] = np.arange(len(m))
        strata, stratum = np.unique(m, return_inverse=True)
        key = terms * np.int64(len(strata)) + np.repeat(stratum, self.distinct)
        order = np.lexsort((tf, key))
        key, tf, docs = key[order], tf[order], np.repeat(place, self.distinct)[order]
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (tf[1:] != tf[:-1])))
        sizes = np.diff(np.append(first, len(key))).astype(np.int32)
        ends = np.arange(len(self.numbers) + 1) * len(strata)
        of_groups, of_docs = np.searchsorted(key[first], ends), np.searchsorted(key, ends)
        listed = lambda own, offsets, values, kind: pa.concat_arrays([pa.array([own], pa.list_(kind)), pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(values, kind))])
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(self.numbers) + 1, block)),
            pa.array([b"", *self.numbers], pa.binary()).cast(pa.string()),
            pa.array(np.append(len(m), np.diff(of_docs)), pa.int32()),
            listed(m[by_m], of_groups, strata[key[first] % len(strata)], pa.int64()),
            listed([], of_groups, tf[first], pa.int32()),
            listed([], of_groups, sizes, pa.int32()),
            listed([self.ids[i] for i in by_m], of_docs, docs, pa.int64()),
        ], [c.split()[0] for c in INDEX.split(", ")])


def build_index(docs: DataFrame, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Index rows of ``docs`` (``doc_id``, ``text``), whole texts; see ``INDEX``.

    Texts without a term, null ones included, are in no block. Repeated rows are
    indexed each, other columns are ignored, an empty table gives no rows. Store
    the result before searching it: blocks follow the tasks that read ``docs``.
    """
    documents, all_terms = collection_size(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if terms := terms_of(text.as_py()):
                    block.add(doc_id, Counter(terms), 100 - 75 + 75 * len(terms) * documents // all_terms)
                if len(block.terms) >= block_postings:
                    yield block.rows(number)
                    number, block = number + 1, _Block()
        if block.ids:
            yield block.rows(number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, INDEX)


class _Postings:
    """One term's postings in a block, cut at the strata."""

    def __init__(self, m: np.ndarray, tf: np.ndarray, sizes: np.ndarray, docs: np.ndarray, strata: np.ndarray):
        impacts = 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * m)
        last = np.flatnonzero(np.append(m[1:] != m[:-1], True))
        self.strata = np.searchsorted(strata, m[last])
        self.highest = impacts[last]  # impacts grow with tf
        self.impacts, self.docs = np.repeat(impacts, sizes), docs
        ends = np.cumsum(sizes)[last].tolist()
        self.parts = dict(zip(self.strata.tolist(), zip([0, *ends], ends)))


def best_documents(weights: list[tuple[_Postings, int]], starts: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents of a block for one query.

    ``starts`` holds the first position of every stratum, and the end.
    """
    bounds = np.zeros(len(starts) - 1, np.int64)
    for postings, weight in weights:
        bounds[postings.strata] += weight * postings.highest
    found, scores, least = ids[:0], bounds[:0], 1
    for stratum in np.argsort(-bounds).tolist():
        if bounds[stratum] < least:
            break
        start = starts[stratum]
        here = np.zeros(starts[stratum + 1] - start, np.int64)
        for postings, weight in weights:
            if part := postings.parts.get(stratum):
                here[postings.docs[part[0]:part[1]] - start] += weight * postings.impacts[part[0]:part[1]]
        if len(good := np.flatnonzero(here >= least)):
            found, scores = np.append(found, ids[start + good]), np.append(scores, here[good])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if len(best) == k:
                least = scores[-1]  # an equal score may still win by its id
    return found, scores


def _query_terms(queries: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(q, t.decode(), n) for q, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for t, n in Counter(terms_of(text.as_py())).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.string(), pa.int64()))], ["query", "term", "times"])

    return queries.select("query", F.col("text").cast("string")).mapInArrow(count, "query long, term string, times long")


def search(index: DataFrame, items: DataFrame, k: int = RESULTS, group_queries: int = GROUP_QUERIES) -> DataFrame:
    """The ``k`` best documents of a stored ``index`` for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs the more, the fewer documents hold it, and counts as often as
    the item repeats it. Equal scores rank by ascending ``doc_id``. Documents
    with score 0 are no results, so items without terms, or with unknown ones
    only, get no rows. Equal item rows count once; different texts under one
    ``item_id`` are ranked each. Either table may be empty.
    """
    shared_dir(index.sparkSession)
    queries = items.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()).checkpoint()
    groups = -(-queries.count() // group_queries) or 1
    terms = _query_terms(queries)
    held = index.groupBy("term").agg(F.sum("documents").alias("df"))
    documents = index.where("term = ''").agg(F.sum("documents")).first()[0] or 0
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    asked = terms.join(held, "term").withColumn("weight", weight).where("weight > 0") \
        .withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups))) \
        .groupBy("group", "term").agg(F.collect_list("query").alias("queries"), F.collect_list("weight").alias("weights"))
    none = F.array().cast("array<long>")
    listing = index.sparkSession.range(groups).select(F.col("id").alias("group"), F.lit("").alias("term"), none.alias("queries"), none.alias("weights"))
    asked = asked.unionByName(listing).checkpoint()  # stored, so that Spark may split a frequent term's blocks

    def best(table: pa.Table) -> pa.Table:
        columns = {name: table.column(name).combine_chunks() for name in table.column_names}
        rows = {name: [columns[name][i].values.to_numpy(zero_copy_only=False) for i in range(len(table))]
                for name in ("m", "tf", "sizes", "docs", "queries", "weights")}
        names = columns["term"].to_pylist()
        listed = names.index("")
        strata, starts = np.unique(rows["m"][listed], return_index=True)
        ids, starts, wanted = columns["docs"][listed].values, np.append(starts, len(rows["m"][listed])), {}
        for i, name in enumerate(names):
            if name:
                postings = _Postings(*(rows[c][i] for c in ("m", "tf", "sizes", "docs")), strata)
                for query, weight in zip(rows["queries"][i].tolist(), rows["weights"][i].tolist()):
                    wanted.setdefault(query, []).append((postings, weight))
        # Documents without id rank behind those with one.
        ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        found = [(query, *best_documents(weights, starts, ids, k)) for query, weights in wanted.items()]
        docs = np.concatenate([ids[:0], *(f[1] for f in found)])
        return pa.table({"query": np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found]),
                         "doc_id": pa.array(docs, mask=docs == np.iinfo(np.int64).max),
                         "score": np.concatenate([ids[:0], *(f[2] for f in found)])})

    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return index.drop("documents").join(asked, "term").groupBy("group", "block") \
        .applyInArrow(best, "query long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k) \
        .join(queries, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark text."""
    index = write_version(build_index(read_collection(spark, root, "documents")), "ranked_index")
    return search(index, read_collection(spark, root, "benchmark"))
