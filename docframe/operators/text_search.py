"""Text index (postings and vocabulary) and term, all-term and fuzzy search.

The index is a pair of batch tables. Postings hold one row per distinct
``(path, term, doc_id)``, range-partitioned and sorted by term, so a search for
a few terms reads only the row groups whose term range covers them (Parquet
min/max statistics). The vocabulary holds per ``(path, term)`` the document
count and the number of occurrences.

Beside them lie the spellings of the vocabulary with up to two letters left out.
Two words within two edits have such a spelling in common, so typos are found by
equality instead of a comparison with every word.

Searches come in two access paths that return the same set: a scan of the
collection testing each document's tokens, which needs no index and no
shuffle, and an index lookup of the query terms in the postings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.text import query_terms, tokens, within_edits


def string_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, bool]]:
    """Every string leaf of ``schema`` as ``(path, is_array_element)``.

    Structs are walked recursively; arrays of strings count as string fields
    whose elements are indexed one by one. This is the "dynamic" mapping: all
    searchable fields, whatever the collection's schema.
    """
    out: list[tuple[str, bool]] = []
    for field in schema.fields:
        path = prefix + field.name
        dtype = field.dataType
        if isinstance(dtype, T.StringType):
            out.append((path, False))
        elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
            out.append((path, True))
        elif isinstance(dtype, T.StructType):
            out.extend(string_paths(dtype, path + "."))
    return out


def token_occurrences(df: DataFrame, paths: Sequence[tuple[str, bool]], doc_id: str = "_id") -> DataFrame:
    """One row per token occurrence: ``(path, term, doc_id)`` with repeats.

    All paths are read in a single pass: each document yields an array of
    ``(path, tokens)`` pairs that is exploded twice.
    """
    per_path = []
    for path, is_array in paths:
        col = F.col(path)
        if is_array:
            toks = F.flatten(F.transform(F.filter(col, lambda e: e.isNotNull()), lambda e: tokens(e)))
        else:
            toks = tokens(col)
        per_path.append(F.struct(F.lit(path).alias("path"), toks.alias("toks")))
    exploded = df.select(F.col(doc_id).alias("doc_id"), F.explode(F.array(*per_path)).alias("p"))
    return exploded.select(F.col("p.path").alias("path"), F.explode("p.toks").alias("term"), "doc_id")


def postings(occurrences: DataFrame) -> DataFrame:
    """Distinct ``(path, term, doc_id)``: a term repeated in a document counts once."""
    return occurrences.distinct()


def vocabulary(occurrences: DataFrame) -> DataFrame:
    """Per ``(path, term)``: distinct documents and total occurrences.

    Two aggregation levels, both partially aggregated before their shuffle, so a
    very frequent term costs one partial row per task, not one row per use.
    """
    per_doc = occurrences.groupBy("path", "term", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("path", "term").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("n").alias("occurrences"))


#: Letters that may be left out of an indexed word, so edits that its index finds.
SPELLING_EDITS = 2
#: Letters of a word that its spellings are made of, which bounds their number.
SPELLED_LETTERS = 10


def spellings(term: Column, edits: int = SPELLING_EDITS) -> Column:
    """The first letters of ``term`` with up to ``edits`` of them left out.

    Words within ``edits`` edits share one: of their first letters, at most that
    many have no partner among the other's.
    """
    without = lambda word: F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    found = last = F.array(F.substring(term, 1, SPELLED_LETTERS))
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, without)))
        found = F.array_union(found, last)
    return found


def spelling_index(vocab: DataFrame) -> DataFrame:
    """``(spelling, path, term)`` of a vocabulary, sorted for lookups by spelling."""
    rows = vocab.select(F.explode(spellings(F.col("term"))).alias("spelling"), "path", "term")
    return rows.repartitionByRange("spelling", "term").sortWithinPartitions("spelling")


def expand_by_spelling(index: DataFrame, path: str, query: str | None, max_edits: int = 2) -> DataFrame:
    """``expand_fuzzy_terms`` through a stored spelling index of ``path``'s terms.

    The query's spellings are a few dozen values. They go to the scan in lists
    short enough for Parquet to skip every row group without one of them.
    """
    if max_edits > SPELLING_EDITS:
        return expand_fuzzy_terms(index.where(F.col("path") == path).select("term").distinct(), query, max_edits)
    asked = index.sparkSession.range(1).select(F.explode(query_terms(query)).alias("query_term")) \
        .select("query_term", F.explode(spellings(F.col("query_term"), max_edits)).alias("spelling"))
    values = sorted({r["spelling"] for r in asked.collect()})
    wanted = F.lit(False)
    for at in range(0, len(values), 10):
        wanted = wanted | F.col("spelling").isin(values[at:at + 10])
    near = index.where((F.col("path") == path) & wanted).join(F.broadcast(asked), "spelling").select("query_term", "term").distinct()
    return near.withColumn("distance", F.levenshtein("term", "query_term", max_edits)).where("distance >= 0")


def sorted_for_storage(post: DataFrame) -> DataFrame:
    """Range-partition and sort postings by term, the index's access key.

    The range key continues with path and document, so the postings of a term
    found in a large share of documents are split over several tasks and
    files instead of filling one.
    """
    return post.repartitionByRange("term", "path", "doc_id").sortWithinPartitions("term", "path", "doc_id")


def index_stats(df: DataFrame, paths: Sequence[tuple[str, bool]], post: DataFrame,
                doc_id: str = "_id") -> DataFrame:
    """Per path: all documents, documents with at least one token there, the
    rest, distinct terms and distinct (term, document) postings.

    Coverage comes from one pass over the collection (each document emits one
    row per path); term and posting counts from the postings table.
    """
    flags = []
    for path, is_array in paths:
        col = F.col(path)
        if is_array:
            has = F.exists(col, lambda e: F.size(tokens(e)) > 0)
        else:
            has = F.size(tokens(col)) > 0
        flags.append(F.struct(F.lit(path).alias("path"), F.coalesce(has, F.lit(False)).alias("has")))
    coverage = df.select(F.explode(F.array(*flags)).alias("f")).groupBy(F.col("f.path").alias("path")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("f.has")).alias("indexed_documents"))
    per_path = post.groupBy("path").agg(
        F.count_distinct("term").alias("terms"),
        F.count(F.lit(1)).alias("postings"))
    out = coverage.join(per_path, "path", "left")
    return out.select(
        "path", "documents", "indexed_documents",
        (F.col("documents") - F.col("indexed_documents")).alias("unindexed_documents"),
        F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"))


def term_match(doc_tokens: Column, terms: Column, match: str = "any", fuzzy: bool = False,
               max_edits: int = 2) -> Column:
    """Predicate: the document's tokens hold any (or every) query term,
    exactly or within ``max_edits`` edits. An empty query matches nothing and
    a null text never matches."""
    if fuzzy:
        def hit(q):
            return F.exists(doc_tokens, lambda t: within_edits(t, q, max_edits))
    else:
        def hit(q):
            return F.array_contains(doc_tokens, q)
    if match == "any":
        test = F.arrays_overlap(doc_tokens, terms) if not fuzzy else F.exists(terms, hit)
    elif match == "all":
        test = F.forall(terms, hit)
    else:
        raise ValueError("match must be 'any' or 'all'")
    return F.coalesce(doc_tokens.isNotNull() & (F.size(terms) > 0) & test, F.lit(False))


def search_text(df: DataFrame, path: str, query: str | None, *, match: str = "any",
                fuzzy: bool = False, max_edits: int = 2) -> DataFrame:
    """Documents whose ``path`` matches ``query`` (scan access path)."""
    return df.where(term_match(tokens(F.col(path)), query_terms(query), match, fuzzy, max_edits))


def search_postings(df: DataFrame, post: DataFrame, path: str, query: str | None, *,
                    match: str = "any", doc_id: str = "_id") -> DataFrame:
    """Documents whose ``path`` matches ``query`` (index access path).

    The query's terms are a handful of values derived from the query text, so
    they are materialised on the driver and pushed into the postings scan as an
    ``IN`` filter, where the term-sorted layout prunes row groups.
    """
    spark = df.sparkSession
    terms = spark.range(1).select(query_terms(query).alias("t")).first()["t"]
    if not terms:
        return df.limit(0)
    hits = post.where((F.col("path") == path) & F.col("term").isin(terms))
    if match == "all":
        hits = hits.groupBy("doc_id").agg(F.count_distinct("term").alias("n")) \
            .where(F.col("n") == len(terms))
    elif match != "any":
        raise ValueError("match must be 'any' or 'all'")
    ids = hits.select(F.col("doc_id").alias("__doc")).distinct()
    return df.join(ids, df[doc_id] == ids["__doc"], "left_semi")


def search_postings_fuzzy(df: DataFrame, post: DataFrame, spelled: DataFrame, path: str,
                          query: str | None, *, match: str = "any", max_edits: int = 2,
                          doc_id: str = "_id") -> DataFrame:
    """Typo-tolerant search through the index (postings and spellings).

    Each query term is expanded to the vocabulary terms of ``path`` within
    ``max_edits`` edits, by the spellings they share; the expansion is a handful of terms per query term.
    The postings of those terms give the matching documents. With ``all``, a
    document must be reached from every distinct query term.
    """
    if match not in ("any", "all"):
        raise ValueError("match must be 'any' or 'all'")
    terms = df.sparkSession.range(1).select(query_terms(query).alias("t")).first()["t"]
    if not terms:
        return df.limit(0)
    expanded = expand_by_spelling(spelled, path, query, max_edits).select("query_term", "term")
    hits = post.where(F.col("path") == path).join(expanded, "term")
    if match == "all":
        hits = hits.groupBy("doc_id").agg(F.count_distinct("query_term").alias("n")) \
            .where(F.col("n") == len(set(terms)))
    ids = hits.select(F.col("doc_id").alias("__doc")).distinct()
    return df.join(ids, df[doc_id] == ids["__doc"], "left_semi")


def expand_fuzzy_terms(vocab_terms: DataFrame, query: str | None, max_edits: int = 2) -> DataFrame:
    """Vocabulary terms within ``max_edits`` of each distinct query term.

    Candidates are restricted by length first: a term can only be within k
    edits of a query term whose length differs by at most k. The query side is
    one row per query term and admissible length, so its size is bounded by
    the query text, and it is broadcast; the vocabulary is joined on length.
    """
    spark = vocab_terms.sparkSession
    q = spark.range(1).select(F.explode(query_terms(query)).alias("query_term"))
    q = q.select("query_term", F.explode(F.sequence(
        F.length("query_term") - max_edits, F.length("query_term") + max_edits)).alias("__len"))
    v = vocab_terms.select("term", F.length("term").alias("__len"))
    pairs = v.join(F.broadcast(q), "__len")
    dist = F.levenshtein(F.col("term"), F.col("query_term"), max_edits)
    return pairs.select("query_term", "term", dist.alias("distance")).where(F.col("distance") >= 0)
