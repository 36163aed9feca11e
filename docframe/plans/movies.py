"""Movie catalog jobs: genre analytics, the text index and title search.

Vector jobs over the same catalog live in ``docframe.plans.semantic``.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.functions.text import query_terms, tokens
from docframe.operators import text_search as ts
from docframe.session import new_version_path
from docframe.sources.jsonl import read_json_lines
from docframe.sources.tables import read_collection, write_version

SQL_DIR = Path(__file__).with_name("sql")

DEFAULT_GENRES = ("Action", "Adventure", "Sci-Fi")

#: Declared schema of the movie collection, used to load exports of it.
MOVIES_SCHEMA = ("_id string, title string, year int, plot string, fullplot string, "
                 "genres array<string>, plot_embedding array<float>")
SEARCH_COLUMNS = ("_id", "title", "year", "plot")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_collection(spark, root, "movies")


def text_paths(df: DataFrame) -> list[tuple[str, bool]]:
    """The searchable string fields of a collection: every string leaf (and
    array of strings) except the document key."""
    return [(p, a) for p, a in ts.string_paths(df.schema) if p != "_id"]


# --- genres -----------------------------------------------------------------

def movie_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unwind genres (null and empty arrays kept as a null genre) and count
    distinct movies and element mentions per genre."""
    unwound = movies(spark, root).select("_id", F.explode_outer("genres").alias("genre"))
    per_movie = unwound.groupBy("genre", "_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"),
                                          F.sum("n").alias("mentions"))


def genres_overlap(genres_in: Sequence[str]) -> F.Column:
    """Array field ``genres`` shares an element with ``genres_in``; null and
    empty arrays fail."""
    wanted = F.array(*[F.lit(g) for g in genres_in]).cast("array<string>")
    return F.coalesce(F.arrays_overlap("genres", wanted), F.lit(False))


def movies_in_genres(spark: SparkSession, root: str,
                     genres_in: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Movies whose genres share at least one element with ``genres_in``."""
    return movies(spark, root).where(genres_overlap(genres_in)).select("_id", "title", "year", "genres")


MOVIES_IN_GENRES_SQL = (SQL_DIR / "movies_in_genres_params.sql").read_text()


def movies_in_genres_sql(spark: SparkSession, root: str,
                         genres_in: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """The genre filter as standalone Spark SQL with a named parameter.

    The genre list is bound as ``:genres`` (an array literal), never spliced
    into the text, and the collection is passed as a DataFrame argument. The
    plan is the same filtered scan as ``movies_in_genres``.
    """
    return spark.sql(MOVIES_IN_GENRES_SQL, args={"genres": list(genres_in)}, movies=movies(spark, root))


def latest_movies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent movies: year descending, null years last, ties by
    ``_id``. ``orderBy`` plus ``limit`` plans as a top-n, so each task keeps
    only its best ``n`` rows before the final merge."""
    top = movies(spark, root).select("_id", "title", "year") \
        .orderBy(F.col("year").desc_nulls_last(), F.col("_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("year").desc_nulls_last(), F.col("_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "_id", "title", "year")


def load_movies(spark: SparkSession, path: str, collection_root: str | None = None) -> DataFrame:
    """Bulk-load a JSON Lines movie export with the declared movie schema.

    Parsed documents are written as a new version of the movie collection and
    returned; lines that are not JSON objects go to a quarantine table with
    their raw text.
    """
    documents, rejected = read_json_lines(spark, path, MOVIES_SCHEMA)
    rejected.write.parquet(new_version_path(spark, "movies_load_rejects", collection_root))
    return write_version(documents, "movies", collection_root)


# --- text index ----------------------------------------------------------------

def movie_token_occurrences(spark: SparkSession, root: str) -> DataFrame:
    df = movies(spark, root)
    return ts.token_occurrences(df, text_paths(df))


def write_text_index(df: DataFrame, base: str) -> DataFrame:
    """Write the text index of collection ``df`` (every string field but the
    key) under ``base``: postings sorted by term, the vocabulary and its spellings."""
    occurrences = ts.token_occurrences(df, text_paths(df))
    ts.sorted_for_storage(ts.postings(occurrences)).write.parquet(f"{base}/postings")
    ts.vocabulary(occurrences).write.parquet(f"{base}/vocabulary")
    ts.spelling_index(df.sparkSession.read.parquet(f"{base}/vocabulary")).write.parquet(f"{base}/spellings")
    return df.sparkSession.read.parquet(f"{base}/postings")


def build_text_index(spark: SparkSession, root: str, index_root: str | None = None) -> DataFrame:
    """Build the movies text index: postings sorted by term plus the
    vocabulary, each written as a table; returns the stored postings."""
    base = index_root or new_version_path(spark, "movies_text_index")
    return write_text_index(movies(spark, root), base)


def text_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per field and term: documents containing it and total occurrences."""
    return ts.vocabulary(movie_token_occurrences(spark, root))


def text_index_stats(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the text index per indexed field."""
    df = movies(spark, root)
    paths = text_paths(df)
    return ts.index_stats(df, paths, ts.postings(ts.token_occurrences(df, paths)))


# --- title search -------------------------------------------------------------

def _title_search(spark: SparkSession, root: str, query: str, match: str, fuzzy: bool = False,
                  max_edits: int = 2, index_path: str | None = None) -> DataFrame:
    """Title search: a scan of the titles, or with ``index_path`` (a stored
    text index of the same collection) a lookup of the query's terms in its
    term-sorted postings, expanded through its spellings when fuzzy."""
    docs = movies(spark, root)
    if index_path is None:
        found = ts.search_text(docs, "title", query, match=match, fuzzy=fuzzy, max_edits=max_edits)
    elif fuzzy:
        found = ts.search_postings_fuzzy(docs, spark.read.parquet(f"{index_path}/postings"),
                                         spark.read.parquet(f"{index_path}/spellings"), "title", query,
                                         match=match, max_edits=max_edits)
    else:
        found = ts.search_postings(docs, spark.read.parquet(f"{index_path}/postings"), "title", query,
                                   match=match)
    return found.select(*SEARCH_COLUMNS)


def text_search_all_fields(spark: SparkSession, root: str, query: str = "war") -> DataFrame:
    """One row per movie and string field that holds any of the query terms."""
    docs = movies(spark, root)
    words = {path: F.flatten(F.transform(F.filter(path, lambda e: e.isNotNull()), tokens)) if is_array else tokens(path)
             for path, is_array in text_paths(docs)}
    found = F.array_compact(F.array(*[F.when(F.arrays_overlap(w, query_terms(query)), F.lit(p)) for p, w in words.items()]))
    return docs.select("_id", F.explode(found).alias("path"), "title", "year", "plot")


def search_term(spark: SparkSession, root: str, query: str = "heist",
                index_path: str | None = None) -> DataFrame:
    """Movies whose title holds the single term ``query``."""
    return _title_search(spark, root, query, "any", index_path=index_path)


def search_any(spark: SparkSession, root: str, query: str = "citadel marauder",
               index_path: str | None = None) -> DataFrame:
    """Movies whose title holds any of the query terms."""
    return _title_search(spark, root, query, "any", index_path=index_path)


def search_all(spark: SparkSession, root: str, query: str = "lantern heist",
               index_path: str | None = None) -> DataFrame:
    """Movies whose title holds every query term."""
    return _title_search(spark, root, query, "all", index_path=index_path)


def search_fuzzy(spark: SparkSession, root: str, query: str = "citadl", max_edits: int = 2,
                 index_path: str | None = None) -> DataFrame:
    """Movies with a title word within ``max_edits`` of any query term."""
    return _title_search(spark, root, query, "any", fuzzy=True, max_edits=max_edits, index_path=index_path)


def search_fuzzy_all(spark: SparkSession, root: str, query: str = "lantrn hiest",
                     max_edits: int = 2, index_path: str | None = None) -> DataFrame:
    """Movies where every query term is within ``max_edits`` of some title word."""
    return _title_search(spark, root, query, "all", fuzzy=True, max_edits=max_edits, index_path=index_path)


def title_vocabulary(df: DataFrame) -> DataFrame:
    """Distinct title tokens."""
    return df.select(F.explode(F.array_distinct(tokens("title"))).alias("term")).distinct()


def fuzzy_term_expansion(spark: SparkSession, root: str, query: str = "citadl lantrn",
                         max_edits: int = 2) -> DataFrame:
    """Each query term with the title vocabulary terms within the edit bound."""
    return ts.expand_fuzzy_terms(title_vocabulary(movies(spark, root)), query, max_edits) \
        .select("query_term", "term", F.col("distance").cast("int").alias("distance"))

