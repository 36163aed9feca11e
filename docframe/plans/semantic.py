"""Semantic search over the movie catalog: embedding jobs, vector checks, and
exact, approximate, filtered, re-sorted and hybrid top-k search per prompt.

All searches run every prompt at once. Query vectors come from the prompts'
serialized vectors; candidates are the movies with a valid plot embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.functions.text import tokens
from docframe.operators import text_encoder
from docframe.operators import vector_search as vs
from docframe.operators.embed import embed_column
from docframe.plans.movies import DEFAULT_GENRES, genres_overlap
from docframe.session import new_version_path
from docframe.sources.tables import read_collection, write_version

DIMS = 384
HIT_COLUMNS = ("title", "year", "genres", "fullplot")


# --- vector checks --------------------------------------------------------------

def parsed_prompts(prompts: DataFrame, dims: int = DIMS) -> DataFrame:
    """Prompts with ``status``, ``dims`` and the parsed ``vector``.

    The text must be a JSON array of finite numbers (exponents such as
    ``E-002`` included); ``bad_dimension`` when it holds other than ``dims``
    numbers.
    """
    parsed = F.from_json("query_vector", "array<double>")
    # The parser stops after the array, whatever follows it.
    parsed = F.when(F.col("query_vector").rlike(r"^\s*\[[^\[\]]*\]\s*\z"), parsed)
    finite = F.forall(parsed, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    status = (F.when(F.col("query_vector").isNull(), "missing")
              .when(parsed.isNull() | ~finite, "unparseable")
              .when(F.size(parsed) != dims, "bad_dimension")
              .otherwise("ok"))
    out = prompts.withColumn("status", status)
    usable = F.col("status").isin("ok", "bad_dimension")
    return out.select(
        "prompt_id", "prompt", "status",
        F.when(usable, F.size(parsed)).cast("int").alias("dims"),
        F.when(usable, F.transform(parsed, lambda x: x.cast("float"))).alias("vector"),
    )


def parse_prompt_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Parse every prompt's serialized vector and flag unusable ones."""
    return parsed_prompts(read_collection(spark, root, "prompts"))


def movie_vector_checks(movies: DataFrame, dims: int = DIMS) -> DataFrame:
    vec = F.col("plot_embedding")
    status = (F.when(vec.isNull(), "missing")
              .when(F.size(vec) != dims, "bad_dimension")
              .when(F.forall(vec, lambda x: x == 0), "zero")
              .otherwise("ok"))
    return movies.select("_id", F.size(vec).cast("int").alias("dims"),
                         vs.vector_norm(vec).alias("norm"), status.alias("status"))


def validate_movie_vectors(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Presence, dimension and zero-length check of every plot embedding.
    Movies that fail it are written to the table ``quarantine``."""
    checks = movie_vector_checks(read_collection(spark, root, "movies"))
    checks.where("status <> 'ok'").write.parquet(quarantine or new_version_path(spark, "movie_vectors_quarantine"))
    return checks


def embedding_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Movies, movies with a (non-null) embedding and with a valid one."""
    m = read_collection(spark, root, "movies")
    return m.agg(F.count(F.lit(1)).alias("total_documents"),
                 F.count("plot_embedding").alias("with_embedding"),
                 F.count_if(vs.valid_vector(F.col("plot_embedding"), DIMS)).alias("valid_embedding"))


# --- embedding jobs ---------------------------------------------------------------

def train_movie_encoder(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Train a text encoder on the movies' titles, plots and full plots;
    returns the path where it is stored."""
    path = path or new_version_path(spark, "movie_text_encoder")
    movies = read_collection(spark, root, "movies")
    texts = movies.select(F.concat_ws(" ", "title", "plot", "fullplot").alias("text"))
    text_encoder.train_text_encoder(texts, path, dims=DIMS)
    return path


def _factory(spark: SparkSession, root: str, encoder_path: str | None) -> Callable[[], object]:
    encoder = text_encoder.load_text_encoder(spark, encoder_path or train_movie_encoder(spark, root))
    return lambda: encoder


def train_text_encoder(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Train and store a text encoder on the movies, then embed every plot and
    every prompt with it: ``kind`` (plot or prompt), ``id``, ``embedding``."""
    factory = _factory(spark, root, train_movie_encoder(spark, root, path))
    plots = read_collection(spark, root, "movies").select(F.lit("plot").alias("kind"), F.col("_id").alias("id"), F.col("plot").alias("text"))
    prompts = read_collection(spark, root, "prompts") \
        .select(F.lit("prompt").alias("kind"), F.col("prompt_id").cast("string").alias("id"), F.col("prompt").alias("text"))
    return plots.unionAll(prompts).select("kind", "id", embed_column("text", factory).alias("embedding"))


def embed_movie_plots(spark: SparkSession, root: str, encoder_factory: Callable[[], object] | None = None,
                      encoder_path: str | None = None) -> DataFrame:
    """Copy the movies into a new collection whose ``plot_embedding`` is the
    encoder's embedding of the plot; a movie without plot gets a null vector.

    The encoder is ``encoder_factory``'s, or the one stored at
    ``encoder_path``; without either, one is trained on the movies first.
    """
    m = read_collection(spark, root, "movies")
    out = m.withColumn("plot_embedding", embed_column("plot", encoder_factory or _factory(spark, root, encoder_path)))
    return write_version(out, "movies_embeddings")


def embed_prompts(spark: SparkSession, root: str, encoder_factory: Callable[[], object] | None = None,
                  encoder_path: str | None = None) -> DataFrame:
    """Embed every prompt's text with the encoder used for the plots, which is
    found or trained as by ``embed_movie_plots``."""
    p = read_collection(spark, root, "prompts")
    factory = encoder_factory or _factory(spark, root, encoder_path)
    return p.select("prompt_id", "prompt", embed_column("prompt", factory).alias("embedding"))


# --- search inputs -------------------------------------------------------------------

def query_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(qid, vec)`` of prompts whose vector is valid (384 finite, not all zero)."""
    p = parsed_prompts(read_collection(spark, root, "prompts"))
    return p.where((F.col("status") == "ok") & vs.valid_vector(F.col("vector"), DIMS)) \
        .select(F.col("prompt_id").alias("qid"), F.col("vector").alias("vec"))


def candidate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, vec)`` of movies whose plot embedding is valid."""
    return valid_plot_vectors(read_collection(spark, root, "movies"))


def _with_movie_columns(spark: SparkSession, root: str, hits: DataFrame,
                        columns: Sequence[str] = HIT_COLUMNS) -> DataFrame:
    """Attach movie fields to the (small, bounded by prompts x k) hit list."""
    m = read_collection(spark, root, "movies").select(F.col("_id").alias("doc_id"), *columns)
    out = hits.join(m, "doc_id")
    return out.select(F.col("qid").alias("prompt_id"), "rank", F.col("doc_id").alias("_id"), "score", *columns)


def exact_hits(spark: SparkSession, root: str, k: int) -> DataFrame:
    return vs.exact_topk(query_vectors(spark, root), candidate_vectors(spark, root), k)


# --- searches ---------------------------------------------------------------------------

def vector_search_exact(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact cosine top-k movies for every valid prompt."""
    return _with_movie_columns(spark, root, exact_hits(spark, root, k))


def vector_search_genre_filter(spark: SparkSession, root: str, k: int = 10,
                               genres_in: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Top-k per prompt, then only hits sharing a genre with ``genres_in``;
    the filter runs after the limit, so fewer than k rows may remain."""
    hits = _with_movie_columns(spark, root, exact_hits(spark, root, k))
    return hits.where(genres_overlap(genres_in))


def vector_search_by_year(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-k per prompt re-sorted by year (newest first, null years last),
    then score and ``_id``; ``rank`` keeps the similarity rank."""
    hits = _with_movie_columns(spark, root, exact_hits(spark, root, k), ("title", "year"))
    w = Window.partitionBy("prompt_id").orderBy(F.col("year").desc_nulls_last(),
                                                F.col("score").desc(), F.col("_id").asc())
    return hits.select("prompt_id", F.row_number().over(w).cast("int").alias("position"),
                       "rank", "_id", "score", "title", "year")


def write_vector_index(docs: DataFrame, path: str, n_cells: int | None = None) -> DataFrame:
    """Train centroids over ``docs`` (``doc_id, vec``), store every vector under
    its cell (``partitionBy("cell")``) and the centroids beside it."""
    spark = docs.sparkSession
    index, centroids = vs.build_ivf_index(docs, n_cells=n_cells)
    _write_cells(index, path)
    # One row per cell: bounded by the number of cells. An Arrow table needs no
    # Python workers, which would stay in memory beside those of the search.
    rows = pa.table({"cell": pa.array(range(len(centroids)), pa.int32()), "centroid": pa.array(list(centroids), pa.list_(pa.float64()))})
    spark.createDataFrame(rows).write.parquet(f"{path}/centroids")
    return spark.read.parquet(f"{path}/vectors")


def _write_cells(index: DataFrame, path: str) -> None:
    """Store index rows by cell, each cell's sub-block in one file."""
    index.repartition("cell", "sub").write.partitionBy("cell").parquet(f"{path}/vectors")


def refresh_vector_index(index_path: str, docs: DataFrame, new_path: str) -> str:
    """Bring a stored index in step with ``docs`` (``doc_id, vec``) as a new
    version at ``new_path``; returns the path of the current version.

    The centroids stay. Only added and changed vectors are assigned to a cell;
    vectors that ``docs`` lacks go. Without any difference nothing is written.
    """
    spark = docs.sparkSession
    stored = spark.read.parquet(f"{index_path}/vectors").select("doc_id", "cell", "code", F.col("vec").alias("__old"))
    both = docs.join(stored, "doc_id", "full")
    same = F.coalesce(F.col("vec") == F.col("__old"), F.lit(False))
    if both.where(~same).isEmpty():
        return index_path
    centroids = load_centroids(spark, index_path)
    kept = both.where(same).select("doc_id", "vec", "cell", "code")
    moved = vs.assigned_cells(both.where(~same & F.col("vec").isNotNull()), centroids)
    _write_cells(vs.index_rows(kept.unionByName(moved)), new_path)
    spark.read.parquet(f"{index_path}/centroids").write.parquet(f"{new_path}/centroids")
    return new_path


def valid_plot_vectors(movies: DataFrame) -> DataFrame:
    """``(doc_id, vec)`` of movies whose plot embedding is valid."""
    return movies.where(vs.valid_vector(F.col("plot_embedding"), DIMS)) \
        .select(F.col("_id").alias("doc_id"), F.col("plot_embedding").alias("vec"))


def build_vector_index(spark: SparkSession, root: str, n_cells: int | None = None,
                       index_path: str | None = None) -> DataFrame:
    """Train cell centroids over the valid plot embeddings and store every
    valid vector under its cell.

    Returns the stored index: ``cell, sub, subs, doc_id, code, vec``. The centroids
    are stored beside it as ``centroids`` (one row per cell).
    """
    path = index_path or new_version_path(spark, "movies_vector_index")
    return write_vector_index(candidate_vectors(spark, root), path, n_cells)


def load_centroids(spark: SparkSession, index_path: str):
    """Centroid matrix of a stored index (bounded by its number of cells)."""
    import numpy as np

    rows = spark.read.parquet(f"{index_path}/centroids").orderBy("cell").collect()
    return np.array([r["centroid"] for r in rows], dtype=np.float64)


def ann_hits(spark: SparkSession, root: str, k: int, nprobe: int | None = None,
             n_cells: int | None = None, index_path: str | None = None) -> DataFrame:
    """``(qid, doc_id, score, rank)`` of the approximate top-k per prompt.

    The index stored at ``index_path`` is searched; without one, an index is
    built and stored first. Each prompt scans only the cells of its ``nprobe`` nearest centroids (by default a quarter of the
    cells, at least eight). Prompts whose probed cells hold fewer than k
    vectors are answered by the exact search.
    """
    path = index_path or new_version_path(spark, "movies_vector_index")
    index = spark.read.parquet(f"{path}/vectors") if index_path else build_vector_index(spark, root, n_cells=n_cells, index_path=path)
    centroids = load_centroids(spark, path)
    probe = nprobe or max(8, len(centroids) // 4)
    return vs.ann_topk(query_vectors(spark, root), index, centroids, k, probe,
                       docs=index.select("doc_id", "vec"))


def vector_search_ann(spark: SparkSession, root: str, k: int = 5, nprobe: int | None = None,
                      n_cells: int | None = None, index_path: str | None = None) -> DataFrame:
    """Approximate top-k per prompt through the inverted-file index, the one
    stored at ``index_path`` if given."""
    return _with_movie_columns(spark, root, ann_hits(spark, root, k, nprobe, n_cells, index_path))


def ann_recall(spark: SparkSession, root: str, k: int = 5, nprobe: int | None = None,
               n_cells: int | None = None) -> DataFrame:
    """Recall at k of the approximate search against the exact one, per prompt.

    ``exact_hits`` and ``ann_hits`` count each search's rows for the prompt,
    ``shared`` the movies both return, and ``recall`` is ``shared /
    exact_hits``. Both searches run over every valid prompt and candidate.
    """
    exact = exact_hits(spark, root, k).select("qid", "doc_id", F.lit(True).alias("in_exact"))
    approx = ann_hits(spark, root, k, nprobe, n_cells).select("qid", "doc_id", F.lit(True).alias("in_ann"))
    both = exact.join(approx, ["qid", "doc_id"], "full")
    per_prompt = both.groupBy("qid").agg(
        F.count("in_exact").alias("exact_hits"),
        F.count("in_ann").alias("ann_hits"),
        F.count_if(F.col("in_exact") & F.col("in_ann")).alias("shared"))
    return per_prompt.select(
        F.col("qid").alias("prompt_id"), F.lit(k).alias("k"), "exact_hits", "ann_hits", "shared",
        (F.col("shared") / F.col("exact_hits")).alias("recall"))


def hybrid_search(spark: SparkSession, root: str, k: int = 10, text_weight: float = 0.5) -> DataFrame:
    """The ``k`` best movies per prompt by plot and title together.

    ``score`` is the cosine of the plot plus ``text_weight`` times the share of
    the prompt's words that the title holds. Every movie is scored where it is
    read, those without a valid plot vector by their title alone.
    """
    prompts = read_collection(spark, root, "prompts").select(F.col("prompt_id").alias("qid"), F.array_distinct(tokens("prompt")).alias("words"))
    m = read_collection(spark, root, "movies")
    docs = m.select(F.col("_id").alias("doc_id"), F.when(vs.valid_vector(F.col("plot_embedding"), DIMS), F.col("plot_embedding")).alias("vec"),
                    F.array_distinct(tokens("title")).alias("words"))
    hits = vs.exact_topk(query_vectors(spark, root).join(prompts, "qid"), docs, k, text_weight=text_weight)
    return _with_movie_columns(spark, root, hits, ("title", "year"))
