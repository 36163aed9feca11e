"""A stored text index that follows its collection.

The index is made of parts. The first holds every document; each refresh adds a
part with the postings of added and changed documents only. ``documents`` names
the part that each document's postings are in, or marks it as gone, so older
postings no longer count. The vocabulary's parts hold differences that sum up
to the current counts. ``merge`` folds all parts into one.

A part is complete once its rows in ``documents`` are written, which happens
last; a refresh that broke off is overwritten by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators.text_search import sorted_for_storage, token_occurrences
from docframe.session import shared_dir

_TABLES = {"documents": "doc_id string, digest string, gone boolean, part int",
           "postings": "path string, term string, doc_id string, occurrences long, part int",
           "vocabulary": "path string, term string, doc_count long, occurrences long, part int"}


def _read(spark: SparkSession, index: str, table: str) -> DataFrame:
    return spark.read.schema(_TABLES[table]).parquet(f"{index}/{table}")


def _documents(spark: SparkSession, index: str) -> DataFrame:
    """``doc_id, part, digest`` of the documents that the index holds now."""
    newest = _read(spark, index, "documents").groupBy("doc_id").agg(F.max_by(F.struct("part", "digest", "gone"), "part").alias("d"))
    return newest.where("not d.gone").select("doc_id", "d.part", "d.digest")


def stored_postings(spark: SparkSession, index: str) -> DataFrame:
    """``path, term, doc_id`` and ``occurrences`` of every current document."""
    return _read(spark, index, "postings").join(_documents(spark, index).drop("digest"), ["doc_id", "part"]) \
        .select("path", "term", "doc_id", "occurrences")


def stored_vocabulary(spark: SparkSession, index: str) -> DataFrame:
    """Per ``path`` and ``term``: current documents and occurrences."""
    sums = _read(spark, index, "vocabulary").groupBy("path", "term").agg(F.sum("doc_count").alias("doc_count"), F.sum("occurrences").alias("occurrences"))
    return sums.where("doc_count > 0")


def _write_part(index: str, part: int, postings: DataFrame, removed: DataFrame, documents: DataFrame) -> None:
    write = lambda rows, table: rows.write.mode("overwrite").parquet(f"{index}/{table}/part={part}")
    write(sorted_for_storage(postings), "postings")
    added = postings.sparkSession.read.parquet(f"{index}/postings/part={part}")
    signed = added.select("path", "term", F.lit(1).alias("n"), "occurrences") \
        .unionAll(removed.select("path", "term", F.lit(-1), -F.col("occurrences")))
    counts = signed.groupBy("path", "term").agg(F.sum("n").alias("doc_count"), F.sum("occurrences").alias("occurrences"))
    write(counts.where("doc_count <> 0 or occurrences <> 0"), "vocabulary")
    write(documents, "documents")


def refresh_text_index(df: DataFrame, index: str, paths: Sequence[tuple[str, bool]], doc_id: str = "_id") -> int:
    """Bring the index at ``index`` in step with ``df``; returns the number of
    documents that were added, changed or removed.

    Documents are compared by a digest of their texts; only those that differ are
    split into terms. Without an index there, all are. ``paths`` are the
    indexed fields, with whether each is an array.
    """
    spark = df.sparkSession
    shared_dir(spark)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{index}/documents")
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    part = _read(spark, index, "documents").agg(F.max("part")).first()[0] + 1 if exists else 0
    known = _documents(spark, index) if exists else spark.createDataFrame([], "doc_id string, part int, digest string")
    now = df.select(F.col(doc_id).alias("doc_id"), F.md5(F.to_json(F.struct(*[F.col(p).alias(p.replace(".", "_")) for p, _ in paths]))).alias("__now"))
    changes = known.join(now, "doc_id", "full").where(~F.col("digest").eqNullSafe(F.col("__now"))).checkpoint()
    count = changes.count()
    if count or not exists:
        current = changes.where("__now is not null").select(F.col("doc_id").alias("__id"))
        terms = token_occurrences(df.join(current, F.col(doc_id) == F.col("__id"), "left_semi"), paths, doc_id)
        before = changes.where("part is not null").select("doc_id", "part")
        removed = _read(spark, index, "postings").join(before, ["doc_id", "part"]) if exists else spark.createDataFrame([], _TABLES["postings"])
        _write_part(index, part, terms.groupBy("path", "term", "doc_id").agg(F.count(F.lit(1)).alias("occurrences")), removed,
                    changes.select("doc_id", F.col("__now").alias("digest"), F.col("__now").isNull().alias("gone")))
    return count


def merge_text_index(spark: SparkSession, index: str, merged: str) -> None:
    """Write the current content of all parts as the first part of a new index."""
    nothing = spark.createDataFrame([], _TABLES["postings"])
    _write_part(merged, 0, stored_postings(spark, index), nothing, _documents(spark, index).select("doc_id", "digest", F.lit(False).alias("gone")))
