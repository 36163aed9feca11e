"""Migration jobs: export of databases to compressed JSON Lines archives, and
restore of an export run with its per-collection and per-database reports."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators.raw_documents import document_schema
from docframe.plans.movies import write_text_index
from docframe.plans.semantic import valid_plot_vectors, write_vector_index
from docframe.session import new_run_id, new_version_path, shared_dir
from docframe.sources.archive import RestoreResult, export_databases, restore_run
from docframe.sources.jsonl import JSON_TIMESTAMP
from docframe.sources.tables import DATABASES, read_collection, write_version


def export_collections(spark: SparkSession, root: str, databases: str | Sequence[str] = "all",
                       run: str | None = None) -> DataFrame:
    """Export the selected databases under a new timestamped run folder;
    returns the manifest (one row per exported collection)."""
    _, manifest = export_databases(spark, root, databases, run=run)
    return manifest


def rebuild_search_indexes(spark: SparkSession, collection: str, restored: DataFrame) -> None:
    """Rebuild the text and vector indexes of a restored movie collection."""
    if collection != "movies":
        return
    write_text_index(restored, new_version_path(spark, "movies_text_index"))
    write_vector_index(valid_plot_vectors(restored), new_version_path(spark, "movies_vector_index"))


def restore_export(spark: SparkSession, run: str, target_root: str | None = None, *,
                   drop_existing: bool = True, skip_indexes: bool = False) -> RestoreResult:
    """Restore every database archive of export ``run`` as new table versions."""
    target = target_root or f"{shared_dir(spark)}/restored/{new_run_id()}"
    return restore_run(spark, run, target, drop_existing=drop_existing, skip_indexes=skip_indexes,
                       rebuild_indexes=rebuild_search_indexes)


def unmatched_documents(source: DataFrame, target: DataFrame) -> DataFrame:
    """``digest``, ``missing`` and ``unexpected``: how many more copies of a
    document the source has than the target, and the other way round.

    Documents are equal when all their fields are, nulls included. Copies are
    counted where they are read, so a document stored a million times costs
    one row per task.
    """
    def counted(docs: DataFrame, name: str) -> DataFrame:
        return docs.groupBy(document_digest(docs).alias("digest")).agg(F.count("*").alias(name))

    both = counted(source, "s").join(counted(target, "t"), "digest", "full").na.fill(0, ["s", "t"])
    return both.where("s <> t").select("digest", F.greatest(F.col("s") - F.col("t"), F.lit(0)).alias("missing"),
                                       F.greatest(F.col("t") - F.col("s"), F.lit(0)).alias("unexpected"))


def document_digest(docs: DataFrame) -> Column:
    """SHA-256 of a whole document, null fields and the order of fields included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns]),
                            {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP}), 256))


def with_digests(docs: DataFrame, wanted: DataFrame, bits: int = 1 << 28) -> DataFrame:
    """``docs`` whose ``digest`` is in ``wanted``, joined with it.

    Only these documents are shuffled, and a few others: a hash of each wanted
    digest sets one of ``bits`` bits (32 MB), which go to the tasks that read
    the documents. Too many digests for the bits cost shuffling, not rows.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(bits))
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("__bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.bit_get(byte, (at % 8).cast("int")) == 1
    near = docs.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "__bucket").where(marked)
    return near.drop("__bucket", "__marks").join(wanted, "digest")


def check_migration(spark: SparkSession, source_root: str, target_root: str,
                    catalog: dict[str, tuple[str, ...]] = DATABASES, report: str | None = None) -> DataFrame:
    """Compare every collection under ``target_root`` with its source: one row
    per collection with the documents missing and unexpected there.

    The documents themselves are written to ``<report>/missing/<collection>``
    and ``<report>/unexpected/<collection>``, with the number of ``copies``.
    """
    report = report or new_version_path(spark, "migration_check")

    def check(database: str, collection: str) -> tuple:
        sides = {"missing": read_collection(spark, source_root, collection), "unexpected": read_collection(spark, target_root, collection)}
        found = unmatched_documents(sides["missing"], sides["unexpected"]).checkpoint()
        for side, docs in sides.items():
            copies = found.where(F.col(side) > 0).select("digest", F.col(side).alias("copies"))
            with_digests(docs.withColumn("digest", document_digest(docs)), copies).dropDuplicates(["digest"]).drop("digest") \
                .write.parquet(f"{report}/{side}/{collection}")
        total = found.agg(F.coalesce(F.sum("missing"), F.lit(0)), F.coalesce(F.sum("unexpected"), F.lit(0))).first()
        return database, collection, sides["missing"].count(), sides["unexpected"].count(), *total, not any(total)

    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=4) as pool:  # the comparisons are independent jobs
        rows = list(pool.map(lambda pair: check(*pair), [(db, c) for db, names in catalog.items() for c in names]))
    return spark.createDataFrame(rows, "database string, collection string, source_documents bigint, target_documents bigint, "
                                       "missing bigint, unexpected bigint, identical boolean")


def collection_schema(documents: DataFrame, name: str) -> DataFrame:
    """Store documents of unknown schema whole, as collection ``name``, and list
    every field path with the types that its values take."""
    return document_schema(write_version(documents, name)).select(F.lit(name).alias("collection"), "path", "type", "documents")
