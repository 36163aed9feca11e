"""Export and restore of whole databases as compressed JSON Lines archives.

An export run is a folder ``<run>/<database>/<collection>/part-*.json.gz``
plus ``<run>/manifest``: one row per collection with its row count and its
schema as DDL text. Each collection is written by one distributed job. Restore
reads each collection back with its manifest schema (never inferring one),
writes it as a new table version, and records per-collection counts; a failing
database is reported and the others carry on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.session import new_run_id, shared_dir
from docframe.sources.jsonl import JSON_TIMESTAMP, write_json_lines
from docframe.sources.tables import DATABASES, SYSTEM_DATABASES, read_collection

MANIFEST_SCHEMA = "database string, collection string, documents bigint, schema string"


class EmptySelection(ValueError):
    """An export selected no database; nothing was written."""


def select_databases(databases: str | Sequence[str], catalog: dict[str, tuple[str, ...]] = DATABASES) -> list[str]:
    """Databases to export: ``"all"`` means every database except the system
    ones; a list is taken as given. An empty selection is an error."""
    if isinstance(databases, str):
        if databases != "all":
            databases = [databases]
        else:
            databases = [d for d in catalog if d not in SYSTEM_DATABASES]
    chosen = [d for d in databases if d not in SYSTEM_DATABASES]
    unknown = [d for d in chosen if d not in catalog]
    if unknown:
        raise ValueError(f"unknown databases: {unknown}")
    if not chosen:
        raise EmptySelection("no database selected for export")
    return chosen


def export_databases(spark: SparkSession, root: str, databases: str | Sequence[str] = "all",
                     run: str | None = None,
                     catalog: dict[str, tuple[str, ...]] = DATABASES,
                     parallel: int = 4) -> tuple[str, DataFrame]:
    """Export the selected databases' collections from ``root``.

    Returns ``(run_folder, manifest)``. The run folder is new and timestamped
    unless given. Row counts come from the Parquet footers of the source
    collections, so counting does not re-read the data.
    """
    chosen = select_databases(databases, catalog)
    run = run or f"{shared_dir(spark)}/exports/{new_run_id()}"

    def export_one(db: str, coll: str) -> tuple:
        df = read_collection(spark, root, coll)
        write_json_lines(df, f"{run}/{db}/{coll}")
        return db, coll, df.count(), df.schema.toDDL()

    # Collections are independent jobs; submitting a few at once keeps the
    # cluster busy while small collections finish.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(lambda dc: export_one(*dc), [(db, c) for db in chosen for c in catalog[db]]))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.json(f"{run}/manifest")
    return run, spark.read.schema(MANIFEST_SCHEMA).json(f"{run}/manifest")


def archive_folders(spark: SparkSession, run: str) -> DataFrame:
    """``(database, collection)`` of every collection folder in an export run.

    Listing is done by Spark's binary-file source with only the ``path``
    column selected, so file contents are not read. Paths are taken relative
    to the run folder as Spark spells it (found from the manifest's own file),
    and only files exactly two folders below the run count, which leaves the
    manifest out.
    """
    manifest_file = spark.read.format("binaryFile").load(f"{run}/manifest").select("path").first()
    if manifest_file is None:
        raise FileNotFoundError(f"export run {run} has no manifest")
    root = manifest_file["path"].rsplit("/", 2)[0] + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false") \
        .load(f"{run}/*/*/").select("path")
    rel = F.split(F.substring("path", len(root) + 1, 1 << 20), "/")
    inside = F.col("path").startswith(root) & (F.size(rel) == 3)
    return files.where(inside).select(F.get(rel, 0).alias("database"),
                                      F.get(rel, 1).alias("collection")).distinct()


@dataclass
class RestoreResult:
    collections: DataFrame
    summary: DataFrame
    errors: dict[str, str]


def restore_run(spark: SparkSession, run: str, target_root: str, *, drop_existing: bool = True,
                skip_indexes: bool = False,
                rebuild_indexes: Callable[[SparkSession, str, DataFrame], None] | None = None,
                parallel: int = 4) -> RestoreResult:
    """Restore every database archive of ``run`` into ``target_root``.

    Each collection is read with its manifest schema in ``FAILFAST`` mode, so a
    corrupt archive fails its database instead of loading partial rows
    silently. With ``drop_existing`` the restored rows replace the collection
    (a new version holding only them); otherwise they are added to the
    existing rows (in a new version that holds both), but for documents whose
    id, the first column, was there before. ``documents`` counts the archive's
    rows, ``restored`` those added and ``before`` those that were there. System databases are
    skipped. Unless ``skip_indexes``, ``rebuild_indexes(spark, collection,
    restored)`` runs for each restored collection.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{run}/manifest")
    # One row per collection of the run: bounded by the size of the catalog.
    entries = {(r["database"], r["collection"]): r for r in manifest.collect()}
    folders = sorted({(r["database"], r["collection"]) for r in archive_folders(spark, run).collect()}
                     | set(entries))

    def restore_one(db: str, coll: str) -> tuple | str:
        """Restore one collection; the error's text when it fails."""
        entry = entries.get((db, coll))
        try:
            if entry is None:
                raise ValueError(f"{db}.{coll} has no manifest entry")
            schema = T.StructType.fromDDL(entry["schema"])
            data = (spark.read.schema(schema).option("mode", "FAILFAST")
                    .option("timestampFormat", JSON_TIMESTAMP).json(f"{run}/{db}/{coll}"))
            target = f"{target_root.rstrip('/')}/{coll}"
            existing = None if drop_existing else _latest_version(spark, target)
            count, before = data.count(), 0
            if existing is not None:
                # Compared as JSON text, which also orders and joins struct ids.
                key = F.to_json(F.struct(schema.names[0]))
                known = existing.select(key.alias("__key")).distinct()
                data = data.withColumn("__key", key).join(known, "__key", "left_anti").select(*existing.columns)
                before, data = existing.count(), existing.unionByName(data)
            path = f"{target}/v-{new_run_id()}"
            data.write.parquet(path)
            restored = spark.read.parquet(path)
            added = restored.count() - before
            if not skip_indexes and rebuild_indexes is not None:
                rebuild_indexes(spark, coll, restored)
            return db, coll, count, count == entry["documents"], added, before
        except Exception as error:  # one failing database must not stop the others
            return f"{coll}: {error}"

    work = [(db, coll) for db, coll in folders if db not in SYSTEM_DATABASES]
    # Collections are independent jobs; a few run at once so small ones do not
    # leave the cluster idle.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        outcomes = list(pool.map(lambda dc: restore_one(*dc), work))
    coll_rows, db_state, errors = [], {}, {}
    for db, _ in folders:
        if db in SYSTEM_DATABASES:
            db_state[db] = "SKIPPED"
    for (db, _), outcome in zip(work, outcomes):
        if isinstance(outcome, str):
            db_state[db] = "FAILED"
            errors[db] = outcome
        else:
            coll_rows.append(outcome)
            db_state.setdefault(db, "OK")
    collections = spark.createDataFrame(
        coll_rows, "database string, collection string, documents bigint, matches_manifest boolean, restored bigint, before bigint")
    totals = {}
    for db, _, n, *_ in coll_rows:
        totals[db] = totals.get(db, 0) + n
    summary_rows = []
    for db, state in sorted(db_state.items()):
        if state == "SKIPPED":
            summary_rows.append((db, None, "Skipped", "SKIPPED"))
        elif state == "FAILED":
            summary_rows.append((db, totals.get(db), "Yes", "FAILED"))
        else:
            summary_rows.append((db, totals.get(db, 0), "No", "OK"))
    summary = spark.createDataFrame(summary_rows, "database string, documents bigint, restore_errors string, status string")
    return RestoreResult(collections, summary, errors)


def _latest_version(spark: SparkSession, collection_folder: str) -> DataFrame | None:
    """Newest complete ``v-*`` version under a collection folder, or None if
    there is none. A version without Spark's ``_SUCCESS`` marker was never
    finished and is passed over."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{collection_folder}/v-*/_SUCCESS")
    markers = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = [marker.getPath().getParent().toString() for marker in markers or []]
    return spark.read.parquet(max(versions)) if versions else None
