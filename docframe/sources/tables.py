"""Collections stored as Parquet datasets, and versioned writes of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docframe.session import new_version_path

#: Databases of the document store and the collections each one holds.
DATABASES: dict[str, tuple[str, ...]] = {
    "sales": ("shop_orders", "products", "warehouses"),
    "sites": ("plants", "facilities"),
    "ads": ("offers", "offer_events"),
    "media": ("movies", "prompts"),
    "feed": ("order_changes",),
    "bank": ("accounts", "transfer_approvals"),
}

#: Databases that belong to the server itself and are never exported or restored.
SYSTEM_DATABASES = ("admin", "local", "config")


def collection_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All documents of collection ``name`` stored under ``root``."""
    return spark.read.parquet(collection_path(root, name))


def write_version(df: DataFrame, collection: str, root: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``collection`` and return that version.

    Returning the re-read version cuts the lineage of the job that produced it,
    so later steps start from stored files instead of recomputing.
    """
    spark = df.sparkSession
    path = new_version_path(spark, collection, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
