"""Shop order jobs: enrichment with product and warehouse documents, lookups,
and single-collection writes on ``shop_orders``.

Every function takes a session and the folder holding the collections and
returns a DataFrame. Jobs that write a new collection version return the
stored version.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions.documents import find_one
from docframe.operators.lookup import MOST_SPLIT, SPLIT_ROWS, fold_collection, lookup, lookup_flat, match_count
from docframe.operators.writes import delete_where, merge_into, update_one
from docframe.sources.tables import read_collection, write_version

SQL_DIR = Path(__file__).with_name("sql")


def enriched_dependencies(orders: DataFrame, products: DataFrame, warehouses: DataFrame,
                          split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Each order with ``dependencies`` nesting its products and warehouses.

    ``products_v1`` holds ``{value}`` of every product sharing the order's
    ``value.product_id`` and ``warehouses_v1`` of every warehouse sharing its
    ``value.region``; both ordered by the matched document's ``_id``, exact
    equality, empty when nothing matches. Only the matched ``value`` is kept,
    so the matched documents' ``_id`` is not carried into the order.
    """
    item = F.struct(F.col("value"))
    out = lookup(orders, products.select("_id", "value"), "value.product_id", "value.product_id",
                 "__products", item=item, split_rows=split_rows)
    out = lookup(out, warehouses.select("_id", "value"), "value.region", "value.region",
                 "__warehouses", item=item, split_rows=split_rows, counted=orders)
    return out.withColumn(
        "dependencies",
        F.struct(F.col("__products").alias("products_v1"), F.col("__warehouses").alias("warehouses_v1")),
    ).drop("__products", "__warehouses")


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every order and merge ``dependencies`` back into ``shop_orders``.

    The merge checks that every source ``_id`` has a target document before
    writing, keeps all other target fields, and stores the result as a new
    version. Re-running gives the same table, as the merge replaces the field.
    """
    orders = read_collection(spark, root, "shop_orders")
    source = enriched_dependencies(orders, read_collection(spark, root, "products"),
                                   read_collection(spark, root, "warehouses")).select("_id", "dependencies")
    merged = merge_into(orders, source, on="_id")
    return write_version(merged, "shop_orders")


ENRICH_ORDERS_SQL = (SQL_DIR / "enrich_orders_subqueries.sql").read_text()


def enrich_orders_sql(spark: SparkSession, root: str, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """The enrichment written as SQL with correlated array subqueries (read-only).

    Catalyst decorrelates each subquery into an aggregate plus a join, the same
    physical shape as ``enriched_dependencies``; chained subqueries before it
    split the frequent keys. An order without matches gets a null array here,
    as a correlated subquery over no rows does.
    """
    return spark.sql(ENRICH_ORDERS_SQL, {"split_rows": split_rows, "most_split": MOST_SPLIT},
                     orders=read_collection(spark, root, "shop_orders"),
                     products=read_collection(spark, root, "products"),
                     warehouses=read_collection(spark, root, "warehouses"))


def order_dependency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per order: how many products and warehouses its keys match, and the
    matched warehouse names sorted and joined with ``|``."""
    orders = read_collection(spark, root, "shop_orders").select("_id", "pk", "value")
    out = match_count(orders, read_collection(spark, root, "products"),
                      "value.product_id", "value.product_id", "product_matches")
    names = ("warehouse_names",
             lambda c: F.array_join(F.sort_array(F.collect_list(c)), "|"),
             F.col("value.warehouse"))
    out = match_count(out, read_collection(spark, root, "warehouses"),
                      "value.region", "value.region", "warehouse_matches", extra=[names], counted=orders)
    return out.select("_id", "pk", F.col("value.product_id").alias("product_id"),
                      F.col("value.region").alias("region"), "product_matches", "warehouse_matches",
                      F.coalesce("warehouse_names", F.lit("")).alias("warehouse_names"))


def lookup_order_products(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the array of whole product documents sharing its product id."""
    orders = read_collection(spark, root, "shop_orders").select("_id", "value")
    out = lookup(orders, read_collection(spark, root, "products"), "value.product_id",
                 "value.product_id", "products")
    return out.select("_id", F.col("value.product_id").alias("product_id"), "products")


def order_products_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per order and matching product; unmatched orders keep one row."""
    orders = read_collection(spark, root, "shop_orders").select("_id", "value")
    out = lookup_flat(orders, read_collection(spark, root, "products"), "value.product_id",
                      "value.product_id", {"product_doc_id": "_id", "product_name": "name",
                                           "product_category": "category"})
    return out.select(F.col("_id").alias("order_id"), F.col("value.product_id").alias("product_id"),
                      "product_doc_id", "product_name", "product_category")


def warehouse_directory(spark: SparkSession, root: str) -> DataFrame:
    """The whole (fixed-size) warehouses collection folded into one document."""
    wh = read_collection(spark, root, "warehouses")
    item = F.struct("_id", F.col("value.region").alias("region"),
                    F.col("value.warehouse").alias("warehouse"))
    return fold_collection(wh, item, "warehouses", count_as="warehouse_count")


def regex_predicate(column: str, pattern: str) -> F.Column:
    """Case-insensitive regex test with Unicode case folding; null is false."""
    return F.coalesce(F.col(column).rlike("(?iu)" + pattern), F.lit(False))


def orders_matching_products(spark: SparkSession, root: str, pattern: str = "^widget") -> DataFrame:
    """Each order with the products of its category whose name matches ``pattern``.

    The name test reads only the product, so it filters products before they
    are grouped by category, instead of filtering every order's array.
    """
    orders = read_collection(spark, root, "shop_orders").select("_id", "order_number", "category")
    products = read_collection(spark, root, "products").select("_id", "name", "category")
    out = lookup(orders, products, "category", "category", "matching_products",
                 item=F.struct("_id", "name", "category"), where=regex_predicate("name", pattern))
    return out


def find_order(spark: SparkSession, root: str, pk: int = 10000) -> DataFrame:
    """Find-one: the order with number ``pk`` and the lowest ``_id``, projected
    to its key, number, status and order value; no row when none matches.

    It picks the same document ``update_order_status`` updates. The ordered
    limit plans as a top-1 per task and a merge of one row per task.
    """
    orders = read_collection(spark, root, "shop_orders")
    return find_one(orders, F.col("pk") == F.lit(pk), order=["_id"],
                    projection=["_id", "pk", "order_number", "status", "total"])


def update_order_status(spark: SparkSession, root: str, pk: int = 10000,
                        status: str = "PAID") -> DataFrame:
    """Update-one: the order with number ``pk`` and the lowest ``_id`` gets ``status``."""
    orders = read_collection(spark, root, "shop_orders")
    updated = update_one(orders, F.col("pk") == F.lit(pk), {"status": F.lit(status)})
    return write_version(updated, "shop_orders").select("_id", "pk", "status")


def delete_cancelled_orders(spark: SparkSession, root: str, status: str = "CANCELLED") -> DataFrame:
    """Delete documents whose status equals ``status`` exactly; write the rest."""
    orders = read_collection(spark, root, "shop_orders")
    kept = delete_where(orders, F.col("status") == F.lit(status))
    return write_version(kept, "shop_orders").select("_id", "pk", "status")
