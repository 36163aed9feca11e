"""Lookups spread the rows of a frequent key over several tasks, with equal results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docframe.operators.lookup import lookup, match_count
from docframe.plans import orders
from docframe.sources.tables import read_collection


@pytest.fixture
def shuffled_joins(spark):
    """Every join shuffles, and small partitions stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def most_in_a_task(joined, hot):
    return joined.where(hot).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def sorted_rows(frame):
    return sorted(map(str, frame.collect()))


def test_rows_of_a_frequent_key_are_spread(spark, shuffled_joins):
    left = spark.range(3000).select(F.col("id").cast("string").alias("_id"), F.when(F.col("id") % 3 == 0, "hot")
                                    .when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 50)).alias("key"))
    right = spark.createDataFrame([("r1", "hot"), ("r2", "hot"), ("r3", "k1"), ("r4", None), ("r5", "other")], "_id string, key string")
    split, whole = (lookup(left, right, "key", "key", "found", split_rows=n) for n in (100, 10_000))
    hot = F.col("key") == "hot"
    assert most_in_a_task(whole, hot) == 1000
    assert most_in_a_task(split, hot) < 500
    assert sorted_rows(split) == sorted_rows(whole)
    counts = [match_count(left, right, "key", "key", "n", split_rows=n) for n in (100, 10_000)]
    assert sorted_rows(counts[0]) == sorted_rows(counts[1])


def test_enriched_orders_do_not_depend_on_the_split(spark, sf001, shuffled_joins):
    tables = [read_collection(spark, sf001, t) for t in ("shop_orders", "products", "warehouses")]
    split, whole = (orders.enriched_dependencies(*tables, split_rows=n) for n in (20, 1_000_000))
    assert sorted_rows(split) == sorted_rows(whole)
    assert most_in_a_task(split.select("_id", "value"), F.col("value.region") == "WEST") \
        < split.where("value.region = 'WEST'").count() / 2
    by_sql = [orders.enrich_orders_sql(spark, sf001, split_rows=n) for n in (20, 1_000_000)]
    assert sorted_rows(by_sql[0]) == sorted_rows(by_sql[1])
