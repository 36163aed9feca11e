"""Order change feed jobs: validation, de-duplication, typed reads, update
details, the publishing envelope and the streaming jobs built on them.

Streaming jobs here run to completion over what the feed holds
(``availableNow``) with a fresh checkpoint, and return what their sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators import changes as ch
from docframe.operators.ranking import even_spans
from docframe.session import new_run_id, new_version_path, shared_dir
from docframe.sources.tables import collection_path, read_collection, write_version
from docframe.streaming import feed


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_collection(spark, root, "order_changes")


def validate_change_events(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Classify each distinct event as ok, control or malformed; malformed
    events are written aside to a quarantine table."""
    ev = ch.distinct_events(_events(spark, root)).withColumn("status", ch.event_status())
    checked = write_version(ev, "order_changes_checked")
    bad = checked.where(~F.col("status").isin("ok", "control"))
    bad.write.parquet(quarantine or new_version_path(spark, "order_changes_quarantine"))
    return checked.select("_id", "operation_type", "seq", "status")


def dedup_change_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per resume token; nothing else is dropped."""
    return ch.distinct_events(_events(spark, root))


def order_id_types(spark: SparkSession, root: str) -> DataFrame:
    """The mixed-type JSON ``order_id`` of change documents, read without coercion."""
    ev = ch.distinct_events(_events(spark, root)).where(F.col("full_document").isNotNull())
    text = F.col("full_document.order_id")
    return ev.select("_id", F.col("document_key._id").alias("doc_id"), ch.json_kind(text).alias("id_type"),
                     ch.json_integer(text).alias("order_id_number"), ch.json_string(text).alias("order_id_text"))


def updated_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per field each update event changed or removed."""
    return ch.update_rows(ch.distinct_events(_events(spark, root)))


def change_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Key and value JSON records of the ``shop.orders`` data events."""
    return feed.publishable(_events(spark, root))


def _stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = f"{shared_dir(spark)}/streams/{job}/{new_run_id()}"
    return f"{base}/sink", f"{base}/checkpoint"


def watch_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the collection's insert, update and delete events into a sink."""
    sink, checkpoint = _stream_paths(spark, "watch_order_changes")
    feed.watch(spark, collection_path(root, "order_changes"), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the change records to a record folder; returns the records."""
    sink, checkpoint = _stream_paths(spark, "publish_changes")
    feed.publish(spark, collection_path(root, "order_changes"), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).select("key", "value")


def apply_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the change stream into the current-orders table; returns it."""
    table, checkpoint = _stream_paths(spark, "apply_order_changes")
    feed.upsert_state(spark, collection_path(root, "order_changes"), table, checkpoint).awaitTermination()
    state = feed.latest_state(spark, table)
    return state.select("_id", "order_id", "customer", "total", "status", "created_at", "last_seq")


def order_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, orders touched and value of new orders per hour, kept up to date
    from the change stream; returns the figures."""
    table, checkpoint = _stream_paths(spark, "order_activity")
    feed.count_activity(spark, collection_path(root, "order_changes"), table, checkpoint).awaitTermination()
    return feed.hourly_activity(spark, table)


def capture_collection_changes(before: DataFrame, after: DataFrame, change_table: str,
                               key: str = "_id") -> DataFrame:
    """Diff two versions of a collection and append the events to ``change_table``."""
    events = ch.capture_changes(before, after, key)
    events = write_version(events, "captured_changes")  # the comparison runs once
    events.write.mode("append").parquet(change_table)
    return events


def order_history(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every version of every order with the time span in which it held.
    Updates without a base state are written aside."""
    span = even_spans(_events(spark, root), "seq")
    events = ch.collection_events(ch.distinct_events(_events(spark, root)), "shop", "orders").where(ch.event_status() == "ok")
    versions = write_version(ch.document_versions(events, feed.ORDER_UPDATABLE, span=span), "order_versions")
    versions.where("operation_type = 'update' and state is null").select(*events.columns) \
        .write.parquet(quarantine or new_version_path(spark, "order_history_quarantine"))
    return ch.document_history(versions, span).select(
        "event_id", F.col("document").alias("order_key"), "seq", "operation_type", "state.order_id", "state.customer", "state.total",
        "state.status", "state.created_at", "valid_from", "valid_to")
