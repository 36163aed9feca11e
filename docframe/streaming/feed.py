"""Structured Streaming jobs over a change feed.

The feed is read with a declared schema (no inference on a stream) from a
folder or file pattern of change-event files. Progress lives in a checkpoint
folder, so a stopped job resumes where it left off. Sinks are idempotent per
micro-batch: each batch writes its own folder, named by the batch id, with
``overwrite``, so a batch replayed after a failure replaces its own output
instead of duplicating it.

* ``watch`` - filtered event stream to a file sink.
* ``publish`` - key/value records, per-key in ``seq`` order, to Kafka or to a
  record folder.
* ``upsert_state`` - keeps the current document state table up to date.
* ``count_activity`` - keeps hourly figures of the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from docframe.operators import changes as ch
from docframe.operators.ranking import even_spans

#: Declared schema of order change events.
ORDER_DOCUMENT = ("struct<_id:string,order_id:string,customer:string,total:double,"
                  "status:string,created_at:timestamp>")
ORDER_CHANGE_SCHEMA = (
    "_id string, operation_type string, db_name string, coll_name string, "
    "document_key struct<_id:string>, "
    f"full_document {ORDER_DOCUMENT}, full_document_before {ORDER_DOCUMENT}, "
    "update_description struct<updated_fields:array<struct<field:string,value_json:string>>,"
    "removed_fields:array<string>>, "
    "cluster_time timestamp, seq bigint"
)

#: Order fields an update may set, with the parser of their JSON value text.
ORDER_UPDATABLE = {
    "status": lambda t: ch.json_value(t, "string"),
    "customer": lambda t: ch.json_value(t, "string"),
    "total": lambda t: ch.json_value(t, "double"),
    "order_id": lambda t: F.when(ch.json_kind(t) != "null", t),
}

#: How long the publisher remembers what it has sent.
REPEATS_WITHIN = "1 hour"

#: Parts of the upserted state table that are written anew on their own.
STATE_BUCKETS = 64
STATE_SCHEMA = ("_id string, order_id string, customer string, total double, status string, created_at timestamp, "
                "last_seq bigint, batch_id int, bucket int")


def read_feed(spark: SparkSession, path: str, schema: str = ORDER_CHANGE_SCHEMA,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of change events stored as Parquet at ``path``, a
    folder of files or one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern that matches just this name: a plain stream path must be a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def watched_events(events: DataFrame, db: str = "shop", coll: str = "orders",
                   operations=("insert", "update", "delete")) -> DataFrame:
    """What a watcher of one collection sees: its insert, update and delete
    events (re-deliveries kept), with the pre-image when the event has one."""
    ev = ch.collection_events(events, db, coll, operations)
    return ev.select(
        "_id", "operation_type", F.col("document_key._id").alias("document_id"),
        F.when(F.col("operation_type") != "update", F.col("full_document")).alias("full_document"),
        "full_document_before", "update_description", "cluster_time", "seq")


def watch(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the watched events of ``shop.orders`` into Parquet at ``sink``.

    The file sink records committed batches in its own log, so a restart from
    ``checkpoint`` neither loses nor repeats a batch.
    """
    stream = watched_events(read_feed(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", sink).outputMode("append")
    return _run(writer, available_now)


def publishable(events: DataFrame, db: str = "shop", coll: str = "orders") -> DataFrame:
    """Envelope records of one collection's data events, one per resume token."""
    return ch.envelope(ch.distinct_events(ch.collection_events(events, db, coll)))


def publish_batch(records: DataFrame, batch_id: int, sink: str,
                  kafka_options: dict[str, str] | None = None) -> None:
    """Write one micro-batch of records, each key's records in ``seq`` order.

    Files go to ``<sink>/batch_id=<id>`` with overwrite: a replayed batch
    replaces its own folder. Records are range-partitioned on ``(key, seq)``
    and sorted, so the files hold consecutive sorted runs and a hot key's
    records are split over several tasks by ``seq`` range.

    With ``kafka_options`` the records are sent to Kafka instead (which needs
    the Kafka connector on the classpath). A topic keeps a key's order only if
    one producer sends its records in order, so there each key's records are
    hash-partitioned to one task and sorted by ``seq``; the micro-batch size
    bounds that task.
    """
    if kafka_options:
        ordered = records.repartition("key").sortWithinPartitions("key", "seq")
        ordered.select("key", "value").write.format("kafka").options(**kafka_options).save()
        return
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = records.repartitionByRange(n, "key", "seq").sortWithinPartitions("key", "seq")
    ordered.select("key", "value", "seq").write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def publish(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
            kafka_options: dict[str, str] | None = None, available_now: bool = True,
            max_files_per_trigger: int | None = None, repeats_within: str | None = REPEATS_WITHIN) -> StreamingQuery:
    """Continuously publish ``shop.orders`` change records (at least once).

    A re-delivery that arrives less than ``repeats_within`` after the event is
    not sent again. Resume tokens are forgotten after that time, so the
    stream's memory stops growing; without the limit, repeats are dropped within
    a micro-batch only. Time counts from arrival, so no late event is lost."""
    events = read_feed(spark, source, max_files_per_trigger=max_files_per_trigger)
    if repeats_within:
        events = ch.collection_events(events, "shop", "orders").withColumn("arrived", F.current_timestamp()) \
            .withWatermark("arrived", repeats_within).dropDuplicatesWithinWatermark(["_id"]).drop("arrived")

    def each(batch: DataFrame, batch_id: int) -> None:
        publish_batch(publishable(batch), batch_id, sink, kafka_options)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def latest_state(spark: SparkSession, table: str, before_batch: int | None = None,
                 buckets: list[int] | None = None) -> DataFrame | None:
    """The current rows of an upserted table (optionally before a batch, or
    those of some buckets)."""
    versions = _read_or_none(spark, f"{table}/versions")
    if versions is None:
        return None
    if before_batch is not None:
        versions = versions.where(F.col("batch_id") < before_batch)
    newest = {r["bucket"]: r["batch_id"] for r in versions.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()}
    newest = {b: v for b, v in newest.items() if buckets is None or b in buckets}  # at most STATE_BUCKETS entries
    if not newest:
        return None
    current = F.struct("bucket", "batch_id").isin([F.struct(F.lit(b), F.lit(v)) for b, v in newest.items()])
    return spark.read.schema(STATE_SCHEMA).parquet(f"{table}/state").where(current).drop("batch_id", "bucket")


def upsert_batch(spark: SparkSession, events: DataFrame, batch_id: int, table: str,
                 fields: dict = ORDER_UPDATABLE, db: str = "shop", coll: str = "orders") -> None:
    """Apply one micro-batch of change events to the state table at ``table``.

    Documents are dealt into ``STATE_BUCKETS`` buckets by their key. The log of
    applied events (``<table>/log``) keeps every distinct event. For the
    documents this batch touches, the state is recomputed from their whole
    history in ``seq`` order, so late events, repeats and replays all give the
    same state. Only the buckets of these documents are read and written anew,
    to ``<table>/state/batch_id=<id>``; ``<table>/versions`` names the buckets
    of every batch. Updates without a base state go to ``<table>/quarantine``.
    """
    bucket = F.pmod(F.xxhash64("document_key._id"), F.lit(STATE_BUCKETS)).cast("int")
    new = ch.distinct_events(ch.collection_events(events, db, coll)) \
        .where(F.col("document_key._id").isNotNull()).withColumn("bucket", bucket)
    # Dealt out by bucket, so that each bucket is one file and not one per task.
    new.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/log/batch_id={batch_id}")
    written = spark.read.schema(ORDER_CHANGE_SCHEMA + ", bucket int").parquet(f"{table}/log/batch_id={batch_id}")
    buckets = [r[0] for r in written.select("bucket").distinct().collect()]
    if not buckets:
        return
    log = spark.read.schema(ORDER_CHANGE_SCHEMA + ", batch_id int, bucket int").parquet(f"{table}/log") \
        .where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets)).drop("batch_id", "bucket")
    touched = written.select(F.col("document_key._id").alias("__k")).distinct()
    history = log.join(touched, log["document_key._id"] == touched["__k"], "left_semi")
    state, quarantine = ch.fold_document_state(ch.distinct_events(history), fields, span=even_spans(log, "seq"))
    previous = latest_state(spark, table, before_batch=batch_id, buckets=buckets)
    own_bucket = F.pmod(F.xxhash64("_id"), F.lit(STATE_BUCKETS)).cast("int")
    if previous is not None:
        kept = previous.join(touched, previous["_id"] == touched["__k"], "left_anti")
        state = kept.unionByName(state)
    state.withColumn("bucket", own_bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/state/batch_id={batch_id}")
    quarantine.write.mode("overwrite").parquet(f"{table}/quarantine/batch_id={batch_id}")
    # Written last: until then, readers see the version before.
    spark.createDataFrame([(b,) for b in buckets], "bucket int").coalesce(1) \
        .write.mode("overwrite").parquet(f"{table}/versions/batch_id={batch_id}")


def upsert_state(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Maintain the current ``shop.orders`` documents from the change stream."""
    stream = read_feed(spark, source, max_files_per_trigger=max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch, batch_id, table)
        if on_batch:
            on_batch(batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def count_batch(spark: SparkSession, events: DataFrame, batch_id: int, table: str, db: str = "shop", coll: str = "orders") -> None:
    """Bring the hourly figures at ``table`` up to date with one micro-batch.

    ``<table>/events`` keeps, by day, the little of each event that the figures
    need. A re-delivery has the time of its first delivery, so reading the
    hours that this batch touches is enough to count every event once, however
    late it arrives. Their new figures go to ``<table>/hours/batch_id=<id>``; a
    replayed batch replaces its own folders.
    """
    insert = F.col("operation_type") == "insert"
    own = ch.collection_events(events, db, coll).select(
        "_id", F.date_trunc("hour", "cluster_time").alias("hour"), "operation_type", F.col("document_key._id").alias("document"),
        F.when(insert, F.col("full_document.total")).alias("total"), F.to_date("cluster_time").alias("day")).dropDuplicates(["_id"])
    own.repartition("day", F.pmod(F.xxhash64("_id"), F.lit(8))).write.mode("overwrite").partitionBy("day").parquet(f"{table}/events/batch_id={batch_id}")
    kept = spark.read.schema("_id string, hour timestamp, operation_type string, document string, total double, batch_id int, day date") \
        .parquet(f"{table}/events").where(F.col("batch_id") <= batch_id)
    touched = kept.where(F.col("batch_id") == batch_id).select("day", "hour").distinct()  # a row per hour
    count = lambda operation: F.count_if(F.col("operation_type") == operation).alias(f"{operation}s")
    kept.join(F.broadcast(touched), ["day", "hour"]).dropDuplicates(["_id"]).groupBy("hour").agg(
        *map(count, ("insert", "update", "replace", "delete")), F.countDistinct("document").alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("new_value")).write.mode("overwrite").parquet(f"{table}/hours/batch_id={batch_id}")


def hourly_activity(spark: SparkSession, table: str) -> DataFrame:
    """The current figures: of each hour, those of the last batch that touched it."""
    hours = spark.read.parquet(f"{table}/hours")
    figures = F.struct(*[c for c in hours.columns if c not in ("hour", "batch_id")])
    return hours.groupBy("hour").agg(F.max_by(figures, "batch_id").alias("f")).select("hour", "f.*")


def count_activity(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain hourly figures of ``shop.orders`` from the change stream."""
    stream = read_feed(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch.sparkSession, batch, batch_id, table)) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now)
