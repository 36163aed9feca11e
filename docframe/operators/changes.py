"""Change data capture on document collections.

Change events follow the feed's envelope: ``_id`` (resume token),
``operation_type``, ``db_name``, ``coll_name``, ``document_key``,
``full_document``, ``full_document_before``, ``update_description``
(``updated_fields`` as ``(field, value_json)`` pairs, ``removed_fields``),
``cluster_time`` and ``seq`` (commit order).

Everything here is a batch DataFrame transformation, so the same functions run
inside a streaming ``foreachBatch`` (see ``docframe.streaming.feed``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.operators.ranking import running_extremes

DATA_OPERATIONS = ("insert", "update", "replace", "delete")
CONTROL_OPERATIONS = ("invalidate", "drop")

#: JSON timestamp layout of the published records (UTC, microseconds, ``Z``).
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per resume token: re-deliveries are identical copies."""
    return events.dropDuplicates(["_id"])


def collection_events(events: DataFrame, db: str, coll: str,
                      operations: Sequence[str] = DATA_OPERATIONS) -> DataFrame:
    """Events of one collection with an operation in ``operations`` (exact)."""
    return events.where((F.col("db_name") == db) & (F.col("coll_name") == coll)
                        & F.col("operation_type").isin(*operations))


def event_status() -> Column:
    """First rule that applies: control, unknown_operation, missing_key,
    missing_document, missing_update, key_mismatch, else ok."""
    op = F.col("operation_type")
    key = F.col("document_key._id")
    doc_id = F.col("full_document._id")
    return (F.when(op.isin(*CONTROL_OPERATIONS), "control")
            .when(~op.isin(*DATA_OPERATIONS), "unknown_operation")
            .when(F.col("document_key").isNull() | key.isNull(), "missing_key")
            .when(op.isin("insert", "replace") & F.col("full_document").isNull(), "missing_document")
            .when((op == "update") & F.col("update_description").isNull(), "missing_update")
            .when(doc_id.isNotNull() & (doc_id != key), "key_mismatch")
            .otherwise("ok"))


# --- JSON values ------------------------------------------------------------------

def json_kind(text: Column) -> Column:
    """Type of a JSON text without coercion: number (integer), string, null or
    other. Malformed text is ``other``; the string ``"123"`` stays a string."""
    v = F.try_parse_json(text)
    schema = F.schema_of_variant(v)
    return (F.when(text.isNull(), "null")
            .when(v.isNull(), "other")
            .when(schema == "VOID", "null")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "number")
            .when(schema == "STRING", "string")
            .otherwise("other"))


def json_string(text: Column) -> Column:
    """Unquoted value of a JSON string; null for any other JSON type."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_integer(text: Column) -> Column:
    """Value of a JSON integer; null for any other JSON type."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(v, "$", "bigint"))


def json_value(text: Column, spark_type: str) -> Column:
    """Parsed JSON scalar as ``spark_type`` (JSON null, or unconvertible, gives null)."""
    return F.try_variant_get(F.try_parse_json(text), "$", spark_type)


def json_document(text: Column) -> Column:
    """A JSON text as a variant, so it serialises as the JSON value it holds."""
    return F.try_parse_json(text)


# --- snapshot diff ------------------------------------------------------------------

def capture_changes(before: DataFrame, after: DataFrame, key: str = "_id") -> DataFrame:
    """Change events turning ``before`` into ``after``.

    A full outer join on ``key``: only in ``after`` is an insert, only in
    ``before`` a delete, in both with some top-level field differing (nulls
    equal to nulls) an update. Identical documents give no event. Returns
    ``key, operation_type, updated_fields`` (sorted names, empty for insert and
    delete) and the two images ``before`` and ``after`` as structs.
    """
    fields = [c for c in after.columns if c != key]
    missing = [c for c in fields if c not in before.columns]
    if missing or any(c not in after.columns for c in before.columns):
        raise ValueError("both versions must have the same top-level fields")
    b = before.select(F.col(key), F.struct(*[F.col(f"`{c}`") for c in fields]).alias("__b"),
                      F.lit(True).alias("__in_b"))
    a = after.select(F.col(key), F.struct(*[F.col(f"`{c}`") for c in fields]).alias("__a"),
                     F.lit(True).alias("__in_a"))
    j = b.join(a, key, "full_outer")
    diffs = F.array(*[F.when(~F.col(f"__b.`{c}`").eqNullSafe(F.col(f"__a.`{c}`")), F.lit(c)) for c in fields])
    changed = F.sort_array(F.filter(diffs, lambda x: x.isNotNull()))
    op = (F.when(F.col("__in_b").isNull(), "insert")
          .when(F.col("__in_a").isNull(), "delete")
          .when(F.size(changed) > 0, "update"))
    out = j.select(F.col(key), op.alias("operation_type"),
                   F.when(op == "update", changed).otherwise(F.array().cast("array<string>")).alias("updated_fields"),
                   F.col("__b").alias("before"), F.col("__a").alias("after"))
    return out.where(F.col("operation_type").isNotNull())


def apply_changes(before: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """Apply ``capture_changes`` output to ``before`` (its inverse check)."""
    fields = [c for c in before.columns if c != key]
    ch = changes.select(F.col(key), "operation_type", "after")
    j = before.join(ch, key, "full_outer")
    kept = j.where(F.col("operation_type").isNull() | (F.col("operation_type") != "delete"))
    cols = [F.when(F.col("operation_type").isin("insert", "update"), F.col(f"after.`{c}`"))
            .otherwise(F.col(f"`{c}`")).alias(c) for c in fields]
    return kept.select(F.col(key), *cols)


# --- publishing envelope ----------------------------------------------------------------

def _order_image(doc: Column) -> Column:
    return F.when(doc.isNotNull(), F.struct(
        json_document(doc["order_id"]).alias("orderId"),
        doc["customer"].alias("customer"),
        doc["total"].alias("total"),
        doc["status"].alias("status"),
        doc["created_at"].alias("createdAt"),
    ))


def envelope(events: DataFrame) -> DataFrame:
    """``key`` and ``value`` JSON records of change events, plus ``_id`` and ``seq``.

    ``key`` is the JSON of ``{"_id": ...}`` from ``document_key`` (``{}`` when
    it is missing); ``value`` carries the eight envelope fields with null
    fields omitted at every level and timestamps as UTC text.
    """
    ud = F.col("update_description")
    updated = F.map_from_entries(F.transform(
        ud["updated_fields"], lambda e: F.struct(e["field"], json_document(e["value_json"]))))
    description = F.when(ud.isNotNull(), F.struct(
        updated.alias("updatedFields"), ud["removed_fields"].alias("removedFields")))
    value = F.struct(
        F.col("operation_type").alias("operationType"),
        F.col("db_name").alias("database"),
        F.col("coll_name").alias("collection"),
        F.col("document_key").alias("documentKey"),
        _order_image(F.col("full_document")).alias("fullDocument"),
        _order_image(F.col("full_document_before")).alias("fullDocumentBeforeChange"),
        description.alias("updateDescription"),
        F.col("cluster_time").alias("clusterTime"),
    )
    opts = {"timestampFormat": JSON_TIMESTAMP, "timeZone": "UTC", "ignoreNullFields": "true"}
    key = F.coalesce(F.to_json(F.col("document_key"), opts), F.lit("{}"))
    return events.select("_id", "seq", key.alias("key"), F.to_json(value, opts).alias("value"))


def update_rows(events: DataFrame) -> DataFrame:
    """One row per field an update event set (``updated``) or removed (``removed``)."""
    ups = events.where((F.col("operation_type") == "update") & F.col("update_description").isNotNull())
    base = [F.col("_id"), F.col("document_key._id").alias("doc_id"), F.col("seq")]
    setf = ups.select(*base, F.explode("update_description.updated_fields").alias("u")).select(
        "_id", "doc_id", "seq", F.col("u.field").alias("field"), F.lit("updated").alias("change"),
        F.col("u.value_json").alias("value_json"))
    remf = ups.select(*base, F.explode("update_description.removed_fields").alias("field")).select(
        "_id", "doc_id", "seq", "field", F.lit("removed").alias("change"),
        F.lit(None).cast("string").alias("value_json"))
    return setf.unionByName(remf)


# --- current state from a change log ----------------------------------------------------

def _touch(field: str, parse) -> Column:
    """For an update event: ``struct(seq, value)`` when it sets or removes
    ``field`` (removal gives a null value), else null."""
    ud = F.col("update_description")
    hit = F.filter(ud["updated_fields"], lambda e: e["field"] == field)
    removed = F.coalesce(F.array_contains(ud["removed_fields"], field), F.lit(False))
    value = F.when(F.size(hit) > 0, parse(F.get(hit, F.size(hit) - 1)["value_json"]))
    touched = (F.size(hit) > 0) | removed
    return F.when(touched, F.struct(F.col("seq").alias("seq"), value.alias("v")))


def fold_document_state(events: DataFrame, fields: dict, key: Column | None = None,
                        span: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay each document's events in ``seq`` order into its final state.

    ``events`` are distinct data events of one collection. ``fields`` maps each
    updatable field to a parser of its ``value_json`` text. Sequential rules:
    insert and replace set the state to ``full_document``; update starts from
    the current state, else from ``full_document_before``, else it has no base
    and is quarantined; delete removes the document.

    The replay is computed with aggregates instead of a per-document loop: the
    last insert, replace or delete fixes the base; if it left no state, the
    first later update carrying a pre-image starts a new one. Each field then
    takes the value of its latest touching update after that start, or the
    base value. The aggregates combine partially per task, so a document with
    a huge history is reduced before its single shuffle.

    Returns ``(state, quarantine)``: one row per present document with
    ``_id``, the document fields and ``last_seq``; and the quarantined updates,
    which ``document_versions`` finds in spans of ``span``.
    """
    key = key if key is not None else F.col("document_key._id")
    ev = events.withColumn("__doc", key).where(F.col("__doc").isNotNull())
    op = F.col("operation_type")
    is_reset = op.isin("insert", "replace", "delete")
    resets = ev.where(is_reset).groupBy("__doc").agg(
        F.max_by(F.struct("seq", "operation_type", "full_document"), "seq").alias("r"))
    ups = ev.where(op == "update")
    u = ups.join(resets, "__doc", "left")
    after_reset = F.col("r").isNull() | (F.col("seq") > F.col("r.seq"))
    u = u.where(after_reset)
    pre = F.when(F.col("full_document_before").isNotNull(),
                 F.struct(F.col("seq").alias("seq"), F.col("full_document_before").alias("doc")))
    # Rows with a null ordering are skipped, so this is the latest update touching the field.
    touches = [F.max_by(_touch(f, parse), F.when(_touch(f, parse).isNotNull(), F.col("seq"))).alias(f"__t_{f}")
               for f, parse in fields.items()]
    agg_u = u.groupBy("__doc").agg(
        F.min_by(pre, F.when(pre.isNotNull(), F.col("seq"))).alias("start"),
        F.max("seq").alias("last_update_seq"),
        *touches)
    state = resets.join(agg_u, "__doc", "full_outer")
    has_reset_state = F.col("r.operation_type").isin("insert", "replace") & F.col("r.full_document").isNotNull()
    base = F.when(has_reset_state, F.col("r.full_document")).otherwise(F.col("start.doc"))
    start_seq = F.when(has_reset_state, F.col("r.seq")).otherwise(F.col("start.seq"))
    state = state.withColumn("__base", base).withColumn("__start", start_seq)
    state = state.where(F.col("__base").isNotNull())
    doc_fields = [c.name for c in events.schema["full_document"].dataType.fields]
    cols = []
    for c in doc_fields:
        if c in fields:
            t = F.col(f"__t_{c}")
            applied = t.isNotNull() & (t["seq"] >= F.col("__start"))
            cols.append(F.when(applied, t["v"]).otherwise(F.col(f"__base.{c}")).alias(c))
        else:
            cols.append(F.col(f"__base.{c}").alias(c))
    last_seq = F.greatest(F.col("__start"), F.coalesce(F.col("last_update_seq"), F.col("__start")))
    result = state.select(*cols, last_seq.alias("last_seq"), F.col("__doc").alias("__doc"))
    result = result.withColumn("_id", F.col("__doc")).drop("__doc")
    quarantine = document_versions(events, fields, key, span).where((F.col("operation_type") == "update") & F.col("state").isNull())
    return result, quarantine.select(*events.columns)


def document_versions(events: DataFrame, fields: dict, key: Column | None = None,
                      span: Column | None = None) -> DataFrame:
    """``events`` with ``document``, its key, and ``state``, the document after
    the event, by the rules of ``fold_document_state``.

    ``state`` is null after a delete and for an update without a base. With a
    ``span`` of ``seq`` (see ``even_spans``), a document's events are ordered span
    by span, so one with a huge history is spread over several tasks.
    """
    at, op, span = F.struct("seq", "_id"), F.col("operation_type"), F.lit(0) if span is None else span
    rows = events.withColumn("document", key if key is not None else F.col("document_key._id")).where("document is not null")
    rows = running_extremes(rows, ["document"], ["seq", "_id"], span, latest={
        "__reset": F.when(op.isin("insert", "replace", "delete"), F.struct(
            at.alias("at"), F.when(op != "delete", F.col("full_document")).alias("doc")))})
    # Between two resets, the first pre-image stands in where there is no document.
    rows = rows.withColumn("__since", F.coalesce("__reset.at._id", F.lit("")))
    touched = {f"__t_{f}": F.when(_touch(f, parse).isNotNull(), F.struct(at.alias("at"), _touch(f, parse)["v"].alias("v")))
               for f, parse in fields.items()}
    rows = running_extremes(
        rows, ["document", "__since"], ["seq", "_id"], span,
        first={"__start": F.when((op == "update") & F.col("full_document_before").isNotNull(), F.struct(
            at.alias("at"), F.col("full_document_before").alias("doc")))},
        latest={name: F.when(op == "update", value) for name, value in touched.items()})
    base = F.coalesce("__reset.doc", "__start.doc")
    begun = F.when(F.col("__reset.doc").isNotNull(), F.col("__reset.at")).otherwise(F.col("__start.at"))
    values = [F.when(F.col(f"__t_{f}.at") >= begun, F.col(f"__t_{f}.v")).otherwise(base[f]).alias(f) if f in fields else base[f].alias(f)
              for f in events.schema["full_document"].dataType.names]
    return rows.withColumn("state", F.when((op != "delete") & base.isNotNull(), F.struct(*values))).select(*events.columns, "document", "state")


def document_history(versions: DataFrame, span: Column | None = None) -> DataFrame:
    """Every version of every document: ``event_id``, ``document``, ``seq``,
    ``operation_type``, the ``state`` after the event, and the time from which
    (``valid_from``) to which (``valid_to``) it held. The document's next
    event ends a version; updates without a base are no versions and end none.

    ``versions`` are rows of ``document_versions``, ``span`` as there.
    """
    applied = versions.where((F.col("operation_type") == "delete") | F.col("state").isNotNull())
    ended = running_extremes(applied, ["document"], ["seq", "_id"], F.lit(0) if span is None else span,
                             following={"__next": F.struct("seq", "_id", "cluster_time")})
    return ended.where("operation_type <> 'delete'").select(
        F.col("_id").alias("event_id"), "document", "seq", "operation_type", "state",
        F.col("cluster_time").alias("valid_from"), F.col("__next.cluster_time").alias("valid_to"))
