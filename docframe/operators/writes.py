"""Document writes expressed as DataFrame transformations.

Plain Parquet has no in-place update, so each write returns the complete new
collection as a DataFrame; callers store it as a new version with
``docframe.sources.tables.write_version``. Checks that must fail a write run as
their own small job before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.operators.ranking import global_positions

_MATCHED = "__merge_matched"


class MergeError(ValueError):
    """A merge source breaks the merge rules; nothing was written."""


def check_merge_source(target: DataFrame, source: DataFrame, on: str = "_id") -> None:
    """Fail when a source key repeats or names no target document.

    One job: source keys are counted, then left-joined to the target keys.
    """
    counts = source.groupBy(on).agg(F.count(F.lit(1)).alias("__n"))
    keys = target.select(on).withColumn("__found", F.lit(True))
    bad = (counts.join(keys, on, "left")
           .where((F.col("__n") > 1) | F.col("__found").isNull())
           .select(on, (F.col("__n") > 1).alias("repeated"), F.col("__found").isNull().alias("unmatched"))
           .limit(5).collect())
    if bad:
        details = ", ".join(
            f"{row[on]!r}: {'repeated' if row['repeated'] else ''}{' ' if row['repeated'] and row['unmatched'] else ''}"
            f"{'no target document' if row['unmatched'] else ''}" for row in bad)
        raise MergeError(f"merge source breaks the merge rules ({details})")


def merge_into(target: DataFrame, source: DataFrame, on: str = "_id", *,
               check: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` by ``on``.

    Matched documents take every top-level source field, nulls included, and
    keep their other fields; target documents without a source row stay as
    they were. Source fields the target lacks are added (null where unmatched).
    With ``check`` (the default) a repeated or unmatched source key raises
    ``MergeError`` before anything is computed for the write.
    """
    if check:
        check_merge_source(target, source, on)
    src_cols = [c for c in source.columns if c != on]
    renamed = source.select(F.col(on), F.lit(True).alias(_MATCHED),
                            *[F.col(f"`{c}`").alias(f"__src_{c}") for c in src_cols])
    joined = target.join(renamed, on, "left")
    out = []
    for c in target.columns:
        if c in src_cols:
            out.append(F.when(F.col(_MATCHED), F.col(f"`__src_{c}`"))
                       .otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    out += [F.col(f"`__src_{c}`").alias(c) for c in src_cols if c not in target.columns]
    return joined.select(*out)


def update_one(df: DataFrame, predicate: Column, assignments: dict[str, Column],
               order_by: str = "_id") -> DataFrame:
    """Set fields on the single matching document with the lowest ``order_by``.

    The chosen key comes from a global aggregate (exactly one row), joined back
    as a broadcast: its size is fixed at one row whatever the data size.
    """
    chosen = df.where(F.coalesce(predicate, F.lit(False))).agg(F.min(order_by).alias("__chosen"))
    marked = df.join(F.broadcast(chosen), df[order_by] == chosen["__chosen"], "left")
    hit = F.col("__chosen").isNotNull()
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(hit, assignments[c]).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return marked.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove documents where ``predicate`` is true; a null test keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def stable_object_id(batch_id: str, content: Column, ordinal: Column) -> Column:
    """24 lower-case hex digits derived from the batch id and the document.

    Retrying the same batch gives the same ids, so a repeated insert can be
    recognised instead of duplicating documents.
    """
    return F.substring(F.sha2(F.concat_ws("\u0001", F.lit(batch_id), content,
                                          ordinal.cast("string")), 256), 1, 24)


def insert_documents(target: DataFrame, batch: DataFrame, batch_id: str,
                     key: str = "_id", report_columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Insert ``batch`` into ``target``, generating missing keys.

    Returns ``(new_collection, report)``. A batch document with a null key gets
    a generated id (``stable_object_id`` of its content and its position among
    identical keyless documents); one whose key already exists, in the target
    or earlier in the batch, is rejected. The report has one row per batch
    document: ``report_columns``, ``inserted`` and the final key.

    A batch can be repeated: where a generated id is stored already with the
    same content, the document counts as inserted and is not stored again. An
    id that is stored with other content is replaced by one derived from it.

    Identical documents are interchangeable, so numbering them in any order
    yields the same set of ids on a retry. The numbering avoids a window per
    document content (one task would hold every copy of a repeated document):
    rows are numbered in a total order by range partitions, and each content's
    first position comes from a partially combined aggregate.
    """
    data_cols = [c for c in batch.columns if c != key]
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in data_cols]))
    staged = (batch.withColumn("__digest", F.sha2(content, 256))
              .withColumn("__generated", F.col(key).isNull())
              .withColumn("__tie", F.monotonically_increasing_id()))
    staged = global_positions(staged, [F.col("__generated"), F.col("__digest"), F.col("__tie")], "__pos")
    firsts = staged.groupBy("__generated", "__digest").agg(F.min("__pos").alias("__first"))
    staged = staged.join(firsts, ["__generated", "__digest"])
    staged = staged.withColumn("__ordinal", F.col("__pos") - F.col("__first") + 1)
    staged = staged.withColumn(key, F.coalesce(
        F.col(key), stable_object_id(batch_id, F.col("__digest"), F.col("__ordinal"))))
    stored = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in data_cols])), 256)
    existing = target.select(F.col(key).alias("__existing"), stored.alias("__stored"))
    staged = staged.join(existing, staged[key] == existing["__existing"], "left").drop("__existing")
    taken = F.col("__generated") & (F.col("__stored") != F.col("__digest"))
    derived = F.substring(F.sha2(F.concat(F.col(key), F.lit("#")), 256), 1, 24)
    # Rows that keep their id look for one that cannot exist, each for its own.
    staged = staged.withColumn("__other", F.when(taken, derived).otherwise(F.concat(F.lit("-"), F.col(key))))
    again = existing.select(F.col("__existing").alias("__other"), F.col("__stored").alias("__stored_again"))
    staged = staged.join(again, "__other", "left") \
        .withColumn("__clash", F.when(taken, F.col("__stored_again")).otherwise(F.col("__stored"))) \
        .withColumn(key, F.when(taken, F.col("__other")).otherwise(F.col(key)))
    # The first copy of a key in the batch wins: smallest (content, ordinal).
    winners = staged.groupBy(key).agg(F.min(F.struct("__digest", "__ordinal")).alias("__win"))
    staged = staged.join(winners, key)
    first = (F.col("__win.__digest") == F.col("__digest")) & (F.col("__win.__ordinal") == F.col("__ordinal"))
    staged = staged.withColumn("inserted", (F.col("__generated") | F.col("__clash").isNull()) & first)
    accepted = staged.where("inserted and __clash is null").select(*target.columns)
    report = staged.select(*report_columns, "inserted", key)
    return target.unionByName(accepted), report
