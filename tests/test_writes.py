"""Document writes on small collections built here, odd rows included:
repeated documents, repeated and clashing keys, null keys and null values."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from docframe.operators.writes import MergeError, delete_where, insert_documents, merge_into, update_one

DOCS = "_id string, pk bigint, status string, value double"


@pytest.fixture
def target(spark):
    return spark.createDataFrame([("a", 1, "NEW", 1.0), ("b", 2, "NEW", None), ("c", 3, None, 3.0)], DOCS)


@pytest.fixture
def batch(spark):
    rows = [
        ("a", 10, "NEW", 1.0),      # clashes with a stored key
        ("d", 11, "NEW", 2.0),      # new key
        ("d", 12, "SHIPPED", 2.0),  # same new key again in the batch
        (None, 13, "NEW", 5.0),     # three identical keyless documents
        (None, 13, "NEW", 5.0),
        (None, 13, "NEW", 5.0),
        (None, 14, None, None),     # keyless, nulls
    ]
    return spark.createDataFrame(rows, DOCS)


def test_insert_generates_stable_distinct_ids(spark, target, batch):
    coll, report = insert_documents(target, batch, "b1", report_columns=["pk"])
    rows = report.collect()
    assert len(rows) == batch.count()
    generated = [r["_id"] for r in rows if r["pk"] in (13, 14)]
    assert len(set(generated)) == 4
    assert all(re.fullmatch(r"[0-9a-f]{24}", g) for g in generated)
    assert all(r["inserted"] for r in rows if r["pk"] in (13, 14))
    by_pk = {r["pk"]: r for r in rows}
    assert by_pk[10]["inserted"] is False and by_pk[10]["_id"] == "a"
    # Only one of the two batch documents keyed "d" goes in.
    assert [by_pk[11]["inserted"], by_pk[12]["inserted"]].count(True) == 1
    ids = [r["_id"] for r in coll.collect()]
    assert len(ids) == len(set(ids)) == 3 + 1 + 4
    # A retry of the same batch derives the same ids.
    _, again = insert_documents(target, batch, "b1", report_columns=["pk"])
    assert sorted(r["_id"] for r in again.collect()) == sorted(r["_id"] for r in rows)
    # Another batch id derives other ids.
    _, other = insert_documents(target, batch, "b2", report_columns=["pk"])
    assert not set(generated) & {r["_id"] for r in other.collect()}


def test_generated_id_never_equals_a_stored_one(spark, target, batch):
    coll, report = insert_documents(target, batch, "b1", report_columns=["pk"])
    first_gen = [r["_id"] for r in report.collect() if r["pk"] == 14][0]
    # Store a document under that id, then insert the same batch again.
    stored = target.unionByName(spark.createDataFrame([(first_gen, 99, "X", 0.0)], DOCS))
    coll2, report2 = insert_documents(stored, batch, "b1", report_columns=["pk"])
    row = [r for r in report2.collect() if r["pk"] == 14][0]
    assert row["inserted"] and row["_id"] != first_gen
    ids = [r["_id"] for r in coll2.collect()]
    assert len(ids) == len(set(ids))


def test_repeated_batch_is_stored_once(spark, target, batch):
    stored, ids = target, []
    for _ in range(3):
        collection, report = insert_documents(stored, batch, "b1", report_columns=["pk"])
        ids.append(sorted((r["pk"], r["_id"]) for r in report.collect()))
        stored = spark.createDataFrame(collection.collect(), DOCS)
    assert ids[0] == ids[1] == ids[2]
    assert stored.count() == stored.select("_id").distinct().count() == 3 + 1 + 4


def test_merge_overlays_source_fields(spark, target):
    source = spark.createDataFrame([("a", "DONE", None), ("c", None, 7.5)], "_id string, status string, total double")
    out = {r["_id"]: r.asDict() for r in merge_into(target, source).collect()}
    assert out["a"] == {"_id": "a", "pk": 1, "status": "DONE", "value": 1.0, "total": None}
    assert out["b"] == {"_id": "b", "pk": 2, "status": "NEW", "value": None, "total": None}
    assert out["c"] == {"_id": "c", "pk": 3, "status": None, "value": 3.0, "total": 7.5}


@pytest.mark.parametrize("rows", [[("zz", "DONE")], [("a", "DONE"), ("a", "LATE")]])
def test_merge_fails_on_unmatched_or_repeated_key(spark, target, rows):
    source = spark.createDataFrame(rows, "_id string, status string")
    with pytest.raises(MergeError):
        merge_into(target, source)


def test_update_one_changes_a_single_document(spark, target):
    out = update_one(target, F.col("status") == "NEW", {"status": F.lit("PAID")}).collect()
    assert sorted((r["_id"], r["status"]) for r in out) == [("a", "PAID"), ("b", "NEW"), ("c", None)]
    none = update_one(target, F.col("status") == "GONE", {"status": F.lit("PAID")}).collect()
    assert sorted((r["_id"], r["status"]) for r in none) == [("a", "NEW"), ("b", "NEW"), ("c", None)]


def test_delete_keeps_rows_whose_test_is_null(spark, target):
    out = delete_where(target, F.col("status") == "NEW").collect()
    assert [r["_id"] for r in out] == ["c"]
