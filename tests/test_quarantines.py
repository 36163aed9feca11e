"""Rows that a job sets aside, against the same rule in plain Python."""

import re

from pyspark.sql import functions as F

from docframe.plans import facilities, semantic
from docframe.sources.jsonl import read_json_lines


def test_movies_without_a_usable_vector(spark, sf001, scratch):
    checks = semantic.validate_movie_vectors(spark, sf001, quarantine=f"{scratch}/bad").collect()
    aside = {(r["_id"], r["status"]) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert aside == {(r["_id"], r["status"]) for r in checks if r["status"] != "ok"} and aside


def test_malformed_plant_ids(spark, sf001, scratch):
    facilities.facility_plants_all(spark, sf001, report=f"{scratch}/bad")
    want = set()
    for f in spark.read.parquet(f"{sf001}/facilities.parquet").collect():
        parents = f["meta"]["hierarchy"] and f["meta"]["hierarchy"]["parents"]
        pieces = parents["loc_plants"].split(",") if parents and parents["loc_plants"] is not None else []
        want |= {(f["_id"], i, p) for i, p in enumerate(pieces) if not re.fullmatch("[0-9a-fA-F]{24}", p)}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()} == want and want
    newline = spark.createDataFrame([("a" * 24 + "\n",), ("A" * 24,)], "t string").select(facilities.to_object_id(F.col("t")))
    assert [r[0] for r in newline.collect()] == [None, "a" * 24]


def test_lines_that_are_no_documents(spark, scratch):
    """The lines are made up; the fourth has a field of the wrong type."""
    lines = ['{"a": 1, "b": "x"}', "", '{"a": 2', '{"a": "two", "b": "y"}', "plain", '{"b": "z"}', "[1]"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    documents, rejected = read_json_lines(spark, f"{scratch}/lines", "a int, b string")
    assert {tuple(r) for r in documents.collect()} == {(1, "x"), (None, "z")}
    assert sorted(r[0] for r in rejected.collect()) == sorted(["", '{"a": 2', '{"a": "two", "b": "y"}', "plain", "[1]"])
