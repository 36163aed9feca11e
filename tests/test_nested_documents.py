"""Leaf updates turn the old document into the new one, and documents of any
shape are loaded, described and patched without loss."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from docframe.operators.leaves import leaf_updates
from docframe.operators.raw_documents import document_schema, load_documents, merge_patch
from docframe.plans import offers
from docframe.sources.tables import write_version


def flat(value, path=""):
    below = lambda name: f"{path}.{name}" if path else str(name)
    if isinstance(value, dict):
        return {p: v for k, member in value.items() for p, v in flat(member, below(k)).items()}
    if isinstance(value, list):
        return {p: v for i, e in enumerate(value) for p, v in flat(e, below(i)).items()} if value else {path: "[]"}
    return {} if value is None else {path: str(value)}


def test_updates_turn_old_documents_into_new_ones(spark):
    pick = random.Random(7)
    maybe = lambda make: make() if pick.random() < 0.8 else None
    line = lambda: {"sku": maybe(lambda: pick.choice("ab")), "tags": maybe(lambda: [maybe(lambda: pick.randrange(3)) for _ in range(pick.randrange(3))])}
    document = lambda i: {"_id": i, "top": maybe(lambda: {"n": maybe(lambda: pick.randrange(3)), "lines": maybe(lambda: [maybe(line) for _ in range(pick.randrange(3))])}),
                          "other": maybe(lambda: pick.choice("xy"))}
    schema = "_id int, top struct<n:int,lines:array<struct<sku:string,tags:array<int>>>>, other string"
    old, new = ([document(i) for i in range(a, b)] for a, b in ((0, 300), (20, 320)))
    updates = {}
    for row in leaf_updates(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect():
        updates.setdefault(row["_id"], []).append(row)
    before, after = ({d["_id"]: flat({k: v for k, v in d.items() if k != "_id"}) for d in docs} for docs in (old, new))
    for i in range(320):
        leaves, changed = dict(before.get(i, {})), updates.get(i, [])
        for row in changed:
            if row["change"] == "removed":
                del leaves[row["path"]]
            else:
                assert leaves.get(row["path"]) != row["value"]
                leaves[row["path"]] = row["value"]
        assert leaves == after.get(i, {})
        assert len(changed) == len({r["path"] for r in changed})


def test_documents_of_any_shape_are_kept_and_described(spark, scratch):
    """Made-up documents whose fields change type from row to row."""
    docs = [{"a": 1, "b": {"c": [1, "1", None, {"d": True}]}}, {"a": "1", "b": []}, {"a": 1.25, "b": None}, {}, {"a": {"x": {}}, "é": 12345678901234567890.5}]
    spark.createDataFrame([(json.dumps(d),) for d in docs], "value string").write.text(f"{scratch}/raw")
    stored = write_version(load_documents(spark, f"{scratch}/raw"), "raw", scratch)
    canonical = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(canonical(json.loads(r[0])) for r in stored.select(F.to_json("document")).collect()) == sorted(map(canonical, docs))
    assert stored.where(F.try_variant_get("document", "$.b.c[0]", "int") == 1).count() == 1
    found = {(r["path"], r["type"]): r["documents"] for r in document_schema(stored).collect()}
    assert found == {("a", "number"): 2, ("a", "string"): 1, ("a", "object"): 1, ("a.x", "object"): 1, ("é", "number"): 1, ("b", "object"): 1, ("b", "array"): 1,
                     ("b", "null"): 1, ("b.c", "array"): 1, ("b.c[]", "number"): 1, ("b.c[]", "string"): 1, ("b.c[]", "null"): 1, ("b.c[]", "object"): 1,
                     ("b.c[].d", "boolean"): 1}


def test_merge_patches_of_any_shape(spark):
    """The first rows are the standard's own examples."""
    cases = [('{"a":"b"}', '{"a":"c"}', '{"a":"c"}'), ('{"a":"b"}', '{"b":"c"}', '{"a":"b","b":"c"}'), ('{"a":"b"}', '{"a":null}', '{}'),
             ('{"a":[{"b":"c"}]}', '{"a":[1]}', '{"a":[1]}'), ('{"a":{"b":"c"}}', '{"a":{"b":"d","c":null}}', '{"a":{"b":"d"}}'),
             ('["a","b"]', '["c","d"]', '["c","d"]'), ('{"e":null}', '{"a":1}', '{"a":1,"e":null}'), ('{}', '{"a":{"bb":{"ccc":null}}}', '{"a":{"bb":{}}}'),
             ('{"n":1.10000000000000000001}', None, '{"n":1.10000000000000000001}'), ('{"n":1.10000000000000000001}', '{"m":2}', '{"m":2,"n":1.10000000000000000001}'), (None, '{"a":1}', '{"a":1}')]
    rows = spark.createDataFrame(cases, "target string, patch string, expected string")
    merged = rows.select("expected", F.to_json(merge_patch(F.parse_json("target"), F.parse_json("patch"))).alias("found")).collect()
    assert [r["found"] for r in merged] == [r["expected"] for r in merged]


def test_offers_take_their_rollup_and_others_stay(spark, sf001):
    patched = {(r["offer_id"], r["widget_type"], r["target_country"]): r for r in offers.offer_replacement_patch(spark, sf001).collect()}
    rolled = {(r["offer_id"], r["widget_type"], r["target_country"]): r for r in offers.offer_rollup(spark, sf001).collect()}
    stored = spark.read.parquet(f"{sf001}/offer_documents.parquet")
    before = {tuple(r["_id"]): json.loads(r["d"]) for r in stored.select("_id", F.to_json(F.struct("*")).alias("d")).collect()}
    assert patched.keys() == before.keys() and {k for k, r in patched.items() if r["patched"]} == rolled.keys()
    for key, row in patched.items():
        document = json.loads(row["document"])
        if key in rolled:
            assert abs(document["replacement"][0]["reach"] - rolled[key]["reach"]) < 1e-6 if rolled[key]["reach"] is not None else True
            document["replacement"] = before[key].get("replacement")
        assert {k: v for k, v in document.items() if v is not None} == before[key]
