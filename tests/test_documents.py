"""Document functions checked against plain-Python versions of the same rules
on small built rows: null and empty arrays, null parents, absent paths,
repeated elements and type clashes."""

from __future__ import annotations

import copy

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions import documents as doc

ORDERS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("flags", T.StructType([T.StructField("rush", T.BooleanType())])),
    ])),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("qty", T.LongType()),
    ]))),
])

ORDERS = [
    {"_id": "a", "tags": ["x", "y", "x"], "meta": {"region": "EU", "flags": {"rush": True}},
     "items": [{"_id": "i1", "qty": 2}, {"_id": "i2", "qty": None}]},
    {"_id": "b", "tags": [], "meta": None, "items": []},
    {"_id": "c", "tags": None, "meta": {"region": None, "flags": None}, "items": None},
    {"_id": "d", "tags": [None], "meta": {"region": "US", "flags": {"rush": None}},
     "items": [{"_id": None, "qty": 0}]},
]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDERS_SCHEMA)


def rows(df):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=repr)


@pytest.mark.parametrize("preserve", [True, False])
def test_unwind_keeps_or_drops_null_and_empty(orders, preserve):
    got = rows(doc.unwind(orders.select("_id", "tags"), "tags", preserve_null_and_empty=preserve,
                          index_as="i"))
    want = []
    for o in ORDERS:
        tags = o["tags"] or []
        if not tags and preserve:
            want.append({"_id": o["_id"], "i": None, "tags": None})
        for i, t in enumerate(tags):
            want.append({"_id": o["_id"], "i": i, "tags": t})
    assert got == sorted(want, key=repr)


def test_unwind_keeps_column_order(orders):
    assert doc.unwind(orders, "tags").columns == orders.columns


def _py_set(d, path, value):
    parts = path.split(".")
    cur = d
    for p in parts[:-1]:
        if cur.get(p) is None:
            cur[p] = {}
        cur = cur[p]
    cur[parts[-1]] = value
    return d


@pytest.mark.parametrize("path", ["meta.flags.rush", "meta.flags.priority", "meta.zone", "extra.deep.note"])
def test_set_path_creates_parents(orders, path):
    out = doc.set_path(orders.select("_id", "meta"), path, F.lit(True))
    got = rows(out)
    want = []
    for o in ORDERS:
        d = {"_id": o["_id"], "meta": copy.deepcopy(o["meta"])}
        want.append(_py_set(d, path, True))
    got_norm = [_strip_nulls(g) for g in got]
    want_norm = [_strip_nulls(w) for w in want]
    assert sorted(got_norm, key=repr) == sorted(want_norm, key=repr)


def _strip_nulls(v):
    """Typed rows cannot tell an absent field from a null one; compare without them."""
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None and _strip_nulls(x) != {}}
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    return v


def test_set_path_below_a_scalar_is_an_error(orders):
    with pytest.raises(ValueError):
        doc.set_path(orders, "meta.region.code", F.lit(1))


def test_unset_inside_array_elements_and_absent_paths(orders):
    out = doc.unset_fields(orders, "items._id", "meta.nothing", "missing", "meta.flags.rush")
    assert "_id" not in out.schema["items"].dataType.elementType.fieldNames()
    # meta.flags lost its only field, so it is removed from meta.
    assert out.schema["meta"].dataType.fieldNames() == ["region"]
    got = {r["_id"]: r.asDict(recursive=True) for r in out.collect()}
    for o in ORDERS:
        g = got[o["_id"]]
        items = None if o["items"] is None else [{"qty": i["qty"]} for i in o["items"]]
        assert g["items"] == items
        assert g["meta"] == (None if o["meta"] is None else {"region": o["meta"]["region"]})
        assert g["tags"] == o["tags"]


def test_unset_last_field_drops_the_column(spark):
    df = spark.createDataFrame([("a", ("x",))], "_id string, only struct<v string>")
    assert doc.unset_fields(df, "only.v").columns == ["_id"]


def test_find_one_takes_the_first_match_and_skips_null_tests(orders):
    got = doc.find_one(orders, F.col("meta.region") != "EU", projection=["_id"]).collect()
    # "b" has a null meta, "c" a null region: both tests are null, not matches.
    assert [r["_id"] for r in got] == ["d"]
    assert doc.find_one(orders, F.lit(False)).count() == 0


@pytest.mark.parametrize("dtype,values,want", [
    (T.BooleanType(), [True, False, None], [True, False, False]),
    (T.LongType(), [0, 5, -1, None], [False, True, True, False]),
    (T.DoubleType(), [0.0, 0.5, None], [False, True, False]),
    (T.StringType(), ["", "0", None], [True, True, False]),
    (T.ArrayType(T.LongType()), [[], [0], None], [True, True, False]),
])
def test_truthy(spark, dtype, values, want):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               T.StructType([T.StructField("i", T.LongType()), T.StructField("v", dtype)]))
    got = [r["t"] for r in df.select("i", doc.truthy(F.col("v"), dtype).alias("t")).orderBy("i").collect()]
    assert got == want
    chosen = df.select("i", doc.cond(F.col("v"), dtype, F.lit("yes"), F.lit("no")).alias("c")).orderBy("i")
    assert [r["c"] for r in chosen.collect()] == ["yes" if w else "no" for w in want]


def test_value_in_matches_null(spark):
    df = spark.createDataFrame([(1, "a", ["a", None]), (2, None, ["a", None]), (3, None, ["a"]),
                                (4, "b", None), (5, "b", [])], "i int, v string, c array<string>")
    got = [r["m"] for r in df.select("i", doc.value_in(F.col("v"), F.col("c")).alias("m")).orderBy("i").collect()]
    assert got == [True, True, False, False, False]


def _py_merge_patch(target, patch):
    """RFC 7396, as written in the RFC."""
    if not isinstance(patch, dict):
        return patch
    if not isinstance(target, dict):
        target = {}
    out = dict(target)
    for k, v in patch.items():
        if v is None:
            out.pop(k, None)
        else:
            out[k] = _py_merge_patch(out.get(k), v)
    return out


def test_merge_patch_follows_the_rfc(spark):
    schema = ("_id int, t struct<a:string, b:struct<c:int, d:int>, e:int>, "
              "p struct<a:string, b:struct<c:int, x:string>, n:int>")
    data = [
        (1, ("old", (1, 2), 9), ("new", (10, "x"), 7)),
        (2, ("old", (1, 2), 9), (None, None, None)),
        (3, None, ("new", (None, "x"), None)),
        (4, ("old", None, None), ("new", (3, None), 1)),
        (5, ("old", (1, 2), 9), None),
    ]
    df = spark.createDataFrame(data, schema)
    tt, pt = df.schema["t"].dataType, df.schema["p"].dataType
    out = df.select("_id", doc.merge_patch(F.col("t"), tt, F.col("p"), pt).alias("m"))
    got = {r["_id"]: r["m"] for r in out.collect()}
    for r in df.collect():
        t = r["t"].asDict(recursive=True) if r["t"] is not None else None
        p = r["p"].asDict(recursive=True) if r["p"] is not None else None
        want = _py_merge_patch(t, p)
        g = got[r["_id"]]
        g = g.asDict(recursive=True) if g is not None else None
        assert _strip_nulls(g) == _strip_nulls(want), r["_id"]
