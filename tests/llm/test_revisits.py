"""Revisits over several time spans, with missing and odd values. All captures are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from docframe.llm.revisits import canonical_url, resolve_revisits

CAPTURE = "record_id string, url string, fetched_at timestamp, status int, headers array<struct<name: string, value: string>>, body string, page string"
START = datetime(2024, 1, 1)


def capture(name, hours, status, url="http://A.org:80/x#f", body=None, **headers):
    return (name, url, None if hours is None else START + timedelta(hours=hours), status, [(k.replace("_", "-"), v) for k, v in headers.items()], body, "p")


def test_outcomes(spark):
    rows = [
        capture("r0", 0, 304, ETag="1"),
        capture("f1", 1, 200, "https://a.org/x", "one", ETag="1", Content_Type="text", date="old"),
        capture("r2", 1, 304, ETag="1"), capture("r3", 1.2, 304, ETag='W/1', Date="new", Content_Length="0"), capture("r4", 40, 304),
        capture("f5", 50, 200, body="two", ETag="2", Last_Modified="m"), capture("f6", 50, 200, body="three", ETag="3"),
        capture("r7", 50.01, 304, ETag="3"), capture("r8", 99, 304, ETag="1"), capture("r9", None, 304), capture("ra", 99, 304, None), capture("rb", 99, 304, "x"),
        capture("rc", 99, 304, "http://a.org/y"), capture("n", 60, 404, body="gone"), ("rd", "http://a.org/x", START + timedelta(hours=70), 304, None, None, "p")]
    frame = spark.createDataFrame(rows + rows[:4], CAPTURE)
    found = {r["record_id"]: r for r in resolve_revisits(frame).collect()}
    assert {k: (r["refers_to"], r["outcome"], r["body"]) for k, r in found.items()} == {
        "r0": (None, "no_response", None), "r2": (None, "no_response", None), "r3": ("f1", "resolved", "one"), "r4": ("f1", "resolved", "one"),
        "r7": ("f6", "resolved", "three"), "r8": ("f6", "changed", None), "r9": (None, "no_response", None), "ra": (None, "no_response", None),
        "rb": (None, "no_response", None), "rc": (None, "no_response", None), "rd": ("f6", "resolved", "three")}
    assert [tuple(h) for h in found["r3"]["headers"]] == [("Content-Type", "text"), ("ETag", "W/1"), ("Date", "new")]
    assert resolve_revisits(frame.limit(0)).count() == 0


def test_canonical_url(spark):
    urls = {"HTTP://Ex.org": "ex.org/", "https://ex.org:443/A?b#c": "ex.org/A?b", "http://ex.org:443/": "ex.org:443/", "ex.org": None, None: None,
            "http://e?x": "e/?x", "ftp://e:80/a": "e:80/a"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url(F.col("url")).alias("c")).collect()
    assert {r["url"]: r["c"] for r in rows} == urls


def test_revisits_of_one_response_are_spread(spark, small_splits):
    """Nearly half of the revisits are of one page, as many find no response."""
    url = F.when(F.col("id") % 20 < 9, "http://hot.org/").when(F.col("id") % 20 < 18, "http://none.org/").otherwise(F.concat(F.lit("http://a.org/"), "id"))
    none = F.lit(None).cast("array<struct<name: string, value: string>>")
    revisits = spark.range(0, 100_000, 1, 8).select((F.col("id") + 1).alias("record_id"), url.alias("url"), F.timestamp_seconds(F.col("id") + 10).alias("fetched_at"),
                                                   F.lit(304).alias("status"), none.alias("headers"), F.lit(None).cast("string").alias("body"))
    first = revisits.where("record_id = 1").withColumns({"record_id": F.lit(0).cast("long"), "fetched_at": F.timestamp_seconds(F.lit(1)),
                                                         "status": F.lit(200), "body": F.lit("page")})
    found = resolve_revisits(revisits.union(first))
    tasks = found.groupBy("outcome", F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("record_id").alias("ids")) \
        .groupBy("outcome").agg(F.sum("n"), F.max("n"), F.sum("ids")).collect()
    assert {r[0]: r[1] for r in tasks} == {"resolved": 45_000, "no_response": 55_000}
    assert sum(r[3] for r in tasks) == sum(range(100_001))
    assert max(r[2] for r in tasks) < 25_000


def test_long_and_empty_bodies_stay_whole(spark):
    bodies = {"a": "x" * 5_000_000, "b": "", "c": None}
    rows = [row for name, body in bodies.items() for row in (capture(name, 1, 200, f"http://{name}/", body), capture(f"{name}2", 2, 304, f"http://{name}/"))]
    found = {r["refers_to"]: r["body"] for r in resolve_revisits(spark.createDataFrame(rows, CAPTURE)).collect()}
    assert found == bodies
