"""Web captures that only say "not modified", filled in from the page they refer to.

A crawler that revisits an unchanged page stores a short record with status 304
and no body. The content is in the latest earlier full response for the same
URL, found by an as-of join on the canonical URL. The two belong together only
if their validators (entity tag, last change) agree. The revisit then takes
over the response's body and headers, with those headers replaced that a 304
may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docframe.session import new_run_id, shared_dir

#: Headers of a 304 that replace those of the stored response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Captures of one URL within this many seconds are ordered together; longer spans are spread over tasks.
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The URL without scheme, default port and fragment, its host in lower
    case, and ``/`` for an empty path. Null without ``://``."""
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?"
    scheme, host = F.lower(F.regexp_extract(url, parts, 1)), F.lower(F.regexp_extract(url, parts, 2))
    path = F.regexp_extract(url, parts, 3)
    return F.when(scheme != "", F.concat(
        F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host),
        F.when(path == "", "/").otherwise(path), F.regexp_extract(url, parts, 4)))


def _header(headers: str, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def latest_earlier_response(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """``record_id`` of every revisit and ``refers_to``, the full response with
    the latest strictly earlier time for its URL; of several at that time, the
    largest id.

    A URL's captures are cut into time spans. Within a span they are ordered in
    one task; from earlier spans only the last response of each is carried on.
    """
    times = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("fetched_at").alias("at"), (F.col("status") == 304).alias("revisit")) \
        .where("page is not null and at is not null and record_id is not null").withColumn("span", F.floor(F.col("at") / (span_seconds * 1_000_000)))
    response = F.when(~F.col("revisit"), F.struct("at", "record_id"))
    earlier_spans = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy("page", "span").agg(F.max(response).alias("last")) \
        .select("page", "span", F.max("last").over(earlier_spans).alias("carried"))
    earlier = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return times.withColumn("near", F.max(response).over(earlier)).where("revisit").join(carried, ["page", "span"]) \
        .select("record_id", F.coalesce("near", "carried")["record_id"].alias("refers_to"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``fetched_at``,
    ``refers_to``, ``outcome``, ``headers`` and ``body``.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``status`` (200 for
    full responses, 304 for revisits; others are ignored), ``headers`` (an array
    of ``name`` and ``value``) and ``body``. ``outcome`` is ``resolved``, or
    ``no_response`` without an earlier response, or ``changed`` if a validator
    that both carry differs; these two keep their own headers and have no body.
    Rows with one ``record_id`` are copies and count once; a revisit without
    id, URL or time finds no response. Bodies may be empty, null or of any
    length; they are passed on whole. Other columns are ignored; an empty table
    gives no rows.

    The responses are stored, one row for each id, before revisits look them up.
    So Spark can split the revisits of one response, and those without any.
    """
    spark = captures.sparkSession
    read = captures.select("record_id", "url", "fetched_at", "status", F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"), "body")
    revisits = read.where("status = 304").drop("status", "body").dropDuplicates(["record_id"])
    found = latest_earlier_response(read.where("status in (200, 304)").select("record_id", "url", "fetched_at", "status").distinct())
    folder = f"{shared_dir(spark)}/responses/{new_run_id()}"
    read.where("status = 200 and record_id is not null").dropDuplicates(["record_id"]) \
        .select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), "body").write.parquet(folder)
    responses = spark.read.parquet(folder)
    joined = revisits.join(found, "record_id", "left").join(responses, "refers_to", "left")

    same = lambda name, clean: F.coalesce(clean(_header("headers", name)) == clean(_header("stored", name)), F.lit(True))
    valid = same("etag", lambda v: F.regexp_replace(v, "^W/", "")) & same("last-modified", lambda v: v)
    outcome = F.when(F.col("stored").isNull(), "no_response").when(valid, "resolved").otherwise("changed")
    updates = F.filter("headers", lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("stored", lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "refers_to", "outcome",
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"))
