"""Ad offer analytics: range join of device events to offers and the two-level
offer rollup (mean weight per device, then reach and spread per offer).

The range join is an equi join on the three offer keys with the time window as
a residual condition, so Spark hash-partitions it (or broadcasts the offers
when they are small at run time); a hot offer's partition is split by adaptive
skew handling. Both rollup levels aggregate partially before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators.lookup import lookup, range_join
from docframe.operators.raw_documents import merge_patch
from docframe.sources.tables import read_collection, write_version

OFFER_KEYS = ("offer_id", "widget_type", "target_country")
ID_FIELDS = ("offer_group_id", "agency_id", "advertiser_id", "demand_deal_id")
DEFAULT_TO_TIME = dt.datetime(2024, 6, 6, tzinfo=dt.timezone.utc)


def _offers(spark: SparkSession, root: str) -> DataFrame:
    offers = read_collection(spark, root, "offers")
    return offers.select(*[F.col(f"_id.{k}").alias(k) for k in OFFER_KEYS], "range_from", "range_to")


def _events(spark: SparkSession, root: str) -> DataFrame:
    ev = read_collection(spark, root, "offer_events")
    return ev.select(*[F.col(f"_id.{k}").alias(f"e_{k}") for k in OFFER_KEYS],
                     F.col("_id.ifa").alias("ifa"), "weight", *ID_FIELDS, "event_time")


def _bound(to_time: dt.datetime | None) -> Column:
    return F.col("range_to") if to_time is None else F.lit(to_time).cast("timestamp")


def events_in_offer_window(offers: DataFrame, events: DataFrame, to_time: dt.datetime | None) -> DataFrame:
    """Events joined to their offer: equal keys, ``range_from <= event_time <
    bound``, the bound being ``to_time`` or, when it is None, the offer's own
    ``range_to``. Each offer is unique on its keys, so the join never multiplies
    events."""
    keys = [(f"e_{k}", k) for k in OFFER_KEYS]
    upper = "range_to" if to_time is None else F.lit(to_time).cast("timestamp")
    joined = range_join(events, offers, keys, "event_time", "range_from", upper)
    return joined.drop(*[f"e_{k}" for k in OFFER_KEYS])


def offer_events_in_range(spark: SparkSession, root: str,
                          to_time: dt.datetime | None = DEFAULT_TO_TIME) -> DataFrame:
    """Flat range join: one row per joined event, with the offer window."""
    joined = events_in_offer_window(_offers(spark, root), _events(spark, root), to_time)
    return joined.select(*OFFER_KEYS, "ifa", "event_time", "weight", "agency_id", "range_from", "range_to")


def device_rollup(joined: DataFrame) -> DataFrame:
    """Inner level: per offer and device, event count, time range, mean weight,
    and the smallest of each id field (standing for "any value")."""
    return joined.groupBy(*OFFER_KEYS, "ifa").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
        F.avg("weight").alias("weight"),
        *[F.min(c).alias(c) for c in ID_FIELDS],
        F.first("range_from").alias("range_from"),
        F.first("range_to").alias("range_to"),
    )


def offer_level_rollup(devices: DataFrame) -> DataFrame:
    """Outer level: per offer, time range and sum, mean and maximum of the
    device means (null device means ignored)."""
    return devices.groupBy(*OFFER_KEYS).agg(
        F.first("range_from").alias("range_from"),
        F.first("range_to").alias("range_to"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.sum("weight").alias("reach"),
        F.avg("weight").alias("avg_event_weight"),
        F.max("weight").alias("max_event_weight"),
        *[F.min(c).alias(c) for c in ID_FIELDS],
    )


def offer_device_rollup(spark: SparkSession, root: str,
                        to_time: dt.datetime | None = DEFAULT_TO_TIME) -> DataFrame:
    joined = events_in_offer_window(_offers(spark, root), _events(spark, root), to_time)
    return device_rollup(joined).select(*OFFER_KEYS, "ifa", "events", "min_time", "max_time", "weight")


def rollup(offers: DataFrame, events: DataFrame, to_time: dt.datetime | None) -> DataFrame:
    """Both levels, with ``agg_date`` one day before the bound."""
    out = offer_level_rollup(device_rollup(events_in_offer_window(offers, events, to_time)))
    return out.withColumn("agg_date", _bound(to_time) - F.expr("INTERVAL 1 DAY"))


_ROLLUP_COLUMNS = ("agg_date", "range_from", "range_to", "min_time", "max_time", "reach",
                   "avg_event_weight", "max_event_weight", *ID_FIELDS)


def offers_with_replacement(offer_docs: DataFrame, rolled: DataFrame) -> DataFrame:
    """Merge each offer's rollup into its document as the ``replacement`` array
    (one element per rollup row), leaving offers without events unchanged."""
    keyed = rolled.select(F.struct(*OFFER_KEYS).alias("_id"),
                          F.struct(*_ROLLUP_COLUMNS).alias("r"))
    docs = lookup(offer_docs, keyed, "_id", "_id", "replacement", item=F.col("r"),
                  order_by="_id", empty_as_null=True, left_id=None)
    return docs


def _rollup_job(spark: SparkSession, root: str, to_time: dt.datetime | None) -> DataFrame:
    offer_docs = read_collection(spark, root, "offers")
    rolled = rollup(_offers(spark, root), _events(spark, root), to_time)
    stored = write_version(offers_with_replacement(offer_docs, rolled), "offers")
    flat = stored.select("_id", F.explode("replacement").alias("r"))
    return flat.select(*[F.col(f"_id.{k}").alias(k) for k in OFFER_KEYS], "r.*")


def offer_rollup(spark: SparkSession, root: str, to_time: dt.datetime = DEFAULT_TO_TIME) -> DataFrame:
    """Two-level rollup up to one global end time, merged into the offers.

    Returns one row per offer with at least one joined event, read back from
    the stored offers version.
    """
    flat = _rollup_job(spark, root, to_time)
    return flat.select(*OFFER_KEYS, *_ROLLUP_COLUMNS)


def offer_rollup_own_range(spark: SparkSession, root: str) -> DataFrame:
    """The rollup bounded by each offer's own ``range_to``."""
    rolled = rollup(_offers(spark, root), _events(spark, root), None)
    return rolled.select(*OFFER_KEYS, "agg_date", "min_time", "max_time", "reach",
                         "avg_event_weight", "max_event_weight", *ID_FIELDS)


def offer_replacement_patch(spark: SparkSession, root: str, to_time: dt.datetime = DEFAULT_TO_TIME) -> DataFrame:
    """Each stored offer document after its rollup is merged into it by merge patch.

    The patch sets ``replacement`` to the rollup's figures, without those that
    are unknown, whatever stood there before. Offers without events have no
    patch and keep their document. ``document`` is JSON text, null fields left out.
    """
    docs = read_collection(spark, root, "offer_documents")
    rolled = rollup(docs.select(*[F.col(f"_id.{k}").alias(k) for k in OFFER_KEYS], "range_from", "range_to"), _events(spark, root), to_time)
    figures = F.struct(F.struct("agg_date", *OFFER_KEYS).alias("_id"), *[c for c in _ROLLUP_COLUMNS if c not in ("agg_date", "range_from", "range_to")])
    patches = rolled.select(F.struct(*OFFER_KEYS).alias("_id"), F.to_json(F.struct(F.array(figures).alias("replacement"))).alias("patch"))
    whole = F.parse_json(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns])))
    out = docs.select("_id", whole.alias("target")).join(patches, "_id", "left")
    return out.select(*[F.col(f"_id.{k}").alias(k) for k in OFFER_KEYS], F.col("patch").isNotNull().alias("patched"),
                      F.to_json(merge_patch(F.col("target"), F.parse_json("patch"))).alias("document"))


def offer_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct agencies per offer, from events at any time.

    Events are reduced to one set per offer key before the join, so only one
    row per offer crosses the join.
    """
    events = _events(spark, root)
    sets = events.groupBy(*[f"e_{k}" for k in OFFER_KEYS]).agg(
        F.collect_set("agency_id").alias("agencies"))
    offers = _offers(spark, root)
    cond = [offers[k] == sets[f"e_{k}"] for k in OFFER_KEYS]
    joined = offers.join(sets, cond, "left")
    agencies = F.sort_array(F.coalesce(F.col("agencies"), F.array().cast("array<string>")))
    return joined.select(*[offers[k] for k in OFFER_KEYS], agencies.alias("agencies"),
                         F.size(agencies).alias("agency_count"))
