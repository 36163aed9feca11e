"""Change data capture: the snapshot diff and its inverse, and the streaming
jobs run twice over a feed split in two deliveries (a stop and restart),
checked against a plain-Python replay of the events."""

from __future__ import annotations

import glob
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docframe.operators.changes import apply_changes, capture_changes
from docframe.plans import changefeed
from docframe.streaming import feed

DOCS = "_id string, pk bigint, status string, value double"


def test_capture_then_apply_gives_after(spark):
    before = spark.createDataFrame(
        [("a", 1, "NEW", None), ("b", 2, "NEW", 2.0), ("c", 3, None, 3.0), ("d", 4, "NEW", 4.0)], DOCS)
    after = spark.createDataFrame(
        [("a", 1, "NEW", None), ("b", 2, "PAID", 2.0), ("c", 3, None, 3.5), ("e", 5, None, None)], DOCS)
    events = capture_changes(before, after)
    got = {r["_id"]: (r["operation_type"], list(r["updated_fields"])) for r in events.collect()}
    assert got == {"b": ("update", ["status"]), "c": ("update", ["value"]),
                   "d": ("delete", []), "e": ("insert", [])}
    rebuilt = sorted(tuple(r) for r in apply_changes(before, events).collect())
    assert rebuilt == sorted(tuple(r) for r in after.collect())


def _items(values):
    return [] if values is None else list(values)


def _replay(events: pd.DataFrame) -> tuple[dict, set]:
    """Sequential replay of one collection's distinct data events."""
    ev = events.drop_duplicates("_id").sort_values("seq")
    state, quarantined = {}, set()
    for row in ev.to_dict("records"):
        key = row["document_key"]["_id"] if row["document_key"] is not None else None
        if key is None:
            continue
        op = row["operation_type"]
        if op in ("insert", "replace"):
            state[key] = (dict(row["full_document"]) if row["full_document"] is not None else None, row["seq"])
            if state[key][0] is None:
                del state[key]
        elif op == "delete":
            state.pop(key, None)
        elif op == "update":
            if key in state:
                doc = dict(state[key][0])
            elif row["full_document_before"] is not None:
                doc = dict(row["full_document_before"])
            else:
                quarantined.add(row["_id"])
                continue
            ud = row["update_description"] or {}
            for u in _items(ud.get("updated_fields")):
                v = json.loads(u["value_json"]) if u["value_json"] is not None else None
                if u["field"] == "order_id":
                    v = None if v is None else u["value_json"]
                elif u["field"] == "total" and v is not None:
                    v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                elif u["field"] in ("status", "customer") and not isinstance(v, str):
                    v = None
                doc[u["field"]] = v
            for f in _items(ud.get("removed_fields")):
                doc[f] = None
            state[key] = (doc, row["seq"])
    return state, quarantined


def _split_feed(spark, root: str, folder: str) -> None:
    """Write the feed as two deliveries: the later half first, then the
    earlier half plus a re-delivered copy of some events (late and repeated)."""
    events = spark.read.parquet(os.path.join(root, "order_changes.parquet"))
    mid = events.approxQuantile("seq", [0.5], 0.0)[0]
    events.where(F.col("seq") > mid).coalesce(1).write.parquet(f"{folder}/part1")
    late = events.where(F.col("seq") <= mid)
    late.unionByName(events.where(F.col("seq") % 7 == 0)).coalesce(1).write.parquet(f"{folder}/part2")


def _move_in(src: str, dst: str) -> None:
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst, f"{os.path.basename(src)}-{name}"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_upsert_state_survives_restart_and_late_events(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    _split_feed(spark, root, f"{scratch}/staged")
    source = f"{scratch}/feed"
    os.makedirs(source)
    table, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    _move_in(f"{scratch}/staged/part1", source)
    feed.upsert_state(spark, source, table, ckpt).awaitTermination()
    _move_in(f"{scratch}/staged/part2", source)
    feed.upsert_state(spark, source, table, ckpt).awaitTermination()
    # Running again with nothing new changes nothing.
    feed.upsert_state(spark, source, table, ckpt).awaitTermination()
    got = {r["_id"]: r for r in feed.latest_state(spark, table).collect()}

    pdf = pd.read_parquet(os.path.join(root, "order_changes.parquet"))
    pdf = pdf[(pdf.db_name == "shop") & (pdf.coll_name == "orders")
              & pdf.operation_type.isin(["insert", "update", "replace", "delete"])]
    want, quarantined = _replay(pdf)
    last = max(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{table}/quarantine/batch_id=*"))
    aside = {r["_id"] for r in spark.read.parquet(f"{table}/quarantine/batch_id={last}").collect()}
    touched = {r[0] for r in spark.read.parquet(f"{table}/log/batch_id={last}").select("document_key._id").collect()}
    keys = {row["_id"]: row["document_key"]["_id"] for row in pdf.to_dict("records") if row["document_key"] is not None}
    assert aside == {e for e in quarantined if keys[e] in touched}
    assert set(got) == set(want)
    for key, (doc, seq) in want.items():
        row = got[key]
        assert row["last_seq"] == seq
        for f in ("status", "customer", "order_id"):
            assert row[f] == doc.get(f), (key, f)
        if doc.get("total") is None:
            assert row["total"] is None
        else:
            assert abs(row["total"] - doc["total"]) < 1e-9


def test_publish_restart_keeps_every_record_in_key_order(spark, sf001, scratch):
    _split_feed(spark, sf001, f"{scratch}/staged")
    source = f"{scratch}/feed"
    os.makedirs(source)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    _move_in(f"{scratch}/staged/part1", source)
    feed.publish(spark, source, sink, ckpt).awaitTermination()
    _move_in(f"{scratch}/staged/part2", source)
    feed.publish(spark, source, sink, ckpt).awaitTermination()
    records = spark.read.parquet(sink)
    got = {(r["key"], r["value"]) for r in records.select("key", "value").collect()}
    want = {(r["key"], r["value"]) for r in changefeed.change_envelope(spark, sf001).collect()}
    assert got == want
    # Within each written batch, read file by file in part order, one key's
    # records are in seq order.
    for batch in sorted(glob.glob(f"{sink}/batch_id=*")):
        parts = sorted(glob.glob(f"{batch}/part-*.parquet"))
        pdf = pd.concat([pd.read_parquet(p) for p in parts], ignore_index=True)
        for _, g in pdf.groupby("key", sort=False):
            assert list(g["seq"]) == sorted(g["seq"])


def test_streams_read_one_file_or_several(spark, sf001, scratch):
    root = f"{scratch}/parts"
    spark.read.parquet(f"{sf001}/order_changes.parquet").repartition(5).write.parquet(f"{root}/order_changes.parquet")
    for job in (changefeed.watch_order_changes, changefeed.publish_changes, changefeed.apply_order_changes):
        one, several = job(spark, sf001), job(spark, root)
        assert one.count() > 0 and {str(r) for r in one.collect()} == {str(r) for r in several.collect()}


def test_envelope_is_in_utc_in_any_session(spark, sf001):
    """Records equal ones built in plain Python, also in a session elsewhere."""
    def image(doc):
        if doc is None:
            return None
        order = {"orderId": json.loads(doc["order_id"]) if doc["order_id"] is not None else None, "customer": doc["customer"],
                 "total": None if doc["total"] is None or doc["total"] != doc["total"] else doc["total"], "status": doc["status"],
                 "createdAt": stamp(doc["created_at"]) if doc["created_at"] is not None else None}
        return {k: v for k, v in order.items() if v is not None}

    stamp = lambda t: pd.Timestamp(t).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    pdf = pd.read_parquet(os.path.join(sf001, "order_changes.parquet")).drop_duplicates("_id").set_index("_id")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = changefeed.change_envelope(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) > 1000
    for r in rows:
        event, value = pdf.loc[r["_id"]], json.loads(r["value"])
        assert json.loads(r["key"]) == event["document_key"]
        assert value["clusterTime"] == stamp(event["cluster_time"]) and value["operationType"] == event["operation_type"]
        assert value.get("fullDocument") == image(event["full_document"])
        assert value.get("fullDocumentBeforeChange") == image(event["full_document_before"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_history_ends_in_the_current_state(spark, request, which):
    """Versions equal a replay of the events that stops at each of them."""
    root = request.getfixturevalue(which)
    rows = changefeed.order_history(spark, root).collect()
    ok = {r["_id"] for r in changefeed.validate_change_events(spark, root).where("status = 'ok'").collect()}
    pdf = pd.read_parquet(os.path.join(root, "order_changes.parquet")).drop_duplicates("_id")
    pdf = pdf[(pdf.db_name == "shop") & (pdf.coll_name == "orders") & pdf["_id"].isin(ok)].sort_values(["seq", "_id"])
    events = {key: g for key, g in pdf.groupby(pdf.document_key.map(lambda k: k["_id"]))}
    _, aside = _replay(pdf)
    assert {r["event_id"] for r in rows} == set(pdf[pdf.operation_type != "delete"]["_id"]) - aside
    for r in sorted(rows, key=lambda r: r["event_id"])[:400]:
        mine = events[r["order_key"]]
        at = list(mine["_id"]).index(r["event_id"])
        state = _replay(mine.iloc[:at + 1])[0][r["order_key"]][0]
        assert (r["order_id"], r["customer"], r["status"]) == (state["order_id"], state["customer"], state["status"])
        later = [t for e, t in zip(mine["_id"].iloc[at + 1:], mine["cluster_time"].iloc[at + 1:]) if e not in aside]
        assert (r["valid_to"] is None) == (not later) and (not later or pd.Timestamp(r["valid_to"]) == pd.Timestamp(later[0]).tz_localize(None))


def test_watch_keeps_redeliveries_and_drops_replace(spark, sf001, scratch):
    out = changefeed.watch_order_changes(spark, sf001)
    pdf = pd.read_parquet(os.path.join(sf001, "order_changes.parquet"))
    want = pdf[(pdf.db_name == "shop") & (pdf.coll_name == "orders")
               & pdf.operation_type.isin(["insert", "update", "delete"])]
    assert out.count() == len(want)
    assert out.where(F.col("operation_type") == "update").where(F.col("full_document").isNotNull()).count() == 0


def test_streams_count_and_send_repeats_once(spark, sf001, scratch):
    """The feed arrives in parts, the last of which only repeats earlier events, with a restart between them."""
    changes = spark.read.parquet(f"{sf001}/order_changes.parquet")
    parts = [changes.where("seq % 3 = 0"), changes.where("seq % 3 <> 0"), changes.where("seq % 2 = 0")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        feed.publish(spark, f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/c1").awaitTermination()
        feed.count_activity(spark, f"{scratch}/feed", f"{scratch}/table", f"{scratch}/c2").awaitTermination()
    sent = spark.read.parquet(f"{scratch}/sink").select("key", "value")
    once = feed.publishable(changes).select("key", "value")
    assert sent.exceptAll(once).isEmpty() and once.exceptAll(sent).isEmpty()
    in_one = sorted(map(str, changefeed.order_activity(spark, sf001).withColumn("new_value", F.round("new_value", 4)).collect()))
    assert in_one == sorted(map(str, feed.hourly_activity(spark, f"{scratch}/table").withColumn("new_value", F.round("new_value", 4)).collect()))
