"""Batch settlement laws on the given tables and on a small built batch, and
an exact export and restore round trip."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F
from docframe.plans import bank, migration
from docframe.sources.archive import EmptySelection, export_databases

D = decimal.Decimal


def _total(balances):
    return sum((v for v in balances.values() if v is not None), D(0))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_settlement_laws(spark, request, which):
    root = request.getfixturevalue(which)
    accounts = spark.read.parquet(f"{root}/accounts.parquet")
    before = {r["_id"]: r["balance"] for r in accounts.collect()}
    after = {r["_id"]: r["balance"] for r in bank.settled_balances(spark, root).collect()}
    assert set(before) == set(after)
    assert _total(before) == _total(after)
    outcomes = bank.settle_transfers(spark, root).collect()
    committed_senders = {r["from_id"] for r in outcomes if r["status"] == "COMMITTED"}
    assert all(after[s] >= 0 for s in committed_senders)
    legs = bank.transfer_legs(spark, root).collect()
    n_committed = sum(r["status"] == "COMMITTED" for r in outcomes)
    assert len(legs) == 2 * n_committed
    assert sum((r["delta"] for r in legs), D(0)) == 0


def test_export_restore_round_trip(spark, sf001, scratch):
    run, manifest = export_databases(spark, sf001, ["sales", "bank"], run=f"{scratch}/export")
    entries = {(r["database"], r["collection"]): r["documents"] for r in manifest.collect()}
    assert set(entries) == {("sales", "shop_orders"), ("sales", "products"), ("sales", "warehouses"),
                            ("bank", "accounts"), ("bank", "transfer_approvals")}
    result = migration.restore_export(spark, run, f"{scratch}/restored")
    restored = {(r["database"], r["collection"]): r for r in result.collections.collect()}
    for key, n in entries.items():
        assert restored[key]["documents"] == n and restored[key]["matches_manifest"]
    # Exact round trip of one collection, values and types included.
    src = spark.read.parquet(f"{sf001}/accounts.parquet")
    back = spark.read.parquet(f"{scratch}/restored/accounts/v-*")
    assert back.schema.simpleString() == src.schema.simpleString()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    summary = {r["database"]: r["status"] for r in result.summary.collect()}
    assert summary == {"sales": "OK", "bank": "OK"}


def test_export_of_nothing_fails(spark, sf001, scratch):
    with pytest.raises(EmptySelection):
        export_databases(spark, sf001, [], run=f"{scratch}/none")
    with pytest.raises(EmptySelection):
        export_databases(spark, sf001, ["admin", "local"], run=f"{scratch}/none")


def test_timestamps_survive_the_round_trip(spark, sf001, scratch):
    run, _ = export_databases(spark, sf001, ["sales"], run=f"{scratch}/export")
    migration.restore_export(spark, run, f"{scratch}/restored")
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    back = spark.read.parquet(f"{scratch}/restored/shop_orders/v-*")
    assert back.select(F.sum(F.unix_micros("created_at"))).first()[0] == \
        src.select(F.sum(F.unix_micros("created_at"))).first()[0]


def test_appending_passes_over_a_version_that_was_never_finished(spark, scratch):
    rows = lambda a, b: spark.range(a, b).select(F.format_string("AC-%03d", "id").alias("_id"), F.lit("x").alias("owner"))
    rows(0, 100).write.parquet(f"{scratch}/target/accounts/v-1")
    rows(0, 5).write.parquet(f"{scratch}/target/accounts/v-2")
    os.remove(f"{scratch}/target/accounts/v-2/_SUCCESS")  # as after a write that broke off
    rows(90, 120).write.parquet(f"{scratch}/source/accounts.parquet")
    run, _ = export_databases(spark, f"{scratch}/source", "bank", run=f"{scratch}/run", catalog={"bank": ("accounts",)})
    result = migration.restore_export(spark, run, f"{scratch}/target", drop_existing=False, skip_indexes=True)
    row = result.collections.first()
    assert (row["before"], row["restored"], row["documents"]) == (100, 20, 30)
