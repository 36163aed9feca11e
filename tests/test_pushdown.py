"""Filters and column pruning reach the Parquet scans of the jobs."""

from __future__ import annotations

import contextlib
import io
import re

from docframe.plans import offers, orders


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_offer_events_scan_gets_the_end_time(spark, sf001):
    plan = _plan(offers.offer_events_in_range(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("LessThan(event_time" in p for p in pushed), plan


def test_flat_lookup_reads_only_the_columns_it_uses(spark, sf001):
    plan = _plan(orders.order_products_flat(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas, plan
    orders_scan = [s for s in schemas if "product_id" in s and "name" not in s]
    assert orders_scan == ["struct<_id:string,value:struct<product_id:string>>"], schemas
