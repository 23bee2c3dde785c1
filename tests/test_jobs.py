"""Jobs that write layers: what they store, what they report, and when they refuse to go on."""

from __future__ import annotations

import json

import pytest

from supplyweave import queries
from supplyweave.operators import quality as dq
from supplyweave.operators import replay
from supplyweave.plans import jobs
from supplyweave.plans.lake import Lake

from .conftest import rows_of


def test_masters_are_landed_cleaned_and_judged(spark, data_dir, scratch):
    raw = str(data_dir / "sf0.001")
    landed = {r.dataset_name: r.row_count for r in jobs.land_master_files(spark, raw, f"{scratch}/bronze").collect()}
    assert landed["suppliers"] == Lake(spark, raw).raw_master("suppliers").count()

    with pytest.raises(dq.QualityError):  # some stores name unknown warehouses
        jobs.build_silver_masters(spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/log")
    lake = Lake(spark, raw)
    lost = lake.stores.join(lake.warehouses, "warehouse_id", "left_anti").count()
    broken = {r.rule_name: r.failed_count for r in jobs.read_log(spark, f"{scratch}/log").filter("failed_count > 0").collect()}
    assert broken["stores.warehouse_id.references.warehouses.warehouse_id"] == lost > 0

    built = {r.table_name: r.row_count for r in jobs.layer_inventory(spark, "silver", f"{scratch}/silver").collect()}
    assert built["suppliers"] == lake.suppliers.count()


def test_snapshots_replace_and_logs_grow(spark, scratch):
    one, two = spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2, "x"), (3, "y")], "a int, b string")
    assert (jobs.write_snapshot(one, f"{scratch}/t"), jobs.write_snapshot(two, f"{scratch}/t")) == (1, 2)
    assert rows_of(spark.read.parquet(f"{scratch}/t")) == [(2, "x"), (3, "y")]
    jobs.append_log(one, f"{scratch}/log")
    jobs.append_log(two, f"{scratch}/log")
    assert rows_of(jobs.read_log(spark, f"{scratch}/log"), ["a", "b"]) == [(1, None), (2, "x"), (3, "y")]


def test_export_verdicts_add_up(spark, data_dir):
    root = str(data_dir / "sf0.001")
    found = {r.topic: r for r in queries.verify_event_exports(spark, root).collect()}
    lake = Lake(spark, root)
    violations = queries.event_contract_violations(spark, root)
    unknown = queries.event_reference_violations(spark, root)
    for name, tables in {"orders": ["orders", "order_items"], "supplier_performance": ["supplier_performance"]}.items():
        bronze = lake.bronze(name)
        row = found[bronze.first().eventhub_name]
        assert row.records == bronze.count()
        assert row.reference_failures == unknown.filter(unknown.table_name.isin(tables)).select("event_id").distinct().count()
        assert row.passed == (row.contract_failures + row.reference_failures + row.supplier_mismatches == 0)
    assert row.supplier_mismatches == queries.supplier_mismatches(spark, root).count()
    assert (sum(r.contract_failures for r in found.values()) > 0) == (not violations.isEmpty())


def test_exported_orders_are_one_json_line_each(spark, data_dir, scratch):
    lake = Lake(spark, str(data_dir / "sf0.001"))
    replay.write_events(replay.encode_orders(lake.orders, lake.order_items), f"{scratch}/export")
    events = [json.loads(r.value) for r in spark.read.text(f"{scratch}/export").collect()]
    assert sorted(e["event_id"] for e in events) == sorted(r.event_id for r in lake.orders.select("event_id").collect())
    held = {r.event_id for r in lake.orders.select("event_id").collect()}
    lines = [r for r in lake.order_items.select("event_id").collect() if r.event_id in held]
    assert sum(len(e["payload"]["items"]) for e in events) == len(lines)
