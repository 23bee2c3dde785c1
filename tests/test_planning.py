"""Planning views, recovered events, rejected master records and the order layer of the graph."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from supplyweave.operators import events as ev
from supplyweave.operators import masters, planning
from supplyweave.plans.graph import merge_order_layer
from supplyweave.plans.lake import Lake
from supplyweave.plans.recovery import  recoveries

from .builders import bronze, movement, order
from .conftest import rows_of

MARCH = "2026-03-01T10:00:00Z"


def moves(spark, values):
    return ev.build_silver(bronze(spark, "inventory_updated", values), ev.INVENTORY_MOVEMENTS)


def test_urgent_stores_get_spare_units_first(spark):
    stock = moves(spark, [
        movement("w", "P1", "W1", 50, MARCH, loc_type="warehouse"),  # 30 above its reorder point
        movement("a", "P1", "A", 12, MARCH),  # needs 8
        movement("b", "P1", "B", 10, MARCH),  # needs 10 and is down to its safety stock
        movement("c", "P1", "C", 0, MARCH),  # needs 20, also urgent
        movement("d", "P1", "D", 20, MARCH),  # has enough
        movement("e", "P1", "E", 5, MARCH),  # unknown store
        movement("f", "P2", "A", 5, MARCH),  # the warehouse has no such product
    ])
    stores = spark.createDataFrame([(s, "W1") for s in "ABCD"], "store_id string, warehouse_id string")
    assert rows_of(planning.stock_transfer_plan(stock, stores)) == [
        ("A", "P1", "W1", 8, 0, 8), ("A", "P2", "W1", 15, 0, 15), ("B", "P1", "W1", 10, 10, 0),
        ("C", "P1", "W1", 20, 20, 0), ("E", "P1", None, 15, 0, 15),
    ]


def test_transfers_equal_a_turn_by_turn_allocation(spark, data_dir):
    lake = Lake(spark, str(data_dir / "sf0.001"))
    stock = {}
    for r in lake.inventory_movements.filter("event_timestamp IS NOT NULL").collect():
        key = (r.product_id, r.location_type, r.location_id)
        if key not in stock or (r.event_timestamp, r.event_id) > (stock[key].event_timestamp, stock[key].event_id):
            stock[key] = r
    serving = {r.store_id: r.warehouse_id for r in lake.stores.collect()}
    spare = defaultdict(int)
    for (product, kind, place), r in stock.items():
        if kind == "warehouse":
            spare[place, product] = max(r.stock_on_hand_after - r.reserved_stock_after - r.reorder_point, 0)
    needs = [
        (r.stock_on_hand_after > r.safety_stock, r.stock_on_hand_after - r.reorder_point, place, product)
        for (product, kind, place), r in stock.items() if kind == "store" and r.reorder_point > r.stock_on_hand_after
    ]
    expected = []
    for _, shortfall, store, product in sorted(needs):
        warehouse = serving.get(store)
        given = min(-shortfall, spare[warehouse, product])
        spare[warehouse, product] -= given
        expected.append((store, product, warehouse, -shortfall, given, -shortfall - given))
    assert rows_of(planning.stock_transfer_plan(lake.inventory_movements, lake.stores)) == sorted(expected, key=repr)


def test_run_out_dates(spark):
    stock = moves(spark, [
        movement("1", "P1", "A", 40, "2026-02-20T10:00:00Z", change=-30),
        movement("2", "P1", "A", 45, MARCH, change=5),
        movement("3", "P1", "A", 0, "2026-03-02T00:00:00Z"),  # not before the day asked for
        movement("4", "P2", "A", 0, MARCH, change=0),
        movement("5", "P3", "A", 7, "2025-01-01T00:00:00Z"),  # left long ago
        movement("6", "P1", "B", 2_000_000_000, MARCH),
    ])
    products = spark.createDataFrame([("P1", "S1"), ("P2", "S9")], "product_id string, supplier_id string")
    suppliers = spark.createDataFrame([("S1", 200)], "supplier_id string, lead_time_days int")
    found = planning.stockout_projection(stock, products, suppliers, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 10)
    assert {(r[0], r[2]): tuple(r)[3:] for r in found.collect()} == {
        ("P1", "A"): (45, 30, 15, dt.date(2026, 3, 17), dt.date(2025, 8, 29)),
        ("P2", "A"): (0, 0, 0, dt.date(2026, 3, 2), None),
        ("P3", "A"): (7, 0, None, None, None),
        ("P1", "B"): (2_000_000_000, 1, 20_000_000_000, None, None),
    }
    with pytest.raises(ValueError):
        planning.stockout_projection(stock, products, suppliers, dt.datetime(2026, 3, 2))


def test_rejected_masters_keep_their_columns(spark, data_dir):
    raw = Lake(spark, str(data_dir / "sf0.001")).raw_master("products")
    broken = raw.limit(1).selectExpr("* EXCEPT (unit_price, supplier_id, product_id)", "-1.0D AS unit_price",
                                     "CAST(NULL AS STRING) AS supplier_id", "' P-1 ' AS product_id")
    both = raw.unionByName(broken).unionByName(broken)
    found = masters.rejected_rows(both, "products").filter("entity_id = 'P-1'").collect()
    assert [(r.product_id, r.unit_price, r.failed_columns) for r in found] == [(" P-1 ", -1.0, ["supplier_id", "unit_price"])] * 2
    rejected = masters.rejected_rows(raw, "products").select(*raw.columns)
    assert rows_of(masters.clean_products(raw.exceptAll(rejected))) == rows_of(masters.clean_products(raw))


def test_order_layer_joins_the_stored_graph(spark, data_dir, scratch):
    lake = Lake(spark, str(data_dir / "sf0.001"))
    spark.createDataFrame([("S1", "kept")], "supplier_id string, supplier_name string").write.parquet(f"{scratch}/v1/suppliers")
    once = rows_of(merge_order_layer(lake, f"{scratch}/v1", f"{scratch}/v2"))
    assert once and rows_of(merge_order_layer(lake, f"{scratch}/v2", f"{scratch}/v3")) == once
    assert rows_of(spark.read.parquet(f"{scratch}/v3/suppliers")) == [("S1", "kept")]
    assert rows_of(spark.read.parquet(f"{scratch}/v3/orders")) == rows_of(spark.read.parquet(f"{scratch}/v2/orders"))
