"""Values of graph nodes and edges on a few hand-made rows (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyweave.operators import graph as gr


def frame(spark, schema: str, *rows):
    return spark.createDataFrame(list(rows), schema)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def ends(spark):
    """The nodes that edges may end at."""
    return {
        "suppliers": frame(spark, "supplier_id string", ("SUP1",)),
        "products": frame(spark, "product_id string", ("P1",), ("P2",)),
        "stores": frame(spark, "store_id string", ("ST1",), ("ST2",)),
        "warehouses": frame(spark, "warehouse_id string", ("WH1",)),
    }


def test_product_nodes_summarise_the_worst_stockout(spark):
    masters = frame(spark, "product_id string, unit_price double", ("P1", 5.0), ("P2", 6.0))
    for c in ("product_name", "category", "sub_category", "brand", "supplier_id", "unit_cost", "gross_margin", "gross_margin_pct", "active_flag"):
        masters = masters.withColumn(c, F.lit(None).cast("string"))
    demand = frame(spark, "product_id string, demand_band string, total_quantity_sold long, total_revenue double", ("P1", "high", 9, 45.0))
    risk = frame(
        spark, "product_id string, location_type string, location_id string, stockout_risk_band string, inventory_status string, recommended_action string",
        ("P1", "store", "ST2", "high", "critical", "now"), ("P1", "store", "ST1", "high", "reorder", "soon"), ("P1", "warehouse", "WH1", "low", "healthy", "wait"),
    )
    columns = ["product_id", "demand_band", "total_quantity_sold", "stockout_location_count", "high_stockout_location_count",
               "highest_stockout_risk_band", "sample_inventory_status", "sample_stockout_action"]
    assert values(gr.product_nodes(masters, demand, risk), *columns) == [
        ("P1", "high", 9, 3, 2, "high", "reorder", "soon"), ("P2", None, None, None, None, None, None, None)]


REPLENISHMENT = (
    "serving_warehouse_id string, store_id string, product_id string, warehouse_utilization_pct double, warehouse_utilization_band string, "
    "store_region string, stock_on_hand_after int, available_stock int, reorder_point int, safety_stock int, inventory_status string, "
    "stockout_risk_band string, replenishment_priority string, warehouse_action string"
)


def stock(warehouse, store, product, on_hand):
    return (warehouse, store, product, 0.5, "medium", "north", on_hand, on_hand, 5, 2, "healthy", "low", "normal", "no_action")


def test_warehouses_serve_stores_and_stores_stock_products(spark, ends):
    rows = frame(spark, REPLENISHMENT, stock("WH1", "ST1", "P1", 4), stock("WH1", "ST1", "P1", 3), stock("WH1", "ST2", "P2", 7),
                 stock("WH9", "ST1", "P9", 1), stock(None, "ST2", "P1", 2))
    serves = gr.serves_edges(rows, ends["warehouses"], ends["stores"])
    assert values(serves, "warehouse_id", "store_id", "warehouse_utilization_band", "store_region") == [
        ("WH1", "ST1", "medium", "north"), ("WH1", "ST2", "medium", "north")]
    stocks = gr.stocks_edges(rows, ends["stores"], ends["products"])
    assert values(stocks, "store_id", "product_id", "stock_on_hand_after") == [("ST1", "P1", 3), ("ST2", "P1", 2), ("ST2", "P2", 7)]
    masters = frame(spark, "warehouse_id string, warehouse_name string, country string, city string, region string, capacity_units long",
                    ("WH1", "one", "SE", "Lund", "north", 100), ("WH2", "two", "SE", "Kiruna", "north", 50))
    nodes = gr.warehouse_nodes(masters, rows)
    assert values(nodes, "warehouse_id", "warehouse_city", "warehouse_utilization_pct", "served_store_count") == [
        ("WH1", "Lund", 0.5, 2), ("WH2", "Kiruna", None, None)]


def test_only_warehouse_positions_become_warehouse_stock(spark, ends):
    schema = ("location_type string, location_id string, product_id string, stock_on_hand_after int, available_stock int, reorder_point int, "
              "safety_stock int, inventory_status string, inventory_value_at_cost double, inventory_value_at_retail double")
    rows = frame(spark, schema, ("warehouse", "WH1", "P1", 4, 4, 1, 1, "healthy", 8.0, 12.0), ("warehouse", "WH1", "P1", 2, 2, 1, 1, "healthy", 4.0, 6.0),
                 ("store", "ST1", "P1", 9, 9, 1, 1, "healthy", 1.0, 1.0), ("warehouse", "WH1", "P9", 1, 1, 1, 1, "healthy", 1.0, 1.0))
    edges = gr.warehouse_stocks_edges(rows, ends["warehouses"], ends["products"])
    assert values(edges, "warehouse_id", "product_id", "stock_on_hand_after", "inventory_value_at_cost") == [("WH1", "P1", 2, 4.0)]


def test_shipments_point_at_both_of_their_ends(spark, ends):
    schema = ("shipment_id string, shipment_type string, carrier string, delay_days int, impact_band string, source_type string, source_id string, "
              "destination_type string, destination_id string")
    rows = frame(spark, schema, ("S1", "supplier_to_warehouse", "c", 1, "low", "supplier", "SUP1", "warehouse", "WH1"),
                 ("S2", "warehouse_to_store", "c", 0, "none", "Warehouse", "WH1", "store", "ST9"), ("S3", "x", "c", 0, "none", "port", "SUP1", "store", None))
    edges = gr.shipment_endpoint_edges(rows, ends["suppliers"], ends["warehouses"], ends["stores"])
    assert values(edges, "edge_type", "shipment_id", "endpoint_id", "delay_days") == [
        ("FROM_SUPPLIER", "S1", "SUP1", 1), ("FROM_WAREHOUSE", "S2", "WH1", 0), ("TO_WAREHOUSE", "S1", "WH1", 1)]


def test_health_signals_belong_to_entities_that_exist(spark, ends):
    signals = frame(spark, "entity_type string, entity_id string, risk_signal_id string, health_score int, risk_band string, risk_reason string",
                    ("Product", "P1", "a", 40, "high", "r"), ("store", "P1", "b", 40, "high", "r"), ("carrier", "P1", "c", 40, "high", "r"))
    edges = gr.health_status_edges(signals, {"Product": ends["products"], "Store": ends["stores"]})
    assert values(edges, "owner_label", "owner_id", "risk_signal_id", "health_score") == [("Product", "P1", "a", 40)]
