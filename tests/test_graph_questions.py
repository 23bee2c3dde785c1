"""Graph questions on a small hand-made graph, with every expected row written out."""

from __future__ import annotations

import pytest

from supplyweave.operators import graph as gr
from supplyweave.operators import graph_queries as gq

from .conftest import rows_of


@pytest.fixture(scope="module")
def graph(spark):
    make = spark.createDataFrame
    return gr.SupplyGraph(
        suppliers=make([("S1", "Ada", "high"), ("S2", "Bo", "low")], "supplier_id string, supplier_name string, risk_band string"),
        products=make([("P1", "pen"), ("P2", "ink"), ("P3", "cap")], "product_id string, product_name string"),
        stores=make([("T1", "north"), ("T2", "south"), ("T3", "west")], "store_id string, store_name string"),
        warehouses=make(
            [("W1", "big", "high"), ("W2", "small", "low")],
            "warehouse_id string, warehouse_name string, warehouse_utilization_band string",
        ),
        customers=make([("C1",)], "customer_id string"),
        shipments=make(
            [("H1", 5, "high", "call"), ("H2", 9, "critical", "call"), ("H3", 20, "High", "wait"), ("H4", 1, "high", "call"),
             ("H5", None, None, None)],
            "shipment_id string, delay_days int, impact_band string, recommended_action string",
        ),
        signals=make(
            [("R1", "high"), ("R2", "low"), ("R3", "medium"), ("R4", "low")], "risk_signal_id string, risk_band string"
        ),
        supplies=make([("S1", "P1"), ("S2", "P2")], "supplier_id string, product_id string"),
        serves=make([("W1", "T1"), ("W1", "T2"), ("W2", "T2")], "warehouse_id string, store_id string"),
        stocks=make(
            [("T1", "P1", 3, 10, "low", "URGENT", "send"), ("T2", "P1", 4, 20, "critical", "normal", "send"),
             ("T2", "P2", 90, 30, "low", "normal", "none"), ("T3", "P2", 0, 40, "high", "high", "send")],
            "store_id string, product_id string, available_stock int, reorder_point int, stockout_risk_band string, "
            "replenishment_priority string, warehouse_action string",
        ),
        moves=make([("H1", "P1"), ("H2", "P1"), ("H3", "P2"), ("H4", "P2")], "shipment_id string, product_id string"),
        endpoints=make(
            [("TO_STORE", "H1", "T1"), ("TO_STORE", "H2", "T2"), ("TO_STORE", "H3", "T1"), ("TO_WAREHOUSE", "H4", "W1")],
            "edge_type string, shipment_id string, endpoint_id string",
        ),
        health=make(
            [("Store", "T1", "R1"), ("Store", "T2", "R2"), ("Product", "P1", "R3")],
            "owner_label string, owner_id string, risk_signal_id string",
        ),
    )


def test_orphans(graph):
    assert rows_of(gq.orphans(graph)) == [
        ("products_without_supplier", 1), ("shipments_without_product", 1), ("signals_without_owner", 1),
        ("stores_without_warehouse", 1),
    ]


def test_counts_show_every_label_and_type(graph):
    assert {r.label: r.node_count for r in gq.node_counts(graph).collect()} == {
        "Supplier": 2, "Product": 3, "Store": 3, "Warehouse": 2, "Customer": 1, "Shipment": 5, "RiskSignal": 4,
    }
    assert {r.edge_type: r.edge_count for r in gq.edge_counts(graph).collect()} == {
        "SUPPLIES": 2, "SERVES": 3, "STOCKS": 4, "MOVES": 4, "FROM_SUPPLIER": 0, "FROM_WAREHOUSE": 0, "TO_STORE": 3,
        "TO_WAREHOUSE": 1, "HAS_HEALTH_STATUS": 3,
    }


def test_urgent_replenishment_needs_a_serving_warehouse(graph):
    found = [(r.warehouse_id, r.store_id, r.product_id, r.reorder_point) for r in gq.urgent_replenishment(graph).collect()]
    assert found == [("W1", "T2", "P1", 20), ("W2", "T2", "P1", 20), ("W1", "T1", "P1", 10)]


def test_store_delay_impact_takes_bands_as_written(graph):
    assert [tuple(r) for r in gq.store_delay_impact(graph).collect()] == [
        ("H2", "T2", "south", "P1", "pen", 9, "critical", "call"), ("H1", "T1", "north", "P1", "pen", 5, "high", "call"),
    ]


def test_everything_connected_to_a_product(graph):
    assert rows_of(gq.product_risk_context(graph, ["P1", "P3"])) == [
        ("P1", "health", "RiskSignal", "R3", "medium"),
        ("P1", "moved_by", "Shipment", "H1", "high"),
        ("P1", "moved_by", "Shipment", "H2", "critical"),
        ("P1", "served_from", "Warehouse", "W1", "high"),
        ("P1", "served_from", "Warehouse", "W2", "low"),
        ("P1", "stocked_at", "Store", "T1", "low"),
        ("P1", "stocked_at", "Store", "T2", "critical"),
        ("P1", "supplied_by", "Supplier", "S1", "high"),
    ]


def test_warehouses_by_stores_at_risk(graph):
    assert rows_of(gq.warehouses_by_store_risk(graph)) == [("W1", "big", 1, 2, 1), ("W2", "small", 0, 1, 2)]


def test_repeated_and_missing_keys_are_reported(spark):
    nodes = {"Supplier": spark.createDataFrame([("S1",), ("S1",), (None,), ("S2",)], "supplier_id string")}
    assert [tuple(r) for r in gr.key_violations(nodes).collect()] == [("Supplier", 4, 1, 1, True)]
