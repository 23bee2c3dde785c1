"""Events checked against the masters: each unknown id and each wrong supplier gives one row."""

from __future__ import annotations

from supplyweave.operators import references as refs

from .conftest import rows_of


def test_each_unknown_id_is_listed(spark):
    make = spark.createDataFrame
    found = refs.event_reference_violations(
        make([("o1", "C1", "T1"), ("o2", "C9", "T9"), ("o3", None, "c1")], "event_id string, customer_id string, store_id string"),
        make([("o1", "L1", "P1"), ("o1", "L2", "P9")], "event_id string, order_item_id string, product_id string"),
        make(
            [("m1", "P1", "store", "T1"), ("m2", "P1", "warehouse", "T1"), ("m3", "P9", "store", "W1")],
            "event_id string, product_id string, location_type string, location_id string",
        ),
        make(
            [("h1", "P1", "supplier", "S1", "warehouse", "W1"), ("h2", "P1", "warehouse", "S1", "store", "W1")],
            "event_id string, product_id string, source_type string, source_id string, destination_type string, destination_id string",
        ),
        make([("p1", "S1", "P1"), ("p2", "S9", "P1")], "event_id string, supplier_id string, product_id string"),
        make([("S1",)], "supplier_id string"), make([("P1",)], "product_id string"), make([("W1",)], "warehouse_id string"),
        make([("T1",)], "store_id string"), make([("C1",)], "customer_id string"),
    )
    assert rows_of(found) == [
        ("inventory_movements", "m2", None, "unknown_location", "T1"),
        ("inventory_movements", "m3", None, "unknown_location", "W1"),
        ("inventory_movements", "m3", None, "unknown_product", "P9"),
        ("order_items", "o1", "L2", "unknown_product", "P9"),
        ("orders", "o2", None, "unknown_customer", "C9"),
        ("orders", "o2", None, "unknown_store", "T9"),
        ("orders", "o3", None, "unknown_store", "c1"),
        ("shipments", "h2", None, "unknown_destination", "W1"),
        ("shipments", "h2", None, "unknown_source", "S1"),
        ("supplier_performance", "p2", None, "unknown_supplier", "S9"),
    ]


def test_wrong_supplier_of_a_known_product(spark):
    events = spark.createDataFrame(
        [("e1", "f1", "P1", "2026-01", "S1"), ("e2", "f2", "P1", "2026-01", "S2"), ("e3", "f3", "P9", "2026-01", "S2")],
        "event_id string, performance_id string, product_id string, performance_month string, supplier_id string",
    )
    products = spark.createDataFrame([("P1", "S1")], "product_id string, supplier_id string")
    assert rows_of(refs.supplier_mismatches(events, products)) == [("e2", "f2", "P1", "2026-01", "S2", "S1")]
