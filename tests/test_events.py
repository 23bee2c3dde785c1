"""Silver event parsing, first-arrival pick, drop rules, quarantine and contract checks."""

from __future__ import annotations

import datetime as dt
import json


from supplyweave.operators import contracts
from supplyweave.operators import events as ev

from supplyweave.sources.topics import TOPICS

from .builders import bronze, event, item, movement, order


def test_typing_quoted_and_whole_numbers(spark):
    items = [item("OI1", "P1", 2, 5.0), {**item("OI2", "P2", 1, 5.0), "quantity": "2"},
             {**item("OI3", "P3", 1, 5.0), "quantity": 2.0}, {**item("OI4", None, 1, 5.0)}]
    b = bronze(spark, "order_created", [order(items=items)])
    lines = {r["order_item_id"]: r for r in ev.candidates(b, ev.ORDER_ITEMS).collect()}
    assert lines["OI1"]["quantity"] == 2
    assert lines["OI2"]["quantity"] is None and lines["OI3"]["quantity"] is None
    kept = {r["order_item_id"] for r in ev.build_silver(b, ev.ORDER_ITEMS).collect()}
    assert kept == {"OI1"}


def test_first_arrival_hides_a_good_retry(spark):
    bad_first = order(event_id="e1", total=-1.0)
    retry = order(event_id="e1", total=10.0)
    other = order(event_id="e2", total=5.0, ts="01/03/2026 10:00")
    b = bronze(spark, "order_created", [bad_first, retry, other, "[1,2]", None, '{"event_id": "e3", '])
    rows = ev.build_silver(b, ev.ORDERS).collect()
    assert [r["event_id"] for r in rows] == ["e2"]
    assert rows[0]["event_timestamp"] is None  # day-first text is not ISO
    assert rows[0]["event_record_hash"] == __import__("hashlib").sha256(b"e2||ORD1").hexdigest()


def test_headers_and_items_filtered_independently(spark):
    no_items = order(event_id="e1", items=[])
    negative_total = order(event_id="e2", total=-5.0, items=[item("OI9", "P9", 1, 1.0)])
    b = bronze(spark, "order_created", [no_items, negative_total])
    assert [r["event_id"] for r in ev.build_silver(b, ev.ORDERS).collect()] == ["e1"]
    assert [r["event_id"] for r in ev.build_silver(b, ev.ORDER_ITEMS).collect()] == ["e2"]


def test_repeated_item_keeps_first(spark):
    b = bronze(spark, "order_created", [order(items=[item("OI1", "P1", 1, 1.0), item("OI1", "P2", 3, 1.0)])])
    rows = ev.build_silver(b, ev.ORDER_ITEMS).collect()
    assert [(r["order_item_id"], r["product_id"]) for r in rows] == [("OI1", "P1")]


def test_shipment_flow_and_month_rules(spark):
    def ship(eid, stype, src, dst, status="delivered", delay=0):
        payload = {"shipment_id": "S1", "shipment_type": stype, "source_type": src, "source_id": "X",
                   "destination_type": dst, "destination_id": "Y", "product_id": "P1", "quantity": 5,
                   "shipment_date": "2026-02-30", "expected_delivery_date": "2026-03-02",
                   "actual_delivery_date": None, "shipment_status": status, "carrier": "DHL", "delay_days": delay}
        return event("shipment_created", payload, eid)

    b = bronze(spark, "shipment_created", [
        ship("e1", "supplier_to_warehouse", "supplier", "store"),
        ship("e2", "warehouse_to_store", "warehouse", "store"),
        ship("e3", "warehouse_to_store", "warehouse", "store", status="Delivered"),
        ship("e4", "warehouse_to_store", "warehouse", "store", delay=-2),
    ])
    rows = ev.build_silver(b, ev.SHIPMENTS).collect()
    assert [r["event_id"] for r in rows] == ["e2"]
    assert rows[0]["shipment_date"] is None and rows[0]["expected_delivery_date"] == dt.date(2026, 3, 2)
    _, rejected = ev.split_rejects(ev.candidates(b, ev.SHIPMENTS), ev.SHIPMENTS)
    q = {r["event_id"]: r["failed_rules"] for r in rejected.collect()}
    assert q["e1"] == ["valid_supplier_to_warehouse_flow"]
    assert q["e3"] == ["valid_shipment_status"] and q["e4"] == ["valid_delay_days"]

    def perf(eid, month, on_time=0.9):
        payload = {"performance_id": "PF", "supplier_id": "S", "product_id": "P", "performance_month": month,
                   "on_time_delivery_rate": on_time, "defect_rate": 0.01, "avg_delay_days": 1.0,
                   "fulfilled_quantity": 1, "rejected_quantity": 0, "risk_score": 0.1}
        return event("supplier_performance", payload, eid)

    b = bronze(spark, "supplier_performance", [perf("e1", "2026-13"), perf("e2", "2026-1"), perf("e3", "2026-01", -0.1)])
    assert [r["event_id"] for r in ev.build_silver(b, ev.SUPPLIER_PERFORMANCE).collect()] == ["e1"]


def test_text_fields_take_scalars_only(spark):
    lines = [item({"x": 1}, "P1", 1, 1.0), item("[x", 7, 1, 1.0)]
    b = bronze(spark, "order_created", [order("a", order_id={"x": 1}), order("b", order_id='{"x": 1}', items=lines)])
    rows = {r["event_id"]: r for r in ev.parse_envelope(b, ev.ORDERS.payload).collect()}
    assert rows["a"]["order_id"] is None and rows["b"]["order_id"] == '{"x": 1}'
    assert [(i["order_item_id"], i["product_id"]) for i in rows["b"]["items"]] == [(None, "P1"), ("[x", "7")]


def test_contract_reports_text_after_a_value(spark):
    """The texts after the first are deliberately broken for the test."""
    good = json.dumps(order())
    b = bronze(spark, "order_created", [f" {good} \n", f"{good} junk", f"{good}] x", f"{good}}} x", f"{good},{good}", ""])
    found = contracts.contract_violations(b, contracts.ORDER_CREATED).select("offset", "path", "keyword").collect()
    assert sorted(map(tuple, found)) == [(k, "<root>", "json") for k in range(1, 6)]


def test_contract_keywords(spark):
    good = order()
    missing = {k: v for k, v in order().items() if k != "correlation_id"}
    explicit_null = order(customer_id=None)
    extra = {**order(), "producer_debug": True}
    quoted = order(items=[{**item("OI1", "P1", 1, 1.0), "quantity": "2"}])
    whole = order(items=[{**item("OI1", "P1", 1, 1.0), "quantity": 2.0}])
    empty = order(items=[])
    b = bronze(spark, "order_created", [good, missing, explicit_null, extra, quoted, whole, empty, "{bad"])
    rows = contracts.contract_violations(b, contracts.ORDER_CREATED).collect()
    got = {(r["offset"], r["path"], r["keyword"]) for r in rows}
    assert got == {
        (1, "<root>", "required"),
        (2, "payload.customer_id", "type"),
        (3, "<root>", "additionalProperties"),
        (4, "payload.items.0.quantity", "type"),
        (6, "payload.items", "minItems"),
        (7, "<root>", "json"),
    }


def test_latest_state_keeps_ties(spark):
    from supplyweave.operators.inventory import latest_state

    ts = "2026-03-01T10:00:00Z"
    b = bronze(spark, "inventory_updated", [
        movement("e1", "P1", "ST1", 5, ts), movement("e2", "P1", "ST1", 6, ts),
        movement("e3", "P1", "ST1", 7, "2026-03-01T09:00:00Z"), movement("e4", "P2", "ST1", 7, None),
    ])
    m = ev.build_silver(b, ev.INVENTORY_MOVEMENTS)
    assert sorted(r["event_id"] for r in latest_state(m).collect()) == ["e1", "e2"]
    assert [r["event_id"] for r in latest_state(m, ties="one").collect()] == ["e2"]
