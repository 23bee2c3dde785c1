"""Small hand-built inputs shaped like the raw exports (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from supplyweave.sources.topics import BROKER_SCHEMA, land_events

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def records(spark: SparkSession, topic: str, values: list, start: dt.datetime = T0) -> DataFrame:
    """Broker records: one per value (dict, raw string or None), a second apart, partition 0."""
    rows = []
    for k, v in enumerate(values):
        raw = json.dumps(v) if isinstance(v, (dict, list)) else v
        rows.append((None, raw.encode() if raw is not None else None, topic, 0, k, start + dt.timedelta(seconds=k), 0))
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def bronze(spark: SparkSession, event_type: str, values: list, start: dt.datetime = T0) -> DataFrame:
    return land_events(records(spark, event_type, values, start), event_type)


def event(event_type: str, payload: dict, event_id: str = "e1", ts: str | None = "2026-03-01T11:59:59.000001Z", **env) -> dict:
    out = {
        "event_id": event_id, "event_type": event_type, "event_version": "1.0", "event_timestamp": ts,
        "source_system": env.pop("source_system", "pos"), "correlation_id": "c1", "payload": payload,
    }
    out.update(env)
    return out


def order(event_id="e1", order_id="ORD1", total=10.0, items=None, **kw) -> dict:
    payload = {
        "order_id": order_id, "customer_id": kw.get("customer_id", "CUST1"), "store_id": kw.get("store_id", "ST1"),
        "order_channel": "store", "order_status": "paid", "payment_method": "card", "currency": "SEK",
        "order_total": total,
        "items": items if items is not None else [item("OI1", "P1", 1, 10.0)],
    }
    return event("order_created", payload, event_id, kw.get("ts", "2026-03-01T11:59:59.000001Z"))


def item(item_id, product_id, qty, price, discount=0.0) -> dict:
    return {"order_item_id": item_id, "product_id": product_id, "quantity": qty, "unit_price": price,
            "discount_pct": discount, "line_total": round(qty * price * (1 - discount), 2) if isinstance(qty, (int, float)) else 0.0}


def movement(event_id, product, location, on_hand, ts, change=-1, reorder=20, safety=10, loc_type="store") -> dict:
    payload = {
        "inventory_event_id": f"I{event_id}", "product_id": product, "location_id": location,
        "location_type": loc_type, "movement_type": "sale", "quantity_change": change,
        "stock_on_hand_after": on_hand, "reserved_stock_after": 0, "reorder_point": reorder, "safety_stock": safety,
    }
    return event("inventory_updated", payload, event_id, ts, source_system="pos")
