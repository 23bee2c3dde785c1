"""Re-encode silver rows as JSON events for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import utc_text

ITEM_FIELDS = ["order_item_id", "product_id", "quantity", "unit_price", "discount_pct", "line_total"]
ORDER_FIELDS = [
    "order_id", "customer_id", "store_id", "order_channel", "order_status", "payment_method", "currency", "order_total", "items",
]


def encode_events(rows: DataFrame, payload_fields: list[str]) -> DataFrame:
    """Wrap typed silver rows of any event type back in the event envelope.

    ``rows`` carries the envelope columns and ``payload_fields``.  The result is
    ``(event_id, value)``, ready for :func:`write_events`; null values are
    written as explicit JSON nulls.
    """
    event = F.struct(
        "event_id", "event_type", "event_version", utc_text("event_timestamp").alias("event_timestamp"),
        "source_system", "correlation_id", F.struct(*payload_fields).alias("payload"),
    )
    return rows.select("event_id", F.to_json(event, {"ignoreNullFields": "false"}).alias("value"))


def encode_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One ``(event_id, value)`` per order header; lines nested and ordered by item id.

    Lines are grouped per event: an order has a bounded number of lines.
    """
    lines = items.groupBy("event_id").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in ITEM_FIELDS]))).alias("items")
    )
    empty = F.array().cast(lines.schema["items"].dataType)
    whole = orders.join(lines, "event_id", "left").withColumn("items", F.coalesce("items", empty))
    return encode_events(whole, ORDER_FIELDS)


def write_events(events: DataFrame, target: str, fmt: str = "text", topic: str | None = None, servers: str | None = None) -> None:
    """Write encoded events as JSON Lines files, or to a Kafka-protocol topic."""
    if fmt == "kafka":
        (
            events.select(F.col("event_id").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
    else:
        events.select("value").write.mode("overwrite").text(target)
