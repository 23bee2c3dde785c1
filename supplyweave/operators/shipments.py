"""Shipments: value, severity, impact band and action of delays, and how long deliveries take."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.functions.columns import ladder, passes, pick_one
from supplyweave.operators.inventory import gold_stamp, locations


@dataclass(frozen=True)
class DelayBands:
    severe_days: int = 7
    moderate_days: int = 3
    critical_value: float = 50000.0


DELAYS = DelayBands()


def _endpoint(loc: DataFrame, role: str) -> DataFrame:
    return loc.select(
        F.col("location_type").alias(f"{role}_type"),
        F.col("location_id").alias(f"{role}_id"),
        F.col("location_name").alias(f"{role}_name"),
        F.col("location_country").alias(f"{role}_country"),
        F.col("location_city").alias(f"{role}_city"),
        F.col("location_region").alias(f"{role}_region"),
    )


def shipment_delay_impact(
    shipments: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
    risk: DataFrame,
    as_of: Column | None = None,
    bands: DelayBands = DELAYS,
) -> DataFrame:
    """One row per shipment event with endpoint, product and supplier risk context.

    Endpoints are matched on id and type against the (fixed-size, broadcast)
    store and warehouse dimension, so supplier endpoints get null details.
    ``delay_days`` is taken as reported, not computed from the dates.
    """
    loc = locations(stores, warehouses)
    prod = products.select(
        "product_id", "product_name", "category", "sub_category", "brand", "unit_price", "unit_cost", "supplier_id"
    )
    sup = suppliers.select(
        "supplier_id", "supplier_name",
        F.col("country").alias("supplier_country"),
        F.col("region").alias("supplier_region"),
        F.col("supplier_risk_band").alias("master_supplier_risk_band"),
    )
    rsk = risk.select(
        "supplier_id", "computed_supplier_risk_score",
        F.col("risk_band").alias("computed_supplier_risk_band"), "primary_risk_reason",
    )
    joined = (
        shipments.join(F.broadcast(_endpoint(loc, "source")), ["source_type", "source_id"], "left")
        .join(F.broadcast(_endpoint(loc, "destination")), ["destination_type", "destination_id"], "left")
        .join(prod, "product_id", "left")
        .join(sup, "supplier_id", "left")
        .join(rsk, "supplier_id", "left")
    )
    retail = F.col("quantity") * F.col("unit_price")
    delay = F.col("delay_days")
    severe = delay >= bands.severe_days
    critical = severe & (retail >= bands.critical_value)
    moderate = delay >= bands.moderate_days
    minor = delay > 0
    return joined.select(
        "event_id", "shipment_id", "shipment_type", "source_type", "source_id", "destination_type",
        "destination_id", "product_id", "quantity", "shipment_date", "expected_delivery_date",
        "actual_delivery_date", "shipment_status", "carrier", "delay_days", "event_timestamp", "source_name",
        "source_country", "source_city", "source_region", "destination_name", "destination_country",
        "destination_city", "destination_region", "product_name", "category", "sub_category", "brand",
        "unit_price", "unit_cost", "supplier_id", "supplier_name", "supplier_country", "supplier_region",
        "master_supplier_risk_band", "computed_supplier_risk_score", "computed_supplier_risk_band",
        "primary_risk_reason",
        retail.alias("estimated_shipment_retail_value"),
        (F.col("quantity") * F.col("unit_cost")).alias("estimated_shipment_cost_value"),
        (F.coalesce(F.col("shipment_status") == "delayed", F.lit(False)) | F.coalesce(minor, F.lit(False))).alias(
            "is_delayed"
        ),
        ladder((critical, "severe"), (severe, "severe"), (moderate, "moderate"), (minor, "minor"), otherwise="none").alias(
            "delay_severity"
        ),
        ladder((critical, "critical"), (severe, "high"), (moderate, "medium"), (minor, "low"), otherwise="none").alias(
            "impact_band"
        ),
        ladder(
            (critical, "escalate_supplier_and_carrier"),
            (severe, "expedite_or_reroute"),
            (moderate, "monitor_and_update_eta"),
            (minor, "monitor"),
            otherwise="none",
        ).alias("recommended_action"),
        gold_stamp(as_of),
    )


def delivery_time_odds(shipments: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of shipments that has arrived by each day after dispatch, per route type and carrier.

    Shipments still on their way at ``as_of`` count as waiting up to then, so
    slow ones are not left out (the Kaplan-Meier estimate).  There is one row for
    every duration at which a shipment arrived.  Shipments are first counted per
    duration, of which a group has few.
    """
    rows = shipments.select("shipment_id", "event_timestamp", "event_id", "shipment_type", "carrier", "shipment_status", "shipment_date", "actual_delivery_date")
    latest = pick_one(rows, ["shipment_id"], [F.col("event_timestamp"), F.col("event_id")])
    delivered, today = passes(F.col("shipment_status") == "delivered"), F.lit(as_of)
    arrived = delivered & passes(F.col("actual_delivery_date") <= today)
    timed = latest.filter(~delivered | F.col("actual_delivery_date").isNotNull()).select(
        "shipment_type", "carrier", arrived.alias("arrived"),
        F.date_diff(F.when(arrived, F.col("actual_delivery_date")).otherwise(today), "shipment_date").alias("day"),
    )
    group = ["shipment_type", "carrier"]
    days = timed.filter(F.col("day") >= 0).groupBy(*group, "day").agg(F.count_if("arrived").alias("arrived_count"), F.count("*").alias("n"))
    by_day = Window.partitionBy(*group).orderBy("day")
    waiting = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("arrived_count") / F.col("waiting_count")).over(by_day)
    return days.withColumn("waiting_count", waiting).select(
        *group, "day", "arrived_count", "waiting_count", (1 - left).alias("arrived_share")
    ).filter("arrived_count > 0")
