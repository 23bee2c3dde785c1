"""Gold views: thresholds, bands, null handling and the documented quirks."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplyweave.operators import health, inventory, sales, shipments, suppliers


def test_stockout_bands_and_gap(spark):
    pos = spark.createDataFrame(
        [("P", "store", "S", 10, 20, 10), ("P", "store", "T", 20, 20, 10), ("P", "store", "U", 21, 20, 10),
         ("P", "store", "V", None, 20, 10)],
        "product_id string, location_type string, location_id string, stock_on_hand_after int, reorder_point int, "
        "safety_stock int",
    )
    cols = ["product_name", "category", "sub_category", "brand", "supplier_id", "location_name", "location_country",
            "location_city", "location_region", "inventory_status"]
    for c in cols:
        pos = pos.withColumn(c, F.lit(None).cast("string"))
    pos = pos.withColumn("reserved_stock_after", F.lit(0)).withColumn("available_stock", F.col("stock_on_hand_after"))
    mv = spark.createDataFrame(
        [("P", "store", "S", -3, None), ("P", "store", "S", 5, None), ("P", "store", "S", None, None)],
        "product_id string, location_type string, location_id string, quantity_change int, event_timestamp timestamp",
    )
    out = {r["location_id"]: r for r in inventory.stockout_risk(pos, mv).collect()}
    assert (out["S"]["stockout_risk_band"], out["S"]["replenishment_gap"]) == ("high", 10)
    assert (out["T"]["stockout_risk_band"], out["T"]["replenishment_gap"]) == ("medium", 0)
    assert out["U"]["stockout_risk_band"] == "low" and out["V"]["stockout_risk_band"] == "low"
    s = out["S"]
    assert (s["movement_event_count"], s["total_outflow_quantity"], s["total_inflow_quantity"]) == (3, 3, 5)
    assert s["avg_quantity_change"] == 1.0
    assert out["T"]["movement_event_count"] is None  # no movements: null, not 0


def test_supplier_score_and_reason(spark):
    perf = spark.createDataFrame(
        [("S1", 0.5, 0.2, 30.0, 0.1, 1, 0, None), ("S2", 0.9, 0.01, None, 0.1, 1, 0, None)],
        "supplier_id string, on_time_delivery_rate double, defect_rate double, avg_delay_days double, "
        "risk_score double, fulfilled_quantity int, rejected_quantity int, event_timestamp timestamp",
    )
    sup = spark.createDataFrame(
        [("S1", "A", "SE", "N", "x", 1, 0.6, 0.7, True, "high"), ("S2", "B", "SE", "N", "x", 1, 0.9, 0.9, True, "low")],
        "supplier_id string, supplier_name string, country string, region string, supplier_type string, "
        "lead_time_days int, reliability_score double, quality_score double, preferred_supplier_flag boolean, "
        "supplier_risk_band string",
    )
    prod = spark.createDataFrame([("P1", "S1")], "product_id string, supplier_id string")
    items = spark.createDataFrame([("P1", 2, 10.0, None)], "product_id string, quantity int, line_total double, event_timestamp timestamp")
    out = {r["supplier_id"]: r for r in suppliers.supplier_risk_score(perf, sup, prod, items).collect()}
    assert round(out["S1"]["computed_supplier_risk_score"], 6) == 0.49
    assert out["S1"]["risk_band"] == "medium" and out["S1"]["primary_risk_reason"] == "poor_on_time_delivery"
    assert out["S1"]["total_revenue"] == 10.0 and out["S1"]["product_count"] == 1
    assert out["S2"]["computed_supplier_risk_score"] is None and out["S2"]["risk_band"] == "low"
    assert out["S2"]["product_count"] is None and out["S2"]["total_revenue"] is None


def test_delay_impact_ladder(spark):
    ship = spark.createDataFrame(
        [("e1", 7, 500, "in_transit"), ("e2", 7, 499, "in_transit"), ("e3", 0, 1, "delayed"), ("e4", 3, 1, "x"),
         ("e5", None, 1, None)],
        "event_id string, delay_days int, quantity int, shipment_status string",
    )
    for c in ["shipment_id", "shipment_type", "source_id", "destination_id", "carrier"]:
        ship = ship.withColumn(c, F.lit(None).cast("string"))
    ship = (ship.withColumn("source_type", F.lit("supplier")).withColumn("destination_type", F.lit("warehouse"))
            .withColumn("product_id", F.lit("P1")))
    for c in ["shipment_date", "expected_delivery_date", "actual_delivery_date"]:
        ship = ship.withColumn(c, F.lit(None).cast("date"))
    ship = ship.withColumn("event_timestamp", F.lit(None).cast("timestamp"))
    prod = spark.createDataFrame([("P1", "n", "c", "s", "b", 100.0, 50.0, "S1")],
                                 "product_id string, product_name string, category string, sub_category string, "
                                 "brand string, unit_price double, unit_cost double, supplier_id string")
    sup = spark.createDataFrame([("S1", "A", "SE", "N", "low")], "supplier_id string, supplier_name string, "
                                "country string, region string, supplier_risk_band string")
    empty_st = spark.createDataFrame([], "store_id string, store_name string, country string, city string, "
                                     "region string, store_type string, warehouse_id string")
    empty_wh = spark.createDataFrame([], "warehouse_id string, warehouse_name string, country string, city string, "
                                     "region string, utilization_band string")
    risk = spark.createDataFrame([], "supplier_id string, computed_supplier_risk_score double, risk_band string, "
                                 "primary_risk_reason string")
    out = {r["event_id"]: r for r in shipments.shipment_delay_impact(ship, prod, sup, empty_st, empty_wh, risk).collect()}
    assert out["e1"]["impact_band"] == "critical" and out["e2"]["impact_band"] == "high"
    assert out["e3"]["is_delayed"] is True and out["e3"]["impact_band"] == "none"
    assert out["e4"]["delay_severity"] == "moderate" and out["e5"]["is_delayed"] is False


def test_line_weighted_average_order_value(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", "ST1", "store", 100.0, None), ("O2", "C1", "ST1", "store", 400.0, None)],
        "order_id string, customer_id string, store_id string, order_channel string, order_total double, "
        "event_timestamp timestamp",
    )
    items = spark.createDataFrame(
        [("O1", "P1", 1, 100.0), ("O2", "P1", 1, 100.0), ("O2", "P2", 1, 100.0), ("O2", "P3", 1, 200.0)],
        "order_id string, product_id string, quantity int, line_total double",
    )
    stores = spark.createDataFrame([], "store_id string, store_name string, country string, city string, "
                                   "region string, store_type string, store_size_band string, warehouse_id string")
    row = sales.store_sales_summary(orders, items, stores).collect()[0]
    assert row["avg_order_value"] == 325.0 and row["order_count"] == 2 and row["distinct_product_count"] == 3


def test_store_health_inflates_totals_by_design(spark):
    stores = spark.createDataFrame([("ST1", "S", "outlet", "WH1")], "store_id string, store_name string, "
                                   "store_type string, warehouse_id string")
    rep = spark.createDataFrame(
        [("ST1", p, 1, 1, "normal", 0, 1000.0, 5) for p in ("P1", "P2", "P3")],
        "store_id string, product_id string, stock_on_hand_after int, available_stock int, "
        "replenishment_priority string, high_impact_inbound_delay_count bigint, store_total_revenue double, "
        "store_total_items_sold bigint",
    )
    assert health.store_health(stores, rep).collect()[0]["total_revenue"] == 3000.0
    assert health.store_health(stores, rep, store_totals_once=True).collect()[0]["total_revenue"] == 1000.0


def test_product_health_rules(spark):
    prods = spark.createDataFrame([("P1", "a", "c", "S", True), ("P2", "b", "c", "S", True)],
                                  "product_id string, product_name string, category string, supplier_id string, "
                                  "active_flag boolean")
    pos = spark.createDataFrame([], "product_id string, stock_on_hand_after int, available_stock int")
    risk = spark.createDataFrame([], "product_id string, stockout_risk_band string")
    delays = spark.createDataFrame([("P2", True, "high")], "product_id string, is_delayed boolean, impact_band string")
    demand = spark.createDataFrame([], "product_id string, total_quantity_sold bigint, total_revenue double, "
                                   "demand_band string")
    out = {r["entity_id"]: r for r in health.product_health(prods, pos, risk, delays, demand).collect()}
    assert (out["P1"]["health_score"], out["P1"]["risk_band"], out["P1"]["delayed_shipment_count"]) == (90, "low", None)
    assert (out["P2"]["health_score"], out["P2"]["risk_band"], out["P2"]["main_risk_reason"]) == (50, "medium", "shipment_delay")


def test_health_changes_list_only_other_bands(spark):
    from supplyweave.operators.health import health_changes

    schema = "entity_type string, entity_id string, risk_band string, health_score int, main_risk_reason string"
    before = spark.createDataFrame([("store", "a", "low", 90, "x"), ("store", "b", "low", 90, "x"), ("product", "a", "high", 10, "y")], schema)
    after = spark.createDataFrame([("store", "a", "low", 80, "z"), ("store", "b", "high", 20, "z"), ("product", "a", "low", 95, "x")], schema)
    assert sorted(map(tuple, health_changes(before, after).collect())) == [
        ("product", "a", "high", "low", 10, 95, "y", "x"), ("store", "b", "low", "high", 90, 20, "x", "z")]
    assert health_changes(after, after).isEmpty()
