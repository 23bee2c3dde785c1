"""Master cleansing: trimming, typing, filters, bands and the one-row-per-id pick."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from supplyweave.operators import masters

SUPPLIER_COLS = (
    "supplier_id string, supplier_name string, country string, region string, supplier_type string, "
    "lead_time_days bigint, reliability_score double, quality_score double, contract_start_date date, "
    "contract_end_date date, preferred_supplier_flag boolean, created_at string, updated_at string"
)
D = dt.date(2024, 1, 1)


def supplier(sid, rel, upd="2025-01-01T00:00:00Z", name="N", lead=5, quality=0.9, stype=" Distributor "):
    return (sid, name, "SE", "North", stype, lead, rel, quality, D, D, True, "2024-01-01 00:00:00", upd)


def test_supplier_bands_filters_and_pick(spark):
    rows = [
        supplier("SUP1", 0.79), supplier("SUP2", 0.80), supplier("SUP3", 0.90), supplier("SUP4", 1.01),
        supplier("SUP5", float("nan")), supplier(" SUP6", 0.95, name="  "), supplier(None, 0.95),
        supplier("SUP7", 0.95, lead=-1),
        # newer but invalid version leaves the older valid one
        supplier("SUP8", 0.95, upd="2025-01-01T00:00:00Z"), supplier("SUP8", 2.0, upd="2025-06-01T00:00:00Z"),
        # same stamp, different values: the greater text wins
        supplier("SUP9", 0.95, name="Alpha"), supplier("SUP9", 0.95, name="Beta"),
        # null stamp is oldest
        supplier("SUP10", 0.95, upd=None, name="Old"), supplier("SUP10", 0.95, upd="2020-01-01 00:00:00", name="New"),
    ]
    out = {r["supplier_id"]: r for r in masters.clean_suppliers(spark.createDataFrame(rows, SUPPLIER_COLS)).collect()}
    assert out["SUP1"]["supplier_risk_band"] == "high"
    assert out["SUP2"]["supplier_risk_band"] == "medium"
    assert out["SUP3"]["supplier_risk_band"] == "low"
    assert "SUP4" not in out and "SUP5" not in out and "SUP7" not in out and None not in out
    assert out["SUP6"]["supplier_name"] == ""  # blank name trims to empty and stays
    assert out["SUP8"]["reliability_score"] == 0.95
    assert out["SUP9"]["supplier_name"] == "Beta"
    assert out["SUP10"]["supplier_name"] == "New"
    assert out["SUP1"]["supplier_type"] == "distributor"
    assert out["SUP1"]["updated_at"] == dt.datetime(2025, 1, 1)


def test_products_margins_and_nan(spark):
    cols = (
        "product_id string, product_name string, category string, sub_category string, brand string, "
        "unit_price double, unit_cost double, supplier_id string, weight_kg double, volume_m3 double, "
        "active_flag boolean, created_at string, updated_at string"
    )
    rows = [
        ("P1", "A", "c", "s", "b", 0.0, 5.0, "SUP1", 1.0, 1.0, True, None, None),
        ("P2", "A", "c", "s", "b", float("nan"), 1.0, "SUPX", 1.0, 1.0, None, None, "bad"),
        ("P3", "A", "c", "s", "b", None, 1.0, "SUP1", 1.0, 1.0, True, None, None),
        ("P4", "A", "c", "s", "b", 10.0, 4.0, None, 1.0, 1.0, True, None, None),
    ]
    out = {r["product_id"]: r for r in masters.clean_products(spark.createDataFrame(rows, cols)).collect()}
    assert out["P1"]["gross_margin"] == -5.0 and out["P1"]["gross_margin_pct"] == 0.0
    assert "P2" in out and out["P2"]["updated_at"] is None  # NaN passes, unknown supplier kept
    assert "P3" not in out and "P4" not in out


def test_warehouse_store_customer_bands(spark):
    wh = spark.createDataFrame(
        [("WH1", "W", "SE", "c", "r", 10, 0.85, None, None), ("WH2", "W", "SE", "c", "r", 10, 0.6, None, None),
         ("WH3", "W", "SE", "c", "r", 10, 0.59, None, None), ("WH4", "W", "SE", "c", "r", 0, 0.5, None, None),
         ("WH5", "W", "SE", "c", "r", 10, None, None, None)],
        "warehouse_id string, warehouse_name string, country string, city string, region string, "
        "capacity_units bigint, current_utilization_pct double, created_at string, updated_at string",
    )
    bands = {r["warehouse_id"]: r["utilization_band"] for r in masters.clean_warehouses(wh).collect()}
    assert bands == {"WH1": "high", "WH2": "medium", "WH3": "low"}
    st = spark.createDataFrame(
        [("ST1", "S", "SE", "c", "r", " Outlet", 10000, "WH1", None, None),
         ("ST2", "S", "SE", "c", "r", "standard", 3000, "WHX", None, None),
         ("ST3", "S", "SE", "c", "r", "standard", 2999, "WH1", None, None),
         ("ST4", "S", "SE", "c", "r", "standard", None, "WH1", None, None),
         ("ST5", "S", "SE", "c", "r", "standard", 100, None, None, None)],
        "store_id string, store_name string, country string, city string, region string, store_type string, "
        "size_sq_m bigint, warehouse_id string, created_at string, updated_at string",
    )
    out = {r["store_id"]: r for r in masters.clean_stores(st).collect()}
    assert {k: v["store_size_band"] for k, v in out.items()} == {"ST1": "large", "ST2": "medium", "ST3": "small"}
    assert out["ST1"]["store_type"] == "outlet"
    cu = spark.createDataFrame(
        [("C1", "A", "SE", "c", "household", " GOLD ", D, None, None),
         ("C2", "A", "SE", "c", "household", "\tgold", D, None, None),
         ("C3", "A", "SE", "c", "household", "diamond", D, None, None),
         ("C4", "A", "SE", "c", "household", "gold", None, None, None)],
        "customer_id string, customer_name string, country string, city string, customer_segment string, "
        "loyalty_tier string, signup_date date, created_at string, updated_at string",
    )
    ranks = {r["customer_id"]: r["loyalty_rank"] for r in masters.clean_customers(cu).collect()}
    assert ranks == {"C1": 3, "C2": 0, "C3": 0}


def test_pick_does_not_depend_on_partitioning(spark):
    rows = [supplier("SUP1", 0.9, name=f"n{k % 7}", upd=f"2025-01-0{1 + k % 3}T00:00:00Z") for k in range(40)]
    df = spark.createDataFrame(rows, SUPPLIER_COLS)
    a = masters.clean_suppliers(df).collect()
    b = masters.clean_suppliers(df.repartition(7, F.rand(3))).collect()
    assert a == b and len(a) == 1
