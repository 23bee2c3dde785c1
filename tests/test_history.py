"""Master history: intervals, merging of exports, and facts read as of their day (all records made up for the tests)."""

from __future__ import annotations

import datetime as dt

from supplyweave.operators import history
from supplyweave.plans.history import build_master_history
from supplyweave.plans.lake import Lake

from .conftest import rows_of

PRODUCT = "product_id string, unit_price double, updated_at timestamp"


def day(d: int) -> dt.datetime:
    return dt.datetime(2026, 3, d)


def test_intervals_leave_no_gap_and_later_exports_keep_old_versions(spark):
    first = spark.createDataFrame([("p", 1.0, None), ("p", 2.0, day(5)), ("q", 9.0, day(1))], PRODUCT)
    later = spark.createDataFrame([("p", 3.0, day(9)), ("p", 2.0, day(5)), ("r", 7.0, None)], PRODUCT)
    stored = history.merge_history(None, first, "product_id")
    merged = history.merge_history(stored, later, "product_id")
    assert rows_of(merged, ["product_id", "unit_price", *history.VALIDITY]) == rows_of(spark.createDataFrame(
        [("p", 1.0, 1, None, day(5), False), ("p", 2.0, 2, day(5), day(9), False), ("p", 3.0, 3, day(9), None, True),
         ("q", 9.0, 1, None, None, True), ("r", 7.0, 1, None, None, True)],
        "product_id string, unit_price double, version int, valid_from timestamp, valid_to timestamp, is_current boolean",
    ))
    assert rows_of(history.merge_history(merged, later, "product_id"), merged.columns) == rows_of(merged)


def test_prices_are_compared_with_the_list_price_of_the_day(spark):
    products = history.with_validity(spark.createDataFrame([("p", 1.0, day(1)), ("p", 2.0, day(5)), ("n", float("nan"), None)], PRODUCT), "product_id")
    lines = [("before", "p", 1.0, dt.datetime(2025, 1, 1)), ("old", "p", 2.0, day(4)), ("new", "p", 2.0, day(5)), ("cheap", "p", 1.5, day(6)),
             ("no time", "p", 9.0, None), ("unknown", "x", 9.0, day(6)), ("no price", "n", 9.0, day(6)), ("close", "p", 2.004, day(6))]
    items = spark.createDataFrame([(e, "i", p, price, t, 3) for e, p, price, t in lines],
                                  "event_id string, order_item_id string, product_id string, unit_price double, event_timestamp timestamp, quantity int")
    found = {r.event_id: (r.list_price, r.price_gap) for r in history.price_deviations(items, products).collect()}
    assert found == {"old": (1.0, 3.0), "cheap": (2.0, -1.5)}


def test_current_versions_are_the_clean_masters(spark, data_dir, scratch):
    lake = Lake(spark, str(data_dir / "sf0.001"))
    build_master_history(lake, f"{scratch}/one")
    versions = build_master_history(lake, f"{scratch}/two", stored=f"{scratch}/one")
    assert rows_of(versions) == rows_of(build_master_history(lake, f"{scratch}/three"))
    for master in ("suppliers", "products", "warehouses", "stores", "customers"):
        clean = lake.silver(master)
        current = spark.read.parquet(f"{scratch}/two/{master}").filter("is_current")
        assert rows_of(current, clean.columns) == rows_of(clean), master
