"""Planning views over the chain: supplier failure, stock transfers, run-out dates and the monthly report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.functions.columns import passes, pick_one, utc_text
from supplyweave.operators.inventory import LOCATION_KEYS, latest_state

PROJECTED_FROM = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PACE_DAYS = 90
LAST_DATE = dt.date(9999, 12, 31)


def _total(column: str, where: Column | None = None) -> Column:
    """A bigint sum that is 0 without rows."""
    value = F.col(column).cast("bigint")
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0).cast("bigint"))


def latest_shipments(shipments: DataFrame) -> DataFrame:
    """Each shipment's newest event (events without a time are oldest), with ``is_late``."""
    late = passes(F.col("shipment_status") == "delayed") | passes(F.col("delay_days") > 0)
    rows = shipments.select("shipment_id", "event_timestamp", "event_id", "product_id", "shipment_date", late.alias("is_late"))
    order = [F.col("event_timestamp"), F.col("event_id")]
    return pick_one(rows, ["shipment_id"], order, keep=["product_id", "shipment_date", "is_late"])


def supplier_disruption_impact(
    suppliers: DataFrame, products: DataFrame, movements: DataFrame, items: DataFrame, shipments: DataFrame
) -> DataFrame:
    """What stops if a supplier fails: one row per supplier, all figures through its products.

    Locations, orders, customers and shipments count once per supplier.
    ``revenue_share`` is the part of all sales, also of those of unknown
    products; it is null if there are none.
    """
    owned = products.select("product_id", "supplier_id")
    by_supplier = owned.groupBy("supplier_id").agg(F.count("*").alias("product_count"))
    # Few places stock a product, but many movements name it: reduce them before the join.
    places = movements.select(*LOCATION_KEYS).distinct().join(owned, "product_id")
    places = places.select("supplier_id", "location_type", "location_id").distinct().groupBy("supplier_id").agg(
        F.count_if(F.col("location_type") == "warehouse").alias("warehouse_count"),
        F.count_if(F.col("location_type") == "store").alias("store_count"),
    )
    sales = items.join(owned, "product_id").groupBy("supplier_id").agg(
        F.count_distinct("event_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("line_total").alias("revenue"),
    )
    late = latest_shipments(shipments).filter("is_late").join(owned, "product_id")
    late = late.groupBy("supplier_id").agg(F.count("*").alias("delayed_shipment_count"))
    everything = items.agg(F.sum("line_total").alias("all_revenue"))  # one row

    out = suppliers.select("supplier_id", "supplier_name")
    for part in (by_supplier, places, sales, late):
        out = out.join(part, "supplier_id", "left")
    counts = ["product_count", "warehouse_count", "store_count", "order_count", "customer_count", "units_sold"]
    revenue = F.coalesce("revenue", F.lit(0.0))
    return out.join(F.broadcast(everything)).select(
        "supplier_id", "supplier_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        revenue.alias("revenue"),
        F.try_divide(revenue, F.nullif("all_revenue", F.lit(0.0))).alias("revenue_share"),
        F.coalesce("delayed_shipment_count", F.lit(0)).cast("bigint").alias("delayed_shipment_count"),
    )


def stock_transfer_plan(movements: DataFrame, stores: DataFrame) -> DataFrame:
    """Share each warehouse's spare units of a product among the stores it serves that are short of it.

    Stores at or below their safety stock come first, then greater needs, then
    smaller ids.  A warehouse never gives more than it holds above its own
    reorder point and reservations; a need stays unmet only when nothing is left.
    """
    stock = latest_state(movements, ties="one").select(
        *LOCATION_KEYS, "safety_stock",
        *[F.col(c).cast("bigint").alias(c) for c in ("stock_on_hand_after", "reserved_stock_after", "reorder_point")],
    )
    needs = stock.filter("location_type = 'store' AND reorder_point > stock_on_hand_after").select(
        F.col("location_id").alias("store_id"), "product_id",
        (F.col("reorder_point") - F.col("stock_on_hand_after")).alias("needed_quantity"),
        (F.col("stock_on_hand_after") <= F.col("safety_stock")).alias("urgent"),
    )
    spare = stock.filter("location_type = 'warehouse'").select(
        F.col("location_id").alias("warehouse_id"), "product_id",
        (F.col("stock_on_hand_after") - F.col("reserved_stock_after") - F.col("reorder_point")).alias("spare"),
    )
    needs = needs.join(stores.select("store_id", "warehouse_id"), "store_id", "left")
    needs = needs.join(spare, ["warehouse_id", "product_id"], "left")
    # A window holds the stores of one warehouse that need one product.
    turn = Window.partitionBy("warehouse_id", "product_id").orderBy(F.desc("urgent"), F.desc("needed_quantity"), "store_id")
    taken = F.sum("needed_quantity").over(turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("needed_quantity")
    left = F.greatest(F.coalesce("spare", F.lit(0)) - taken, F.lit(0))
    planned = needs.withColumn("transfer_quantity", F.least("needed_quantity", left).cast("bigint"))
    return planned.select(
        "store_id", "product_id", "warehouse_id", "needed_quantity", "transfer_quantity",
        (F.col("needed_quantity") - F.col("transfer_quantity")).alias("unmet_quantity"),
    )


def stockout_projection(
    movements: DataFrame, products: DataFrame, suppliers: DataFrame, as_of: dt.datetime = PROJECTED_FROM, window: int = PACE_DAYS
) -> DataFrame:
    """When each product runs out at each location if stock keeps leaving as in the ``window`` days before ``as_of``.

    ``order_by_date`` leaves the supplier its lead time and may lie in the past.
    Dates are null if nothing left in that time, or if they are after the year 9999.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    today = as_of.astimezone(dt.timezone.utc).date()
    recent = (F.col("event_timestamp") >= F.lit(as_of - dt.timedelta(days=window))) & (F.col("quantity_change") < 0)
    available = F.col("stock_on_hand_after").cast("bigint") - F.col("reserved_stock_after")
    state = movements.filter(F.col("event_timestamp") < F.lit(as_of)).groupBy(*LOCATION_KEYS).agg(
        F.max(F.struct("event_timestamp", "event_id", available.alias("stock"))).getField("stock").alias("available_stock"),
        (-_total("quantity_change", recent)).alias("recent_outflow"),
    )
    cover = F.when(F.col("available_stock") <= 0, F.lit(0)).when(
        F.col("recent_outflow") > 0, F.expr(f"available_stock * {int(window)} div recent_outflow")
    )
    lead = products.select("product_id", "supplier_id").join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id")
    dated = state.withColumn("days_of_cover", cover.cast("bigint")).join(lead, "product_id", "left")
    in_range = F.when(F.col("days_of_cover") <= (LAST_DATE - today).days, F.col("days_of_cover").cast("int"))
    dated = dated.withColumn("stockout_date", F.date_add(F.lit(today), in_range))
    return dated.select(
        *LOCATION_KEYS, "available_stock", "recent_outflow", "days_of_cover", "stockout_date",
        F.date_sub("stockout_date", F.col("lead_time_days")).alias("order_by_date"),
    )


def demand_forecast(
    items: DataFrame, as_of: dt.datetime = PROJECTED_FROM, days: int = 28, half_life_days: int = 90, by: tuple[str, ...] = ("product_id",)
) -> DataFrame:
    """Units that each product (or each group of ``by``) is expected to sell in the ``days`` after ``as_of``.

    Demand per day is a weighted mean over the time since the first sale, days
    without sales included; a day's weight halves every ``half_life_days``.  A
    history shorter than ``days`` counts as that long, so that one first sale is
    not taken for a daily one.  One aggregate computes it all.  Groups without an
    earlier sale are absent.
    """
    age = F.floor((F.lit(as_of).cast("timestamp").cast("double") - F.col("event_timestamp").cast("double")) / 86400)
    keep = 0.5 ** (1 / half_life_days)
    past = items.filter(F.col("event_timestamp") < F.lit(as_of)).withColumn("age", age)
    sums = past.groupBy(*by).agg(
        F.sum(F.col("quantity") * F.pow(F.lit(keep), F.col("age"))).alias("units"), (F.max("age") + 1).alias("history_days")
    )
    weight = (1 - F.pow(F.lit(keep), F.greatest("history_days", F.lit(days)))) / (1 - keep)
    return sums.select(*by, "history_days", (F.col("units") / weight * days).alias("expected_units"))


def monthly_supply_report(
    orders: DataFrame, items: DataFrame, movements: DataFrame, shipments: DataFrame, performance: DataFrame
) -> DataFrame:
    """Sales, returns, late shipments and supplier reliability per calendar month (UTC).

    Each source is reduced to one row per month first.  A month that lacks a
    source has zero counts and sums there, and a null mean.
    """
    event_month = F.substring(utc_text("event_timestamp"), 1, 7).alias("month")
    units, returned = _total("quantity"), _total("quantity_change")
    parts = [
        orders.groupBy(event_month).agg(F.count("*").alias("order_count"), F.count_distinct("customer_id").alias("customer_count")),
        items.groupBy(event_month).agg(units.alias("units_sold"), F.sum("line_total").alias("revenue")),
        movements.filter("movement_type = 'return'").groupBy(event_month).agg(returned.alias("returned_units")),
        latest_shipments(shipments).groupBy(F.date_format("shipment_date", "yyyy-MM").alias("month")).agg(
            F.count("*").alias("shipment_count"), F.count_if("is_late").alias("delayed_shipment_count")
        ),
        performance.filter("substring(performance_month, 6, 2) BETWEEN '01' AND '12'").groupBy(
            F.col("performance_month").alias("month")
        ).agg(F.avg("on_time_delivery_rate").alias("avg_on_time_delivery_rate")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter("month IS NOT NULL")

    def figure(name: str, kind: str) -> Column:
        return F.coalesce(F.max(name), F.lit(0)).cast(kind).alias(name)  # one part fills each column

    return merged.groupBy("month").agg(
        figure("order_count", "bigint"), figure("customer_count", "bigint"), figure("units_sold", "bigint"),
        figure("revenue", "double"), figure("returned_units", "bigint"), figure("shipment_count", "bigint"),
        figure("delayed_shipment_count", "bigint"), F.max("avg_on_time_delivery_rate").alias("avg_on_time_delivery_rate"),
    )
