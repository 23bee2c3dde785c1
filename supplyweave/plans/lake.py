"""The whole raw -> bronze -> silver -> gold chain over one folder of raw tables.

:class:`Lake` builds every layer lazily from the nine raw tables (five
master exports and four topic exports, one Parquet dataset each).  Each
property is a ``DataFrame`` built once per ``Lake``, so a query that needs a
view several times shares one plan and Spark reuses its exchanges.  Nothing
runs until an action; writing the layers out is done by :mod:`.jobs`.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyweave.operators import events as ev
from supplyweave.operators import health, inventory, masters, replenishment, sales, shipments, suppliers
from supplyweave.sources.masters import MASTERS
from supplyweave.sources.topics import TOPIC_BY_NAME, land_events


class Lake:
    """Lazy layer builder over ``root/<table>.parquet`` raw inputs."""

    def __init__(self, spark: SparkSession, root: str, as_of: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of if as_of is not None else F.current_timestamp()

    # raw and bronze ------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}.parquet")

    def raw_master(self, master: str) -> DataFrame:
        return self.raw(MASTERS[master].raw_table)

    def bronze(self, topic: str) -> DataFrame:
        t = TOPIC_BY_NAME[topic]
        return land_events(self.raw(t.raw_table), t.event_type, self.as_of)

    # masters ---------------------------------------------------------------
    @cached_property
    def suppliers(self) -> DataFrame:
        return masters.clean_suppliers(self.raw_master("suppliers"))

    @cached_property
    def products(self) -> DataFrame:
        return masters.clean_products(self.raw_master("products"))

    @cached_property
    def warehouses(self) -> DataFrame:
        return masters.clean_warehouses(self.raw_master("warehouses"))

    @cached_property
    def stores(self) -> DataFrame:
        return masters.clean_stores(self.raw_master("stores"))

    @cached_property
    def customers(self) -> DataFrame:
        return masters.clean_customers(self.raw_master("customers"))

    # silver events ---------------------------------------------------------
    def silver(self, table: str) -> DataFrame:
        return getattr(self, table)

    @cached_property
    def orders(self) -> DataFrame:
        return ev.build_silver(self.bronze("orders"), ev.ORDERS, self.as_of)

    @cached_property
    def order_items(self) -> DataFrame:
        return ev.build_silver(self.bronze("orders"), ev.ORDER_ITEMS, self.as_of)

    @cached_property
    def inventory_movements(self) -> DataFrame:
        return ev.build_silver(self.bronze("inventory"), ev.INVENTORY_MOVEMENTS, self.as_of)

    @cached_property
    def shipments(self) -> DataFrame:
        return ev.build_silver(self.bronze("shipments"), ev.SHIPMENTS, self.as_of)

    @cached_property
    def supplier_performance(self) -> DataFrame:
        return ev.build_silver(self.bronze("supplier_performance"), ev.SUPPLIER_PERFORMANCE, self.as_of)

    # gold ------------------------------------------------------------------
    @cached_property
    def latest_inventory_state(self) -> DataFrame:
        return inventory.latest_state(self.inventory_movements)

    @cached_property
    def inventory_position(self) -> DataFrame:
        return inventory.inventory_position(
            self.latest_inventory_state, self.products, self.stores, self.warehouses, self.as_of
        )

    @cached_property
    def stockout_risk(self) -> DataFrame:
        return inventory.stockout_risk(self.inventory_position, self.inventory_movements, self.as_of)

    @cached_property
    def supplier_risk_score(self) -> DataFrame:
        return suppliers.supplier_risk_score(
            self.supplier_performance, self.suppliers, self.products, self.order_items, self.as_of
        )

    @cached_property
    def supplier_product_dependency(self) -> DataFrame:
        return suppliers.supplier_product_dependency(
            self.products, self.suppliers, self.order_items, self.supplier_risk_score, self.as_of
        )

    @cached_property
    def shipment_delay_impact(self) -> DataFrame:
        return shipments.shipment_delay_impact(
            self.shipments, self.products, self.suppliers, self.stores, self.warehouses,
            self.supplier_risk_score, self.as_of,
        )

    @cached_property
    def product_demand_summary(self) -> DataFrame:
        return sales.product_demand_summary(self.order_items, self.orders, self.products, self.as_of)

    @cached_property
    def store_sales_summary(self) -> DataFrame:
        return sales.store_sales_summary(self.orders, self.order_items, self.stores, self.as_of)

    @cached_property
    def customer_order_summary(self) -> DataFrame:
        return sales.customer_order_summary(self.orders, self.order_items, self.customers, self.as_of)

    @cached_property
    def store_replenishment(self) -> DataFrame:
        return replenishment.store_replenishment(
            self.inventory_position, self.stockout_risk, self.store_sales_summary, self.shipment_delay_impact,
            self.stores, self.warehouses, self.as_of,
        )

    @cached_property
    def product_health(self) -> DataFrame:
        return health.product_health(
            self.products, self.inventory_position, self.stockout_risk, self.shipment_delay_impact,
            self.product_demand_summary, self.as_of,
        )

    @cached_property
    def supplier_health(self) -> DataFrame:
        return health.supplier_health(self.suppliers, self.supplier_risk_score, self.shipment_delay_impact, self.as_of)

    @cached_property
    def store_health(self) -> DataFrame:
        return health.store_health(self.stores, self.store_replenishment, self.as_of)

    @cached_property
    def warehouse_health(self) -> DataFrame:
        return health.warehouse_health(self.warehouses, self.store_replenishment, self.as_of)

    @cached_property
    def entity_health(self) -> DataFrame:
        return health.entity_health(self.product_health, self.supplier_health, self.store_health, self.warehouse_health)


class EarlierLake(Lake):
    """A lake as it stood at an earlier time: only event records that the broker had received ``before`` it.

    The first arrival of an event counts, so the silver rows of that time are
    those of the later ``lake`` that had arrived by then: nothing is parsed or
    deduplicated again.
    """

    def __init__(self, lake: Lake, before: dt.datetime):
        super().__init__(lake.spark, lake.root)
        for table in ("suppliers", "products", "warehouses", "stores", "customers"):
            self.__dict__[table] = lake.silver(table)
        for table in ev.SPECS:
            self.__dict__[table] = lake.silver(table).filter(F.col("eventhub_enqueued_timestamp") < F.lit(before))
