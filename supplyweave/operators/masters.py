"""Master-data cleansing: raw master exports to one clean row per id.

Each cleaner trims every text column (U+0020 only), types the other columns
with ``try_`` casts so a bad value becomes null instead of failing the job,
drops invalid rows, derives its band or measure, and finally keeps one row
per id with :func:`latest_by_key`.  Filters run before the pick, so an
invalid newer version leaves the older valid one in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import iso_timestamp, ladder, passes, pick_one, text_order, trim_spaces


@dataclass(frozen=True)
class MasterBands:
    """Thresholds of the master bands."""

    supplier_high_below: float = 0.80
    supplier_medium_below: float = 0.90
    utilization_high_from: float = 0.85
    utilization_medium_from: float = 0.60
    store_large_from: int = 10000
    store_medium_from: int = 3000


BANDS = MasterBands()

# Loyalty tiers in rank order; anything else ranks 0.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")

# What each master's typed rows must meet to be kept, by column. A null outcome fails.
KEEP_IF = {
    "suppliers": {
        "supplier_id": "supplier_id IS NOT NULL",
        "supplier_name": "supplier_name IS NOT NULL",
        "lead_time_days": "lead_time_days >= 0",
        "reliability_score": "reliability_score BETWEEN 0 AND 1",
        "quality_score": "quality_score BETWEEN 0 AND 1",
    },
    "products": {
        "product_id": "product_id IS NOT NULL",
        "product_name": "product_name IS NOT NULL",
        "supplier_id": "supplier_id IS NOT NULL",
        "unit_price": "unit_price >= 0",
        "unit_cost": "unit_cost >= 0",
    },
    "warehouses": {
        "warehouse_id": "warehouse_id IS NOT NULL",
        "warehouse_name": "warehouse_name IS NOT NULL",
        "capacity_units": "capacity_units > 0",
        "current_utilization_pct": "current_utilization_pct BETWEEN 0 AND 1",
    },
    "stores": {
        "store_id": "store_id IS NOT NULL",
        "store_name": "store_name IS NOT NULL",
        "warehouse_id": "warehouse_id IS NOT NULL",
        "size_sq_m": "size_sq_m > 0",
    },
    "customers": {
        "customer_id": "customer_id IS NOT NULL",
        "customer_name": "customer_name IS NOT NULL",
        "signup_date": "signup_date IS NOT NULL",
    },
}


def failed_columns(master: str) -> Column:
    """Sorted names of the columns that keep a typed row out of its clean master."""
    names = [F.when(~passes(F.expr(rule)), F.lit(column)) for column, rule in KEEP_IF[master].items()]
    return F.array_sort(F.array_compact(F.array(*names)))


def valid_rows(typed: DataFrame, master: str) -> DataFrame:
    return typed.filter(" AND ".join(f"({rule})" for rule in KEEP_IF[master].values()))


def latest_by_key(
    df: DataFrame, key: str, columns: Sequence[str], keep: Sequence[str] = (), every_version: bool = False
) -> DataFrame:
    """One row per ``key``: latest ``updated_at`` (null oldest), then the
    greatest output columns compared left to right as text (nulls first).

    Rows with a null key are expected to be filtered out by the caller.
    ``keep`` carries extra columns (lineage) that do not take part in the
    tie-break.  With ``every_version`` there is one row per ``key`` and
    ``updated_at``.
    """
    keys = [key, "updated_at"] if every_version else [key]
    order = [F.col("updated_at"), *text_order(columns)]
    payload = [c for c in columns if c not in keys] + [c for c in keep if c not in columns]
    picked = pick_one(df, keys, order, keep=payload)
    return picked.select(*columns, *[c for c in keep if c not in columns])


def _stamps(raw: DataFrame) -> list[Column]:
    return [
        iso_timestamp(trim_spaces("created_at")).alias("created_at"),
        iso_timestamp(trim_spaces("updated_at")).alias("updated_at"),
    ]


def _keep_cols(raw: DataFrame, keep: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in keep if c in raw.columns]


def typed_suppliers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Suppliers with trimmed text and typed columns, invalid rows included."""
    return raw.select(
        trim_spaces("supplier_id").alias("supplier_id"),
        trim_spaces("supplier_name").alias("supplier_name"),
        trim_spaces("country").alias("country"),
        trim_spaces("region").alias("region"),
        F.lower(trim_spaces("supplier_type")).alias("supplier_type"),
        F.col("lead_time_days").try_cast("int").alias("lead_time_days"),
        F.col("reliability_score").try_cast("double").alias("reliability_score"),
        F.col("quality_score").try_cast("double").alias("quality_score"),
        F.col("contract_start_date").try_cast("date").alias("contract_start_date"),
        F.col("contract_end_date").try_cast("date").alias("contract_end_date"),
        F.col("preferred_supplier_flag").try_cast("boolean").alias("preferred_supplier_flag"),
        *_stamps(raw),
        *_keep_cols(raw, keep),
    )


def clean_suppliers(raw: DataFrame, keep: Sequence[str] = (), bands: MasterBands = BANDS, every_version: bool = False) -> DataFrame:
    """Typed suppliers with a reliability band, one row per ``supplier_id``."""
    valid = valid_rows(typed_suppliers(raw, keep), "suppliers")
    banded = valid.withColumn(
        "supplier_risk_band",
        ladder(
            (F.col("reliability_score") < bands.supplier_high_below, "high"),
            (F.col("reliability_score") < bands.supplier_medium_below, "medium"),
            otherwise="low",
        ),
    )
    columns = [
        "supplier_id", "supplier_name", "country", "region", "supplier_type", "lead_time_days",
        "reliability_score", "quality_score", "contract_start_date", "contract_end_date",
        "preferred_supplier_flag", "created_at", "updated_at", "supplier_risk_band",
    ]
    return latest_by_key(banded, "supplier_id", columns, keep, every_version)


def typed_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Products with trimmed text and typed columns, invalid rows included."""
    return raw.select(
        trim_spaces("product_id").alias("product_id"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("category").alias("category"),
        trim_spaces("sub_category").alias("sub_category"),
        trim_spaces("brand").alias("brand"),
        F.col("unit_price").try_cast("double").alias("unit_price"),
        F.col("unit_cost").try_cast("double").alias("unit_cost"),
        trim_spaces("supplier_id").alias("supplier_id"),
        F.col("weight_kg").try_cast("double").alias("weight_kg"),
        F.col("volume_m3").try_cast("double").alias("volume_m3"),
        F.col("active_flag").try_cast("boolean").alias("active_flag"),
        *_stamps(raw),
        *_keep_cols(raw, keep),
    )


def clean_products(raw: DataFrame, keep: Sequence[str] = (), every_version: bool = False) -> DataFrame:
    """Typed products with margins, one row per ``product_id``.

    Unknown suppliers are kept; NaN prices pass the sign checks because
    Spark orders NaN above every number.
    """
    valid = valid_rows(typed_products(raw, keep), "products")
    margin = F.col("unit_price") - F.col("unit_cost")
    derived = valid.withColumn("gross_margin", margin).withColumn(
        "gross_margin_pct",
        F.when(F.col("unit_price") > 0, margin / F.col("unit_price")).otherwise(F.lit(0.0)),
    )
    columns = [
        "product_id", "product_name", "category", "sub_category", "brand", "unit_price", "unit_cost",
        "supplier_id", "weight_kg", "volume_m3", "active_flag", "created_at", "updated_at",
        "gross_margin", "gross_margin_pct",
    ]
    return latest_by_key(derived, "product_id", columns, keep, every_version)


def typed_warehouses(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Warehouses with trimmed text and typed columns, invalid rows included."""
    return raw.select(
        trim_spaces("warehouse_id").alias("warehouse_id"),
        trim_spaces("warehouse_name").alias("warehouse_name"),
        trim_spaces("country").alias("country"),
        trim_spaces("city").alias("city"),
        trim_spaces("region").alias("region"),
        F.col("capacity_units").try_cast("int").alias("capacity_units"),
        F.col("current_utilization_pct").try_cast("double").alias("current_utilization_pct"),
        *_stamps(raw),
        *_keep_cols(raw, keep),
    )


def clean_warehouses(raw: DataFrame, keep: Sequence[str] = (), bands: MasterBands = BANDS, every_version: bool = False) -> DataFrame:
    """Typed warehouses with a utilisation band, one row per ``warehouse_id``."""
    valid = valid_rows(typed_warehouses(raw, keep), "warehouses")
    banded = valid.withColumn(
        "utilization_band",
        ladder(
            (F.col("current_utilization_pct") >= bands.utilization_high_from, "high"),
            (F.col("current_utilization_pct") >= bands.utilization_medium_from, "medium"),
            otherwise="low",
        ),
    )
    columns = [
        "warehouse_id", "warehouse_name", "country", "city", "region", "capacity_units",
        "current_utilization_pct", "created_at", "updated_at", "utilization_band",
    ]
    return latest_by_key(banded, "warehouse_id", columns, keep, every_version)


def typed_stores(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stores with trimmed text and typed columns, invalid rows included."""
    return raw.select(
        trim_spaces("store_id").alias("store_id"),
        trim_spaces("store_name").alias("store_name"),
        trim_spaces("country").alias("country"),
        trim_spaces("city").alias("city"),
        trim_spaces("region").alias("region"),
        F.lower(trim_spaces("store_type")).alias("store_type"),
        F.col("size_sq_m").try_cast("int").alias("size_sq_m"),
        trim_spaces("warehouse_id").alias("warehouse_id"),
        *_stamps(raw),
        *_keep_cols(raw, keep),
    )


def clean_stores(raw: DataFrame, keep: Sequence[str] = (), bands: MasterBands = BANDS, every_version: bool = False) -> DataFrame:
    """Typed stores with a size band, one row per ``store_id``; unknown warehouses kept."""
    valid = valid_rows(typed_stores(raw, keep), "stores")
    banded = valid.withColumn(
        "store_size_band",
        ladder(
            (F.col("size_sq_m") >= bands.store_large_from, "large"),
            (F.col("size_sq_m") >= bands.store_medium_from, "medium"),
            otherwise="small",
        ),
    )
    columns = [
        "store_id", "store_name", "country", "city", "region", "store_type", "size_sq_m",
        "warehouse_id", "created_at", "updated_at", "store_size_band",
    ]
    return latest_by_key(banded, "store_id", columns, keep, every_version)


def typed_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Customers with trimmed text and typed columns, invalid rows included."""
    return raw.select(
        trim_spaces("customer_id").alias("customer_id"),
        trim_spaces("customer_name").alias("customer_name"),
        trim_spaces("country").alias("country"),
        trim_spaces("city").alias("city"),
        F.lower(trim_spaces("customer_segment")).alias("customer_segment"),
        F.lower(trim_spaces("loyalty_tier")).alias("loyalty_tier"),
        F.col("signup_date").try_cast("date").alias("signup_date"),
        *_stamps(raw),
        *_keep_cols(raw, keep),
    )


def clean_customers(raw: DataFrame, keep: Sequence[str] = (), every_version: bool = False) -> DataFrame:
    """Typed customers with a loyalty rank, one row per ``customer_id``."""
    valid = valid_rows(typed_customers(raw, keep), "customers")
    tier = F.col("loyalty_tier")
    ranked = valid.withColumn(
        "loyalty_rank",
        ladder(*[(tier == t, i + 1) for i, t in enumerate(LOYALTY_TIERS)], otherwise=0).cast("int"),
    )
    columns = [
        "customer_id", "customer_name", "country", "city", "customer_segment", "loyalty_tier",
        "signup_date", "created_at", "updated_at", "loyalty_rank",
    ]
    return latest_by_key(ranked, "customer_id", columns, keep, every_version)


TYPED = {
    "suppliers": typed_suppliers, "products": typed_products, "warehouses": typed_warehouses,
    "stores": typed_stores, "customers": typed_customers,
}


def rejected_rows(raw: DataFrame, master: str) -> DataFrame:
    """The raw rows that cleaning drops as invalid, unchanged, with the clean ``entity_id`` and ``failed_columns``.

    A valid row that only loses to another version of its id is not among them.
    """
    typed = TYPED[master](raw.select("*", F.struct("*").alias("__raw")), keep=["__raw"])
    judged = typed.select("__raw.*", F.col(next(iter(KEEP_IF[master]))).alias("entity_id"), failed_columns(master).alias("failed_columns"))
    return judged.filter(F.size("failed_columns") > 0)
