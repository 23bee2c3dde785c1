"""Supplier views: weighted risk score, and each product's supplier dependency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.functions.columns import ladder
from supplyweave.operators.inventory import gold_stamp


@dataclass(frozen=True)
class RiskWeights:
    """Weights and thresholds of the computed supplier risk score."""

    on_time: float = 0.30
    defect: float = 0.25
    delay: float = 0.20
    reliability: float = 0.15
    quality: float = 0.10
    delay_cap_days: float = 15.0
    high_from: float = 0.60
    medium_from: float = 0.30


WEIGHTS = RiskWeights()


def product_sales(items: DataFrame) -> DataFrame:
    """Units, revenue, line count and latest order time per product (partial aggregate)."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_line_count"),
        F.max("event_timestamp").alias("latest_order_event_timestamp"),
    )


def risk_score(weights: RiskWeights = WEIGHTS) -> Column:
    """Weighted score; any null input gives a null score (the cap is a CASE, not ``least``)."""
    ratio = F.col("avg_delay_days") / F.lit(weights.delay_cap_days)
    capped = F.when(ratio > 1, F.lit(1.0)).otherwise(ratio)
    return (
        F.lit(weights.on_time) * (1 - F.col("avg_on_time_delivery_rate"))
        + F.lit(weights.defect) * F.col("avg_defect_rate")
        + F.lit(weights.delay) * capped
        + F.lit(weights.reliability) * (1 - F.col("reliability_score"))
        + F.lit(weights.quality) * (1 - F.col("quality_score"))
    )


def supplier_risk_score(
    performance: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    items: DataFrame,
    as_of: Column | None = None,
    weights: RiskWeights = WEIGHTS,
) -> DataFrame:
    """One row per supplier with performance events: means, sums, master data, sales, score."""
    perf = performance.groupBy("supplier_id").agg(
        F.avg("on_time_delivery_rate").alias("avg_on_time_delivery_rate"),
        F.avg("defect_rate").alias("avg_defect_rate"),
        F.avg("avg_delay_days").alias("avg_delay_days"),
        F.avg("risk_score").alias("avg_source_risk_score"),
        F.sum("fulfilled_quantity").cast("bigint").alias("total_fulfilled_quantity"),
        F.sum("rejected_quantity").cast("bigint").alias("total_rejected_quantity"),
        F.count(F.lit(1)).alias("performance_observation_count"),
        F.max("event_timestamp").alias("latest_performance_event_timestamp"),
    )
    master = suppliers.select(
        "supplier_id", "supplier_name", "country", "region", "supplier_type", "lead_time_days",
        "reliability_score", "quality_score", "preferred_supplier_flag", "supplier_risk_band",
    )
    product_count = products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("product_count"))
    # Aggregate lines per product first, then roll products up to their supplier.
    sales = (
        product_sales(items)
        .join(products.select("product_id", "supplier_id"), "product_id")
        .groupBy("supplier_id")
        .agg(
            F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("order_line_count").cast("bigint").alias("order_line_count"),
        )
    )
    joined = (
        perf.join(master, "supplier_id", "left")
        .join(product_count, "supplier_id", "left")
        .join(sales, "supplier_id", "left")
        .withColumn("computed_supplier_risk_score", risk_score(weights))
    )
    score = F.col("computed_supplier_risk_score")
    return joined.select(
        "supplier_id", "avg_on_time_delivery_rate", "avg_defect_rate", "avg_delay_days", "avg_source_risk_score",
        "total_fulfilled_quantity", "total_rejected_quantity", "performance_observation_count",
        "latest_performance_event_timestamp", "supplier_name", "country", "region", "supplier_type",
        "lead_time_days", "reliability_score", "quality_score", "preferred_supplier_flag", "supplier_risk_band",
        "product_count", "total_units_sold", "total_revenue", "order_line_count", "computed_supplier_risk_score",
        ladder((score >= weights.high_from, "high"), (score >= weights.medium_from, "medium"), otherwise="low").alias(
            "risk_band"
        ),
        ladder(
            (F.col("avg_on_time_delivery_rate") < 0.80, "poor_on_time_delivery"),
            (F.col("avg_defect_rate") > 0.05, "high_defect_rate"),
            (F.col("avg_delay_days") > 5, "high_average_delay"),
            (F.col("reliability_score") < 0.80, "low_supplier_reliability"),
            (F.col("quality_score") < 0.80, "low_quality_score"),
            otherwise="healthy",
        ).alias("primary_risk_reason"),
        gold_stamp(as_of),
    )


def supplier_product_dependency(
    products: DataFrame,
    suppliers: DataFrame,
    items: DataFrame,
    risk: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    """One row per product: its sales, its supplier and that supplier's computed risk."""
    sup = suppliers.select(
        "supplier_id", "supplier_name",
        F.col("country").alias("supplier_country"),
        F.col("region").alias("supplier_region"),
        "supplier_type", "preferred_supplier_flag",
    )
    rsk = risk.select("supplier_id", "computed_supplier_risk_score", "risk_band", "primary_risk_reason")
    joined = (
        products.join(sup, "supplier_id", "left")
        .join(product_sales(items), "product_id", "left")
        .join(rsk, "supplier_id", "left")
    )
    band = F.col("risk_band")
    return joined.select(
        "product_id", "product_name", "category", "sub_category", "brand", "supplier_id", "active_flag",
        "unit_price", "unit_cost", "gross_margin", "gross_margin_pct", "supplier_name", "supplier_country",
        "supplier_region", "supplier_type", "preferred_supplier_flag", "total_units_sold", "total_revenue",
        "order_line_count", "latest_order_event_timestamp", "computed_supplier_risk_score", "risk_band",
        "primary_risk_reason",
        ladder(
            ((band == "high") & (F.col("total_revenue") > 0), "critical"),
            (band == "high", "high"),
            (band == "medium", "medium"),
            otherwise="low",
        ).alias("dependency_risk_band"),
        gold_stamp(as_of),
    )
