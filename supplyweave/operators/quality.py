"""Declarative data-quality rules, evaluated in as few passes as possible.

A suite is a list of :class:`Rule` values.  :func:`run_checks` evaluates all
row rules of one table in a single aggregate (one ``count_if`` per rule), and
only key-uniqueness and reference rules take an extra grouped or anti-join
pass each.  The report has one row per rule; :func:`enforce` raises after the
report has been saved if any critical rule failed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "run_id", "rule_name", "table_name", "rule_type", "severity", "status", "failed_count", "total_count",
    "description", "environment", "pipeline_layer", "validated_at",
]


@dataclass(frozen=True)
class Rule:
    """One check of one table.

    ``kind`` selects the evaluation: ``exists``, ``min_rows``, ``not_null``,
    ``unique``, ``equals``, ``in_range``, ``non_negative``, ``one_of``,
    ``references``.  ``params`` holds the kind's arguments.
    """

    table: str
    kind: str
    columns: tuple[str, ...] = ()
    params: dict = field(default_factory=dict, hash=False, compare=False)
    severity: str = "critical"
    name: str | None = None

    @property
    def rule_type(self) -> str:
        if self.kind == "references" and self.params.get("when"):
            return "conditional_referential_integrity"
        return {
            "exists": "table_exists", "min_rows": "row_count", "not_null": "not_null", "unique": "unique_key",
            "equals": "expected_value", "in_range": "numeric_range", "non_negative": "non_negative",
            "one_of": "allowed_values", "references": "referential_integrity",
        }[self.kind]

    @property
    def rule_name(self) -> str:
        if self.name:
            return self.name
        t, cols, p = self.table, self.columns, self.params
        if self.kind == "exists":
            return f"{t}.exists"
        if self.kind == "min_rows":
            return f"{t}.row_count.minimum_{p.get('n', 1)}"
        key = "_".join(cols)
        if self.kind == "unique":
            return f"{t}.{key}.unique"
        if self.kind == "equals":
            return f"{t}.{key}.equals_{p['value']}"
        if self.kind == "in_range":
            return f"{t}.{key}.between_{p['lo']}_{p['hi']}"
        if self.kind == "references":
            when = p.get("when")
            cond = f".when_{when[0]}_{when[1]}" if when else ""
            return f"{t}.{key}{cond}.references.{p['parent']}.{p['key']}"
        suffix = {"not_null": "not_null", "non_negative": "non_negative", "one_of": "allowed_values"}[self.kind]
        return f"{t}.{key}.{suffix}"

    @property
    def description(self) -> str:
        c = ", ".join(self.columns)
        p = self.params
        return {
            "exists": "Table must exist.",
            "min_rows": f"Table must contain at least {p.get('n', 1)} rows.",
            "not_null": f"Column {c} must not be null.",
            "unique": f"Key ({c}) must be unique.",
            "equals": f"Column {c} must equal {p.get('value')}.",
            "in_range": f"Column {c} must be between {p.get('lo')} and {p.get('hi')}.",
            "non_negative": f"Column {c} must not be negative.",
            "one_of": f"Column {c} must be one of {p.get('values')}.",
            "references": f"Column {c} must reference {p.get('parent')}.{p.get('key')}.",
        }[self.kind]


# Rule constructors (Q-style helpers) -----------------------------------------------------
def exists(table: str) -> Rule:
    return Rule(table, "exists")


def min_rows(table: str, n: int = 1, total: str = "rows") -> Rule:
    return Rule(table, "min_rows", params={"n": n, "total": total})


def not_null(table: str, column: str) -> Rule:
    return Rule(table, "not_null", (column,))


def unique(table: str, *columns: str, name: str | None = None) -> Rule:
    return Rule(table, "unique", tuple(columns), name=name)


def equals(table: str, column: str, value: str) -> Rule:
    return Rule(table, "equals", (column,), {"value": value})


def in_range(table: str, column: str, lo: float, hi: float) -> Rule:
    return Rule(table, "in_range", (column,), {"lo": lo, "hi": hi})


def non_negative(table: str, column: str, allow_null: bool = False) -> Rule:
    return Rule(table, "non_negative", (column,), {"allow_null": allow_null})


def one_of(table: str, column: str, values: Sequence[str]) -> Rule:
    return Rule(table, "one_of", (column,), {"values": list(values)})


def references(table: str, column: str, parent: str, key: str, when: tuple[str, str] | None = None) -> Rule:
    return Rule(table, "references", (column,), {"parent": parent, "key": key, "when": when})


# Evaluation ----------------------------------------------------------------------------
def _row_failure(rule: Rule) -> Column:
    c = F.col(rule.columns[0]) if rule.columns else None
    p = rule.params
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "equals":
        return ~F.coalesce(c == F.lit(p["value"]), F.lit(False))
    if rule.kind == "in_range":
        return ~F.coalesce(c.between(p["lo"], p["hi"]), F.lit(False))
    if rule.kind == "non_negative":
        if p.get("allow_null"):
            return F.coalesce(c < 0, F.lit(False))
        return ~F.coalesce(c >= 0, F.lit(False))
    if rule.kind == "one_of":
        return ~F.coalesce(c.isin(*p["values"]), F.lit(False))
    raise ValueError(rule.kind)


ROW_KINDS = {"not_null", "equals", "in_range", "non_negative", "one_of"}


def _counts(failed: Column, total: Column) -> Column:
    return F.struct(failed.cast("bigint").alias("failed_count"), total.cast("bigint").alias("total_count"))


def evaluate_table(name: str, df: DataFrame, rules: Sequence[Rule], tables: dict[str, DataFrame | None]) -> DataFrame:
    """(rule_name, failed_count, total_count) for one existing table.

    All row rules and the row count come from one aggregate; each unique or
    reference rule adds one grouped or anti-join aggregate.
    """
    row_rules = [r for r in rules if r.kind in ROW_KINDS or r.kind in ("min_rows", "exists")]
    total = F.count(F.lit(1))
    aggs = []
    for i, r in enumerate(row_rules):
        if r.kind == "exists":
            aggs.append(_counts(F.lit(0), F.lit(1)).alias(f"r{i}"))
        elif r.kind == "min_rows":
            short = total < F.lit(r.params.get("n", 1))
            tot = F.when(short & (total == 0), F.lit(1)).otherwise(total) if r.params.get("total") == "one_if_empty" else total
            aggs.append(_counts(F.when(short, 1).otherwise(0), tot).alias(f"r{i}"))
        else:
            aggs.append(_counts(F.count_if(_row_failure(r)), total).alias(f"r{i}"))
    parts: list[DataFrame] = []
    if aggs:
        one = df.agg(*aggs)
        names = F.array(
            *[F.struct(F.lit(r.rule_name).alias("rule_name"), F.col(f"r{i}.failed_count").alias("failed_count"),
                       F.col(f"r{i}.total_count").alias("total_count")) for i, r in enumerate(row_rules)]
        )
        parts.append(one.select(F.inline(names)))
    for r in rules:
        if r.kind == "unique":
            cols = list(r.columns)
            groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
            parts.append(
                groups.agg(
                    F.count_if(F.col("__n") > 1).cast("bigint").alias("failed_count"),
                    F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_count"),
                ).select(F.lit(r.rule_name).alias("rule_name"), "failed_count", "total_count")
            )
        elif r.kind == "references":
            parts.append(_reference_counts(r, df, tables))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reference_counts(r: Rule, child: DataFrame, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Non-null child rows with no parent; the total counts every (filtered) child row."""
    col = r.columns[0]
    when = r.params.get("when")
    rows = child.filter(F.col(when[0]) == F.lit(when[1])) if when else child
    parent = tables.get(r.params["parent"])
    keys = rows.select(F.col(col).alias("__k"))
    if parent is None:
        hits = keys.withColumn("__hit", F.lit(None).cast("boolean"))
    else:
        parent_keys = parent.select(F.col(r.params["key"]).alias("__k")).distinct().withColumn("__hit", F.lit(True))
        hits = keys.join(parent_keys, "__k", "left")
    return hits.agg(
        F.count_if(F.col("__k").isNotNull() & F.col("__hit").isNull()).cast("bigint").alias("failed_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
    ).select(F.lit(r.rule_name).alias("rule_name"), "failed_count", "total_count")


def run_checks(
    spark: SparkSession,
    tables: dict[str, DataFrame | None],
    rules: Sequence[Rule],
    layer: str,
    run_id: str = "manual",
    environment: str = "dev",
    validated_at: Column | None = None,
) -> DataFrame:
    """The quality report: one row per rule, sorted by status, severity, table and rule.

    A table mapped to ``None`` is missing: it gets only its ``exists`` rule
    (failed), and its other rules are skipped.
    """
    meta = {r.rule_name: r for r in rules}
    parts: list[DataFrame] = []
    missing: list[Rule] = []
    for name in dict.fromkeys(r.table for r in rules):
        table_rules = [r for r in rules if r.table == name]
        df = tables.get(name)
        if df is None:
            missing += [r for r in table_rules if r.kind == "exists"]
            continue
        parts.append(evaluate_table(name, df, table_rules, tables))
    if missing:
        parts.append(
            spark.createDataFrame(
                [(r.rule_name, 1, 1) for r in missing], "rule_name string, failed_count bigint, total_count bigint"
            )
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    info = spark.createDataFrame(
        [(r.rule_name, r.table, r.rule_type, r.severity, r.description) for r in meta.values()],
        "rule_name string, table_name string, rule_type string, severity string, description string",
    )
    stamp = validated_at if validated_at is not None else F.current_timestamp()
    report = counts.join(F.broadcast(info), "rule_name").select(
        F.lit(run_id).alias("run_id"), "rule_name", "table_name", "rule_type", "severity",
        F.when(F.col("failed_count") == 0, "PASS").otherwise("FAIL").alias("status"),
        "failed_count", "total_count", "description", F.lit(environment).alias("environment"),
        F.lit(layer).alias("pipeline_layer"), stamp.alias("validated_at"),
    )
    return report.orderBy("status", "severity", "table_name", "rule_name")


class QualityError(RuntimeError):
    """Raised when a saved quality report holds critical failures."""


def enforce(report: DataFrame) -> int:
    """Raise listing every critical failure; return the number of warnings otherwise.

    Only the failed rows (a handful, one per rule) are brought to the driver.
    """
    failed = report.filter(F.col("status") == "FAIL").select("rule_name", "severity", "failed_count", "total_count")
    rows = failed.collect()
    critical = [r for r in rows if r["severity"] == "critical"]
    if critical:
        lines = [f"{r['rule_name']}: {r['failed_count']} of {r['total_count']}" for r in critical]
        raise QualityError("Critical data-quality failures:\n" + "\n".join(lines))
    return len(rows)


# Suites ---------------------------------------------------------------------------------
BRONZE_TABLES = {
    "orders_events_raw": "order_created",
    "inventory_events_raw": "inventory_updated",
    "shipment_events_raw": "shipment_created",
    "supplier_performance_events_raw": "supplier_performance",
}


def bronze_suite() -> list[Rule]:
    """40 checks: per bronze table, exists, not empty, 6 not-null columns, event type, unique position."""
    rules: list[Rule] = []
    for t, etype in BRONZE_TABLES.items():
        rules += [exists(t), min_rows(t, 1, total="one_if_empty")]
        for c in ("raw_payload", "eventhub_name", "eventhub_partition", "eventhub_offset",
                  "eventhub_enqueued_timestamp", "_ingestion_timestamp"):
            rules.append(not_null(t, c))
        rules.append(equals(t, "_event_type", etype))
        rules.append(unique(t, "eventhub_name", "eventhub_partition", "eventhub_offset",
                            name=f"{t}.eventhub_position.unique"))
    return rules


def master_suite() -> list[Rule]:
    """27 checks on the five clean masters."""
    ids = {"suppliers": "supplier_id", "products": "product_id", "warehouses": "warehouse_id",
           "stores": "store_id", "customers": "customer_id"}
    rules = [min_rows(t) for t in ids]
    for t, k in ids.items():
        rules += [not_null(t, k), unique(t, k)]
    rules += [
        in_range("suppliers", "reliability_score", 0, 1),
        in_range("suppliers", "quality_score", 0, 1),
        in_range("warehouses", "current_utilization_pct", 0, 1),
    ]
    for t, c in (("suppliers", "lead_time_days"), ("products", "unit_price"), ("products", "unit_cost"),
                 ("products", "weight_kg"), ("products", "volume_m3"), ("warehouses", "capacity_units"),
                 ("stores", "size_sq_m")):
        rules.append(non_negative(t, c))
    rules += [
        references("products", "supplier_id", "suppliers", "supplier_id"),
        references("stores", "warehouse_id", "warehouses", "warehouse_id"),
    ]
    return rules


SILVER_EVENT_TABLES = ("orders", "order_items", "inventory_movements", "shipments", "supplier_performance")


def event_suite() -> list[Rule]:
    """58 checks on the five silver event tables."""
    rules: list[Rule] = []
    for t in SILVER_EVENT_TABLES:
        rules += [exists(t), min_rows(t)]
    keys = {
        "orders": (["event_id", "order_id"], ["event_id"]),
        "order_items": (["event_id", "order_id", "order_item_id"], ["event_id", "order_item_id"]),
        "inventory_movements": (["event_id", "inventory_event_id"], ["event_id"]),
        "shipments": (["event_id", "shipment_id"], ["event_id"]),
        "supplier_performance": (["event_id", "performance_id"], ["event_id"]),
    }
    for t, (nn, key) in keys.items():
        rules += [not_null(t, c) for c in nn]
        rules.append(unique(t, *key))
    rules += [
        non_negative("orders", "order_total"),
        non_negative("order_items", "quantity"), non_negative("order_items", "unit_price"),
        non_negative("order_items", "line_total"),
        non_negative("inventory_movements", "stock_on_hand_after"),
        non_negative("inventory_movements", "reserved_stock_after"),
        non_negative("inventory_movements", "reorder_point"), non_negative("inventory_movements", "safety_stock"),
        one_of("inventory_movements", "location_type", ["warehouse", "store"]),
        non_negative("shipments", "quantity"), non_negative("shipments", "delay_days"),
        one_of("shipments", "shipment_status", ["created", "in_transit", "delivered", "delayed"]),
        one_of("shipments", "shipment_type", ["supplier_to_warehouse", "warehouse_to_store"]),
        in_range("supplier_performance", "on_time_delivery_rate", 0, 1),
        in_range("supplier_performance", "defect_rate", 0, 1),
        in_range("supplier_performance", "risk_score", 0, 1),
        non_negative("supplier_performance", "avg_delay_days"),
        non_negative("supplier_performance", "fulfilled_quantity"),
        non_negative("supplier_performance", "rejected_quantity"),
        references("orders", "customer_id", "customers", "customer_id"),
        references("orders", "store_id", "stores", "store_id"),
        references("order_items", "product_id", "products", "product_id"),
        references("inventory_movements", "product_id", "products", "product_id"),
        references("shipments", "product_id", "products", "product_id"),
        references("supplier_performance", "supplier_id", "suppliers", "supplier_id"),
        references("supplier_performance", "product_id", "products", "product_id"),
        references("inventory_movements", "location_id", "stores", "store_id", when=("location_type", "store")),
        references("inventory_movements", "location_id", "warehouses", "warehouse_id", when=("location_type", "warehouse")),
        references("shipments", "source_id", "suppliers", "supplier_id", when=("source_type", "supplier")),
        references("shipments", "source_id", "warehouses", "warehouse_id", when=("source_type", "warehouse")),
        references("shipments", "destination_id", "warehouses", "warehouse_id", when=("destination_type", "warehouse")),
        references("shipments", "destination_id", "stores", "store_id", when=("destination_type", "store")),
    ]
    return rules


GOLD_VIEWS = (
    "inventory_position", "stockout_risk", "supplier_risk_score", "supplier_product_dependency",
    "shipment_delay_impact", "product_demand_summary", "store_sales_summary", "customer_order_summary",
    "warehouse_store_replenishment_view", "entity_health",
)


def gold_suite() -> list[Rule]:
    """90 checks on the ten gold views; signs allow null in gold."""
    def nn(t: str, c: str) -> Rule:
        return non_negative(t, c, allow_null=True)

    rules: list[Rule] = []
    for t in GOLD_VIEWS:
        rules += [exists(t), min_rows(t)]
    ip, sr = "inventory_position", "stockout_risk"
    rules += [
        not_null(ip, "product_id"), not_null(ip, "location_type"), not_null(ip, "location_id"),
        one_of(ip, "location_type", ["store", "warehouse"]),
        one_of(ip, "inventory_status", ["critical", "reorder", "healthy"]),
        nn(ip, "stock_on_hand_after"), nn(ip, "reserved_stock_after"), nn(ip, "available_stock"),
        unique(ip, "product_id", "location_type", "location_id"),
        not_null(sr, "product_id"), not_null(sr, "location_type"), not_null(sr, "location_id"),
        one_of(sr, "stockout_risk_band", ["low", "medium", "high"]),
        one_of(sr, "recommended_action", ["monitor", "plan_replenishment", "urgent_replenishment"]),
        nn(sr, "replenishment_gap"),
        unique(sr, "product_id", "location_type", "location_id"),
    ]
    rs, dp, sd = "supplier_risk_score", "supplier_product_dependency", "shipment_delay_impact"
    rules += [
        not_null(rs, "supplier_id"), unique(rs, "supplier_id"),
        in_range(rs, "computed_supplier_risk_score", 0, 1),
        one_of(rs, "risk_band", ["low", "medium", "high"]),
        nn(rs, "total_fulfilled_quantity"), nn(rs, "total_rejected_quantity"),
        not_null(dp, "product_id"), not_null(dp, "supplier_id"), unique(dp, "product_id"),
        one_of(dp, "dependency_risk_band", ["low", "medium", "high", "critical"]),
        nn(dp, "total_units_sold"), nn(dp, "total_revenue"),
        not_null(sd, "shipment_id"), not_null(sd, "product_id"), unique(sd, "shipment_id"),
        one_of(sd, "delay_severity", ["none", "minor", "moderate", "severe"]),
        one_of(sd, "impact_band", ["none", "low", "medium", "high", "critical"]),
        nn(sd, "delay_days"), nn(sd, "estimated_shipment_retail_value"), nn(sd, "estimated_shipment_cost_value"),
    ]
    pd, ss, co = "product_demand_summary", "store_sales_summary", "customer_order_summary"
    rules += [
        not_null(pd, "product_id"), unique(pd, "product_id"),
        one_of(pd, "demand_band", ["low", "medium", "high"]),
        nn(pd, "order_count"), nn(pd, "customer_count"), nn(pd, "total_quantity_sold"), nn(pd, "total_revenue"),
        not_null(ss, "store_id"), one_of(ss, "store_performance_band", ["low", "medium", "high"]),
        nn(ss, "order_count"), nn(ss, "customer_count"), nn(ss, "total_items_sold"), nn(ss, "total_revenue"),
        not_null(co, "customer_id"), unique(co, "customer_id"),
        one_of(co, "customer_value_band", ["low_value", "medium_value", "high_value"]),
        nn(co, "order_count"), nn(co, "total_items_purchased"), nn(co, "total_spend"),
    ]
    rp, eh = "warehouse_store_replenishment_view", "entity_health"
    rules += [
        not_null(rp, "store_id"), not_null(rp, "product_id"), not_null(rp, "serving_warehouse_id"),
        one_of(rp, "replenishment_priority", ["urgent", "planned", "monitor_delay", "normal"]),
        one_of(rp, "warehouse_action", [
            "rebalance_or_expedite_from_alternate_warehouse", "replenish_from_serving_warehouse",
            "schedule_replenishment", "track_inbound_shipment", "no_action",
        ]),
        nn(rp, "stock_on_hand_after"), nn(rp, "available_stock"), nn(rp, "replenishment_gap"),
        not_null(eh, "entity_type"), not_null(eh, "entity_id"), not_null(eh, "entity_name"),
        unique(eh, "entity_type", "entity_id"),
        one_of(eh, "entity_type", ["product", "supplier", "store", "warehouse"]),
        one_of(eh, "risk_band", ["low", "medium", "high"]),
        in_range(eh, "health_score", 0, 100),
    ]
    return rules
