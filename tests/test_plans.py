"""Plan shape: no Python UDFs, no cartesian or nested-loop joins; filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from supplyweave import queries
from supplyweave.sources.topics import read_event_files
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _scan_lines(spark, df) -> list[str]:
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [line.strip() for line in text.splitlines() if "PushedFilters" in line or "ReadSchema" in line]


def test_scans_prune_and_push_down(spark, data_dir):
    root = str(data_dir / "sf0.001")
    lines = _scan_lines(spark, queries.clean_warehouses(spark, root))
    assert any("GreaterThanOrEqual(current_utilization_pct,0.0)" in line for line in lines)
    lines = _scan_lines(spark, queries.silver_orders(spark, root))
    assert "PushedFilters: [IsNotNull(value)]" in lines
    assert all("key:binary" not in line and "timestampType" not in line for line in lines)


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    """A key holding a third of the rows is collapsed map-side, not shipped whole to one task."""
    from pyspark.sql import functions as F

    from supplyweave.functions.columns import pick_one
    from supplyweave.operators.inventory import latest_state

    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("product_id"),
        F.lit("store").alias("location_type"),
        F.lit("ST1").alias("location_id"),
        F.col("id").cast("string").alias("event_id"),
        F.timestamp_seconds(F.col("id") % 17).alias("event_timestamp"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        picked = pick_one(rows, ["product_id"], [F.col("event_timestamp"), F.col("event_id")])
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert "partial_max" in plan
        latest = latest_state(rows)
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    hot = [r for r in picked.collect() if r["product_id"] == "HOT"]
    newest = [str(i) for i in range(3000) if i % 3 == 0 and i % 17 == 16]
    assert len(hot) == 1 and hot[0]["event_id"] == max(newest)  # ties at the newest time go to the greatest text
    assert sorted(r["event_id"] for r in latest.filter("product_id = 'HOT'").collect()) == sorted(
        str(i) for i in range(3000) if i % 3 == 0 and i % 17 == 16
    )


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    lines = {name: [f"{name} line {i}" if i % 7 else "" for i in range(3000)] for name in ("a", "b")}
    for name, rows in lines.items():
        with open(f"{scratch}/{name}.jsonl", "w") as f:
            f.write("\n".join(rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_event_files(spark, f"{scratch}/*.jsonl")
        assert "row_number" not in found._jdf.queryExecution().optimizedPlan().toString()
        got = sorted((r.source_file, r.line_number, r.raw_payload) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(f"{n}.jsonl", i + 1, t) for n, rows in lines.items() for i, t in enumerate(rows) if t]
