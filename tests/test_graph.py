"""Graph: edges need both endpoints, the merge is idempotent, limited paths equal the full answer's top rows."""

from __future__ import annotations

import os

import pytest

from supplyweave.operators import graph as gr
from supplyweave.operators import graph_queries as gq
from supplyweave.plans.graph import build_graph
from supplyweave.plans.lake import Lake
from supplyweave.sources.tables import read_if_stored

from .conftest import rows_of


@pytest.fixture(scope="module")
def graph(spark, data_dir):
    g = build_graph(Lake(spark, str(data_dir / "sf0.001")))
    frames = {name: getattr(g, name).cache() for name in gr.TABLE_KEYS}
    return gr.SupplyGraph(**frames)


def test_edges_need_both_endpoints(spark):
    sup = spark.createDataFrame([("S1",)], "supplier_id string")
    prod = spark.createDataFrame([("P1",), ("P2",)], "product_id string")
    dep = spark.createDataFrame(
        [("S1", "P1", "low", 1, 1.0, "healthy"), ("S9", "P2", "low", 1, 1.0, "healthy"), (None, "P1", "low", 1, 1.0, "x")],
        "supplier_id string, product_id string, dependency_risk_band string, total_units_sold bigint, "
        "total_revenue double, primary_risk_reason string",
    )
    edges = gr.supplies_edges(dep, sup, prod).collect()
    assert [(r["supplier_id"], r["product_id"]) for r in edges] == [("S1", "P1")]


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    update = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    once = gr.upsert(stored, update, ["k"])
    assert rows_of(once) == [("a", 1), ("b", None), ("c", 3)]
    assert rows_of(gr.upsert(once, update, ["k"])) == rows_of(once)
    assert rows_of(gr.upsert(once, update.limit(0), ["k"])) == rows_of(once)


def test_node_and_edge_keys_unique(graph):
    for row in gr.key_violations(graph.nodes()).collect():
        assert not row["violated"], row
    for name, keys in gr.TABLE_KEYS.items():
        df = getattr(graph, name)
        assert df.count() == df.select(*keys).distinct().count(), name
        assert df.filter(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0, name


def test_limited_risk_paths_equal_full_top(graph):
    full = gq.risk_paths(graph, limit=None).collect()
    assert gq.risk_paths(graph, limit=25).collect() == full[:25]
    risky_full = gq.risk_paths(graph, limit=None, risky_only=True).collect()
    assert gq.risk_paths(graph, limit=7, risky_only=True).collect() == risky_full[:7]


def test_supplier_delay_reach_brute_force(graph):
    supplies = {(r["supplier_id"], r["product_id"]) for r in graph.supplies.collect()}
    stocks = {(r["store_id"], r["product_id"]) for r in graph.stocks.collect()}
    delayed = {r["shipment_id"] for r in graph.shipments.filter("is_delayed").collect()}
    moves = [(r["shipment_id"], r["product_id"]) for r in graph.moves.collect()]
    per_product = {}
    for s, p in moves:
        if s in delayed:
            per_product[p] = per_product.get(p, 0) + 1
    expected = {}
    for sup, p in supplies:
        for st, p2 in stocks:
            if p == p2 and per_product.get(p):
                n, k = expected.get((sup, st), (0, 0))
                expected[(sup, st)] = (n + per_product[p], k + 1)
    got = {(r["supplier_id"], r["store_id"]): (r["delayed_shipment_count"], r["affected_product_count"])
           for r in gq.supplier_delay_reach(graph).collect()}
    assert got == expected


def test_delayed_shipments_hide_calm_warehouses(graph):
    rows = gq.delayed_shipments(graph, limit=None).collect()
    ships = {r["shipment_id"]: r for r in graph.shipments.collect()}
    for r in rows:
        s = ships[r["shipment_id"]]
        risky = bool(s["is_delayed"]) or (s["impact_band"] or "").lower() in ("high", "critical")
        if not risky:
            assert r["destination_warehouse_id"] is None
    risky_only = gq.delayed_shipments(graph, limit=None, risky_only=True).count()
    assert risky_only <= len(rows)


def test_readiness_and_counts_shape(graph):
    report = gq.readiness(graph).collect()
    assert len(report) == 17 and {r["pipeline_layer"] for r in report} == {"graph"}
    assert {r["label"] for r in gq.node_counts(graph).collect()} == set(gr.NODE_LABELS)
    assert {r["edge_type"] for r in gq.edge_counts(graph).collect()} == set(gr.EDGE_TYPES)


def test_merge_into_older_stored_graph(spark, scratch):
    from supplyweave.plans.graph import merge_graph

    old_products = spark.createDataFrame([("P1", "old"), ("P9", "kept")], "product_id string, product_name string")
    old_products.write.parquet(f"{scratch}/v1/products")
    new_products = spark.createDataFrame([("P1", "new", 5.0)], "product_id string, product_name string, unit_price double")
    frames = {name: None for name in gr.TABLE_KEYS}
    frames["products"] = new_products
    merged = merge_graph(spark, gr.SupplyGraph(**frames), f"{scratch}/v1", f"{scratch}/v2")
    assert sorted(merged.products.collect()) == [("P1", "new", 5.0), ("P9", "kept", None)]


def test_merge_stops_when_the_stored_graph_cannot_be_read(spark, scratch):
    path = f"{scratch}/suppliers"
    assert read_if_stored(spark, path) is None
    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "w") as file:  # deliberately not a Parquet file
        file.write("broken")
    with pytest.raises(Exception):
        read_if_stored(spark, path).count()


def test_merge_works_out_updates_once(spark, scratch):
    from supplyweave.plans.graph import merge_tables

    worked = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked.add(batch.num_rows)
            yield batch

    spark.createDataFrame([(1, "old"), (9, "old")], "k long, v string").write.parquet(f"{scratch}/stored/things")
    updates = spark.createDataFrame([(1, "new"), (2, "new")], "k long, v string").mapInArrow(count, "k long, v string")
    merged = merge_tables(spark, {"things": updates}, {"things": ["k"]}, f"{scratch}/stored", f"{scratch}/merged")["things"]
    assert rows_of(merged) == [(1, "new"), (2, "new"), (9, "old")]
    assert worked.value == 2
