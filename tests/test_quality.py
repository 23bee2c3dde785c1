"""Quality rules: exact failed counts on injected faults, suite sizes, enforcement."""

from __future__ import annotations

import pytest

from supplyweave.operators import quality as dq


def test_unique_and_reference_counts(spark):
    child = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", None), ("b", "y")], "k string, parent string")
    parent = spark.createDataFrame([("y",)], "id string")
    rules = [dq.unique("c", "k"), dq.references("c", "parent", "p", "id"), dq.not_null("c", "parent"),
             dq.min_rows("c"), dq.exists("c"), dq.exists("missing"), dq.not_null("missing", "z")]
    report = {r["rule_name"]: r for r in dq.run_checks(spark, {"c": child, "p": parent, "missing": None}, rules, "test").collect()}
    assert (report["c.k.unique"]["failed_count"], report["c.k.unique"]["total_count"]) == (1, 4)
    ref = report["c.parent.references.p.id"]
    assert (ref["failed_count"], ref["total_count"]) == (2, 4)
    assert report["c.parent.not_null"]["failed_count"] == 1
    assert report["missing.exists"]["status"] == "FAIL" and "missing.z.not_null" not in report
    with pytest.raises(dq.QualityError):
        dq.enforce(dq.run_checks(spark, {"c": child, "p": parent}, rules[:4], "test"))


def test_suite_sizes():
    assert (len(dq.bronze_suite()), len(dq.master_suite()), len(dq.event_suite()), len(dq.gold_suite())) == (40, 27, 58, 90)
    for suite in (dq.bronze_suite(), dq.master_suite(), dq.event_suite(), dq.gold_suite()):
        names = [r.rule_name for r in suite]
        assert len(names) == len(set(names))


def test_gold_signs_allow_null_silver_do_not(spark):
    df = spark.createDataFrame([(None,), (-1,), (2,)], "v int")
    rep = dq.run_checks(spark, {"t": df, "u": df}, [dq.non_negative("t", "v", allow_null=True), dq.non_negative("u", "v")], "x")
    got = {r["table_name"]: r["failed_count"] for r in rep.collect()}
    assert got == {"t": 1, "u": 2}


def _good(rule):
    return {"one_of": lambda: rule.params["values"][0], "equals": lambda: rule.params["value"],
            "in_range": lambda: float(rule.params["hi"]), "non_negative": lambda: 0.0}.get(rule.kind, lambda: None)()


def _faulty_tables(spark, suite):
    """Per table of a suite: a sound row twice, a row of wrong values and a row of nulls."""
    columns = {}
    for rule in suite:
        table = columns.setdefault(rule.table, {})
        for c in rule.columns:
            table[c] = table.get(c) or _good(rule)
        if rule.kind == "references":
            columns.setdefault(rule.params["parent"], {}).setdefault(rule.params["key"], None)
            if rule.params["when"]:
                table.setdefault(rule.params["when"][0], rule.params["when"][1])
    tables, rows = {}, {}
    for name, good in columns.items():
        number = {c: isinstance(v, float) for c, v in good.items()}
        sound = [v if v is not None else "k" for v in good.values()]
        wrong = [-1.0 if number[c] else "wrong" for c in good]
        rows[name] = [dict(zip(good, r)) for r in (sound, sound, wrong, [None] * len(good))] if good else []
        schema = ", ".join(f"{c} {'double' if number[c] else 'string'}" for c in good)
        tables[name] = spark.createDataFrame([tuple(r.values()) for r in rows[name]], schema) if good else spark.range(0)
    return tables, rows


def _expected(rule, rows):
    """Failed rows (groups, for a key) of one rule, counted one by one."""
    own, p = rows[rule.table], rule.params
    values = [tuple(r[c] for c in rule.columns) for r in own]
    if rule.kind == "unique":
        return sum(values.count(v) > 1 for v in set(values))
    if rule.kind == "references":
        parents = {r[p["key"]] for r in rows[p["parent"]]}
        kept = [r for r in own if not p["when"] or r[p["when"][0]] == p["when"][1]]
        return sum(r[rule.columns[0]] is not None and r[rule.columns[0]] not in parents for r in kept)
    sound = {
        "not_null": lambda v: v is not None, "equals": lambda v: v == p["value"], "one_of": lambda v: v in p["values"],
        "in_range": lambda v: v is not None and p["lo"] <= v <= p["hi"],
        "non_negative": lambda v: v >= 0 if v is not None else bool(p.get("allow_null")),
    }
    return sum(not sound[rule.kind](v[0]) for v in values) if rule.kind in sound else 0


@pytest.mark.parametrize("suite", [dq.bronze_suite, dq.master_suite, dq.event_suite, dq.gold_suite])
def test_every_rule_of_a_suite_counts_its_faults(spark, suite):
    rules = suite()
    tables, rows = _faulty_tables(spark, rules)
    found = {r["rule_name"]: (r["failed_count"], r["status"]) for r in dq.run_checks(spark, tables, rules, "test").collect()}
    want = {r.rule_name: _expected(r, rows) for r in rules}
    assert found == {name: (n, "FAIL" if n else "PASS") for name, n in want.items()}


def test_conditional_references_and_value_rules(spark):
    child = spark.createDataFrame(
        [("store", "s1", 1.5), ("store", "w1", 0.5), ("warehouse", "w1", None), ("dc", "x", -0.1), ("store", None, 1.0)],
        "kind string, id string, share double",
    )
    stores = spark.createDataFrame([("s1",)], "store_id string")
    rules = [dq.references("c", "id", "s", "store_id", when=("kind", "store")), dq.equals("c", "kind", "store"),
             dq.in_range("c", "share", 0, 1), dq.one_of("c", "kind", ["store", "warehouse"])]
    report = {r["rule_type"]: (r["failed_count"], r["total_count"]) for r in dq.run_checks(spark, {"c": child, "s": stores}, rules, "x").collect()}
    assert report == {"conditional_referential_integrity": (1, 3), "expected_value": (2, 5), "numeric_range": (3, 5), "allowed_values": (1, 5)}
