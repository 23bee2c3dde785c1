"""Strict event contracts, checked with Spark's Variant functions.

Each event type has a closed JSON contract (draft 2020-12 keywords: type,
required, additionalProperties, const, enum, minimum, maximum, pattern,
items, minItems).  :func:`contract_violations` lists every violation of every
record as (path, keyword, message) rows with no per-row Python:

1. each record is parsed with ``try_parse_json``; those whose JSON schema and
   values plainly meet the contract, normally almost all, go no further;
2. the others emit one entry per value and per object of the contract (static
   paths, plus one per array element), carrying the id of the constraint set
   that applies;
3. the entries are joined to the contract's constraint table (a few dozen
   rows, broadcast);
4. one small set of generic checks runs on each entry.

Conventions: ``path`` joins the instance path with ``.``, ``<root>`` at the
top; ``required`` and ``additionalProperties`` report the object's own path;
a whole number written ``2.0`` counts as an integer, a quoted number does not;
``format`` is not enforced; a value that is not valid JSON gives one
``json`` row at ``<root>``, and so does an object that repeats a key, which
Spark's parser refuses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One property of a contract and its constraints."""

    name: str
    type: tuple[str, ...]
    const: str | None = None
    enum: tuple[str, ...] | None = None
    minimum: float | None = None
    maximum: float | None = None
    pattern: str | None = None
    min_items: int | None = None
    properties: tuple[Field, ...] | None = None
    items: tuple[Field, ...] | None = None


def s(name: str, **kw) -> Field:
    return Field(name, ("string",), **kw)


def i(name: str, **kw) -> Field:
    return Field(name, ("integer",), **kw)


def n(name: str, **kw) -> Field:
    return Field(name, ("number",), **kw)


def envelope(event_type: str, sources: tuple[str, ...], payload: tuple[Field, ...]) -> tuple[Field, ...]:
    return (
        s("event_id"),
        s("event_type", const=event_type),
        s("event_version", const="1.0"),
        s("event_timestamp"),
        s("source_system", enum=sources),
        s("correlation_id"),
        Field("payload", ("object",), properties=payload),
    )


# The four event contracts: allowed values, bounds and patterns of each field.
ORDER_CREATED = envelope(
    "order_created",
    ("ecommerce", "pos"),
    (
        s("order_id"), s("customer_id"), s("store_id"),
        s("order_channel", enum=("store", "ecommerce", "mobile_app")),
        s("order_status", enum=("created", "paid", "cancelled")),
        s("payment_method", enum=("card", "invoice", "wallet", "gift_card")),
        s("currency", enum=("SEK", "EUR", "USD", "GBP")),
        n("order_total", minimum=0),
        Field(
            "items", ("array",), min_items=1,
            items=(
                s("order_item_id"), s("product_id"), i("quantity", minimum=1), n("unit_price", minimum=0),
                n("discount_pct", minimum=0, maximum=1), n("line_total", minimum=0),
            ),
        ),
    ),
)
INVENTORY_UPDATED = envelope(
    "inventory_updated",
    ("warehouse_management_system", "store_inventory_system", "pos", "ecommerce"),
    (
        s("inventory_event_id"), s("product_id"),
        s("location_type", enum=("warehouse", "store")),
        s("location_id"),
        s("movement_type", enum=(
            "sale", "return", "replenishment", "shipment_out", "shipment_in", "adjustment", "damage",
            "reservation", "reservation_release",
        )),
        i("quantity_change"), i("stock_on_hand_after", minimum=0), i("reserved_stock_after", minimum=0),
        i("reorder_point", minimum=0), i("safety_stock", minimum=0),
    ),
)
SHIPMENT_CREATED = envelope(
    "shipment_created",
    ("transport_management_system", "supplier_portal", "warehouse_management_system"),
    (
        s("shipment_id"),
        s("shipment_type", enum=("supplier_to_warehouse", "warehouse_to_store")),
        s("source_type", enum=("supplier", "warehouse")),
        s("source_id"),
        s("destination_type", enum=("warehouse", "store")),
        s("destination_id"), s("product_id"), i("quantity", minimum=1),
        s("shipment_date"), s("expected_delivery_date"), Field("actual_delivery_date", ("string", "null")),
        s("shipment_status", enum=("created", "in_transit", "delivered", "delayed")),
        s("carrier", enum=("DHL", "PostNord", "DB Schenker", "Maersk", "UPS", "FedEx")),
        i("delay_days", minimum=0),
    ),
)
SUPPLIER_PERFORMANCE = envelope(
    "supplier_performance",
    ("supplier_management_system", "procurement_system", "quality_management_system"),
    (
        s("performance_id"), s("supplier_id"), s("product_id"),
        s("performance_month", pattern="^[0-9]{4}-[0-9]{2}$"),
        n("on_time_delivery_rate", minimum=0, maximum=1), n("defect_rate", minimum=0, maximum=1),
        n("avg_delay_days", minimum=0), i("fulfilled_quantity", minimum=0), i("rejected_quantity", minimum=0),
        n("risk_score", minimum=0, maximum=1),
    ),
)
CONTRACTS = {
    "order_created": ORDER_CREATED,
    "inventory_updated": INVENTORY_UPDATED,
    "shipment_created": SHIPMENT_CREATED,
    "supplier_performance": SUPPLIER_PERFORMANCE,
}

INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FRACTIONAL = ("DOUBLE", "FLOAT")
ENTRY = "struct<record_path:string,spec_id:int,value:variant>"
# Types of plainly valid values, as schema_of_variant writes them and as they are read.
SCHEMA_TEXT = {
    "string": "STRING", "integer": "BIGINT", "number": r"(BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))", "null": "VOID",
}
READ_AS = {"string": "string", "integer": "bigint", "number": "double"}


@dataclass
class _Specs:
    """Constraint rows of one contract, numbered while its tree is walked."""

    rows: list[tuple] = None

    def __post_init__(self):
        self.rows = []

    def value(self, f: Field) -> int:
        lo = float(f.minimum) if f.minimum is not None else None
        hi = float(f.maximum) if f.maximum is not None else None
        self.rows.append((len(self.rows), "value", list(f.type), f.const, list(f.enum) if f.enum else None,
                          lo, hi, f.pattern, f.min_items, None, None))
        return len(self.rows) - 1

    def obj(self, fields: Sequence[Field]) -> int:
        names = [f.name for f in fields]
        self.rows.append((len(self.rows), "object", None, None, None, None, None, None, None, names, names))
        return len(self.rows) - 1


SPEC_SCHEMA = (
    "spec_id int, kind string, types array<string>, const string, enum array<string>, minimum double, "
    "maximum double, pattern string, min_items int, required array<string>, allowed array<string>"
)


def _entry(path: Column, spec_id: int, value: Column) -> Column:
    return F.struct(path.alias("record_path"), F.lit(spec_id).alias("spec_id"), value.alias("value"))


def _walk(specs: _Specs, value: Column, path: Column, fields: Sequence[Field], root: bool = False) -> list[Column]:
    """Entries (arrays of entry structs) for an object value and everything below it."""
    out = [F.array(_entry(path, specs.obj(fields), value))]
    for f in fields:
        child_path = F.lit(f.name) if root else F.concat(path, F.lit("." + f.name))
        child = F.variant_get(value, f"$.{f.name}", "variant")
        out.append(F.array(_entry(child_path, specs.value(f), child)))
        if f.properties is not None:
            out += _walk(specs, child, child_path, f.properties)
        if f.items is not None:
            element_type = specs.value(Field("items", ("object",)))
            item_fields = f.items
            item_entries: list = []

            def per_element(el: Column, idx: Column) -> Column:
                el_path = F.concat(child_path, F.lit("."), idx.cast("string"))
                parts = [F.array(_entry(el_path, element_type, el))]
                parts += item_entries[0](el, el_path)
                return F.flatten(F.array(*parts))

            # Object spec and field specs of the element are numbered once, outside the lambda.
            obj_id = specs.obj(item_fields)
            field_ids = [specs.value(x) for x in item_fields]

            def element_parts(el: Column, el_path: Column) -> list[Column]:
                parts = [F.array(_entry(el_path, obj_id, el))]
                for x, sid in zip(item_fields, field_ids):
                    parts.append(F.array(_entry(F.concat(el_path, F.lit("." + x.name)), sid,
                                                F.variant_get(el, f"$.{x.name}", "variant"))))
                return parts

            item_entries.append(element_parts)
            elements = F.try_variant_get(child, "$", "array<variant>")
            no_elements = F.array().cast(f"array<array<{ENTRY}>>")
            out.append(F.flatten(F.coalesce(F.transform(elements, per_element), no_elements)))
    return out


def _plan(contract: Sequence[Field]) -> tuple[_Specs, list[Column], int]:
    specs = _Specs()
    root_type = specs.value(Field("<root>", ("object",)))
    v = F.col("__v")
    entries = [F.array(_entry(F.lit("<root>"), root_type, v))] + _walk(specs, v, F.lit("<root>"), contract, root=True)
    json_id = len(specs.rows)
    specs.rows.append((json_id, "json", None, None, None, None, None, None, None, None, None))
    return specs, entries, json_id


def _checks() -> Column:
    """Violations of one entry against its constraint row (all columns of the joined row)."""
    v, t = F.col("value"), F.col("__t")
    present = v.isNotNull()
    num = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    is_string = t == "STRING"
    is_number = t.isin(*INTEGRAL, *FRACTIONAL) | t.startswith("DECIMAL")
    is_integer = t.isin(*INTEGRAL) | ((t.startswith("DECIMAL") | t.isin(*FRACTIONAL)) & (num == F.floor(num)))
    is_object = t.startswith("OBJECT")
    is_array = t.startswith("ARRAY")
    is_null = F.coalesce(F.is_variant_null(v), F.lit(False))

    def type_ok(name: Column) -> Column:
        return (
            F.when(name == "string", is_string).when(name == "integer", is_integer)
            .when(name == "number", is_number).when(name == "object", is_object)
            .when(name == "array", is_array).when(name == "null", is_null).otherwise(F.lit(False))
        )

    path = F.col("record_path")
    kind = F.col("kind")

    def violation(cond: Column, keyword: str, message: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)),
                      F.struct(path.alias("path"), F.lit(keyword).alias("keyword"), message.alias("message")))

    value_kind = (kind == "value") & present
    types_text = F.array_join(F.col("types"), " or ")
    scalar = F.array(
        violation(kind == "json", "json", F.lit("is not valid JSON")),
        violation(value_kind & ~F.exists("types", type_ok), "type", F.concat(F.lit("is not of type "), types_text)),
        violation(value_kind & F.col("const").isNotNull() & ~(is_string & (text == F.col("const"))), "const",
                  F.concat(F.lit("must be '"), F.col("const"), F.lit("'"))),
        violation(value_kind & F.col("enum").isNotNull() & ~(is_string & F.array_contains(F.col("enum"), text)), "enum",
                  F.lit("is not one of the allowed values")),
        violation(value_kind & is_number & (num < F.col("minimum")), "minimum",
                  F.concat(F.lit("is less than "), F.col("minimum").cast("string"))),
        violation(value_kind & is_number & (num > F.col("maximum")), "maximum",
                  F.concat(F.lit("is greater than "), F.col("maximum").cast("string"))),
        violation(value_kind & is_string & F.col("pattern").isNotNull() & ~F.expr("regexp_like(try_variant_get(value, '$', 'string'), pattern)"),
                  "pattern", F.concat(F.lit("does not match '"), F.col("pattern"), F.lit("'"))),
        violation(value_kind & is_array & (F.size(F.try_variant_get(v, "$", "array<variant>")) < F.col("min_items")),
                  "minItems", F.concat(F.lit("should have at least "), F.col("min_items").cast("string"), F.lit(" item(s)"))),
    )
    obj = (kind == "object") & is_object
    keys = F.coalesce(F.json_object_keys(F.to_json(v)), F.array().cast("array<string>"))
    missing = F.when(obj, F.array_except(F.col("required"), keys)).otherwise(F.array().cast("array<string>"))
    required = F.transform(
        missing,
        lambda name: F.struct(path.alias("path"), F.lit("required").alias("keyword"),
                              F.concat(F.lit("'"), name, F.lit("' is a required property")).alias("message")),
    )
    extra = F.array_except(keys, F.col("allowed"))
    additional = F.array(
        violation(obj & (F.size(extra) > 0), "additionalProperties",
                  F.concat(F.lit("Additional properties are not allowed: "), F.array_join(extra, ", ")))
    )
    return F.filter(F.concat(scalar, required, additional), lambda e: e.isNotNull())


def _schema_pattern(fields: Sequence[Field]) -> str:
    """Pattern of the schema text of an object that has exactly these fields with valid types."""
    parts = []
    for f in sorted(fields, key=lambda f: f.name):
        if f.properties is not None:
            kind = _schema_pattern(f.properties)
        elif f.items is not None:
            kind = f"ARRAY<{_schema_pattern(f.items)}>"
        else:
            kind = "(" + "|".join(SCHEMA_TEXT[t] for t in f.type) + ")"
        parts.append(f"{f.name}: {kind}")
    return "OBJECT<" + ", ".join(parts) + ">"


def _read_type(fields: Sequence[Field]) -> str:
    def one(f: Field) -> str:
        if f.properties is not None:
            return _read_type(f.properties)
        return f"array<{_read_type(f.items)}>" if f.items is not None else READ_AS[f.type[0]]

    return "struct<" + ",".join(f"{f.name}:{one(f)}" for f in fields) + ">"


def _values_valid(record: Column, fields: Sequence[Field]) -> Column:
    """All values are there and within their constraints."""
    ok = F.lit(True)
    for f in fields:
        value = record[f.name]
        if "null" not in f.type:
            ok = ok & value.isNotNull()
        if f.const is not None:
            ok = ok & (value == f.const)
        if f.enum is not None:
            ok = ok & value.isin(*f.enum)
        if f.minimum is not None:
            ok = ok & (value >= f.minimum)
        if f.maximum is not None:
            ok = ok & (value <= f.maximum)
        if f.pattern is not None:
            ok = ok & value.rlike(f.pattern)
        if f.properties is not None:
            ok = ok & _values_valid(value, f.properties)
        if f.items is not None:
            ok = ok & (F.size(value) >= (f.min_items or 0)) & F.forall(value, lambda x: _values_valid(x, f.items))
    return ok


def _parse(text: Column) -> Column:
    """``text`` as a variant, or null if it is not exactly one JSON value.

    The parser ignores what follows a value.  Inside an array and inside an
    object there is no text that both let follow.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.variant_get(in_object, "$.v", "variant"))


def _violation_rows(bronze: DataFrame, contract: Sequence[Field]) -> DataFrame:
    """(record id, topic, partition, offset, event id, path, keyword, message) per violation."""
    specs, entries, json_id = _plan(contract)
    spark = bronze.sparkSession
    spec_table = F.broadcast(spark.createDataFrame(specs.rows, SPEC_SCHEMA))
    value = _parse(F.col("raw_payload"))
    right_schema = F.schema_of_variant(value).rlike(f"^{_schema_pattern(contract)}$")
    record = F.try_variant_get(value, "$", _read_type(contract))
    # The lambda reads the record once for all its checks. The record id keeps the filter above the projection.
    values_valid = F.forall(F.array(record), lambda r: _values_valid(r, contract))
    parsed = bronze.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("eventhub_name").alias("topic"),
        F.col("eventhub_partition").alias("partition"),
        F.col("eventhub_offset").alias("offset"),
        value.alias("__v"),
        F.coalesce(right_schema & values_valid, F.lit(False)).alias("__valid"),
    ).where("not __valid")
    obj_root = F.schema_of_variant(F.col("__v")).startswith("OBJECT")
    all_entries = F.when(
        F.col("__v").isNull(), F.array(_entry(F.lit("<root>"), json_id, F.lit(None).cast("variant")))
    ).otherwise(F.flatten(F.array(*entries)))
    exploded = parsed.select(
        "record_id", "topic", "partition", "offset",
        F.when(obj_root, F.try_variant_get(F.col("__v"), "$.event_id", "string")).alias("event_id"),
        F.inline(all_entries),
    )
    checked = exploded.join(spec_table, "spec_id").withColumn("__t", F.schema_of_variant("value"))
    return checked.select("record_id", "topic", "partition", "offset", "event_id", F.inline(_checks()))


def contract_violations(bronze: DataFrame, contract: Sequence[Field]) -> DataFrame:
    """One row per violation per record: ``topic, partition, offset, event_id, path, keyword, message``.

    ``bronze`` carries ``raw_payload`` and the broker position columns.
    Repeated records repeat their rows; valid records give none.
    """
    return _violation_rows(bronze, contract).drop("record_id")


def failing_records(bronze: DataFrame, contract: Sequence[Field]) -> DataFrame:
    """Number of input records (repeats counted) with at least one violation, as one row."""
    return _violation_rows(bronze, contract).agg(F.countDistinct("record_id").alias("contract_failures"))
