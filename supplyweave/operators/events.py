"""Silver event tables: parse, pick the first arrival, enforce the drop rules.

Every event type is one :class:`EventSpec` (payload schema, typed columns,
rules, dedup keys and hash columns) shared by the batch builders below and
the streaming builders in :mod:`supplyweave.streaming.silver`.

Batch semantics (one arrival batch): one row per dedup key, the first
arrival being the lowest (broker time, partition, offset); the rules then
drop rows, so a bad first copy hides a good retry.  A null comparison fails
its rule, NaN passes ``>= 0`` but fails a ``[0, 1]`` range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyweave.functions.columns import iso_date, iso_timestamp, passes, pick_one, record_hash

ENVELOPE_FIELDS = ["event_id", "event_type", "event_version", "event_timestamp", "source_system", "correlation_id"]
EVENTHUB_COLUMNS = [
    "eventhub_name", "eventhub_partition", "eventhub_offset", "eventhub_enqueued_timestamp",
    "bronze_ingestion_timestamp",
]

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _struct(fields: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ITEM_SCHEMA = _struct(
    [("order_item_id", S), ("product_id", S), ("quantity", I), ("unit_price", D), ("discount_pct", D), ("line_total", D)]
)

ORDER_PAYLOAD = _struct(
    [
        ("order_id", S), ("customer_id", S), ("store_id", S), ("order_channel", S), ("order_status", S),
        ("payment_method", S), ("currency", S), ("order_total", D), ("items", T.ArrayType(ITEM_SCHEMA)),
    ]
)
INVENTORY_PAYLOAD = _struct(
    [
        ("inventory_event_id", S), ("product_id", S), ("location_id", S), ("location_type", S),
        ("movement_type", S), ("quantity_change", I), ("stock_on_hand_after", I), ("reserved_stock_after", I),
        ("reorder_point", I), ("safety_stock", I),
    ]
)
SHIPMENT_PAYLOAD = _struct(
    [
        ("shipment_id", S), ("shipment_type", S), ("source_type", S), ("source_id", S), ("destination_type", S),
        ("destination_id", S), ("product_id", S), ("quantity", I), ("shipment_date", S),
        ("expected_delivery_date", S), ("actual_delivery_date", S), ("shipment_status", S), ("carrier", S),
        ("delay_days", I),
    ]
)
PERFORMANCE_PAYLOAD = _struct(
    [
        ("performance_id", S), ("supplier_id", S), ("product_id", S), ("performance_month", S),
        ("on_time_delivery_rate", D), ("defect_rate", D), ("avg_delay_days", D), ("fulfilled_quantity", I),
        ("rejected_quantity", I), ("risk_score", D),
    ]
)


def event_schema(payload: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in ENVELOPE_FIELDS] + [T.StructField("payload", payload)])


def not_null(c: str) -> tuple[str, str]:
    return f"valid_{c}", f"{c} IS NOT NULL"


def at_least_zero(c: str) -> tuple[str, str]:
    return f"valid_{c}", f"{c} >= 0"


def above_zero(c: str) -> tuple[str, str]:
    return f"valid_{c}", f"{c} > 0"


def unit_range(c: str) -> tuple[str, str]:
    return f"valid_{c}", f"{c} BETWEEN 0 AND 1"


def one_of(c: str, values: Sequence[str]) -> tuple[str, str]:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"valid_{c}", f"{c} IN ({listed})"


def type_is(event_type: str) -> tuple[str, str]:
    return "valid_event_type", f"event_type = '{event_type}'"


@dataclass(frozen=True)
class EventSpec:
    """Declaration of one silver event table."""

    table: str
    event_type: str
    payload: T.StructType
    columns: list[str]
    rules: list[tuple[str, str]] = field(hash=False)
    keys: list[str]
    hash_column: str
    hash_parts: list[str]

    def rule_names(self) -> list[str]:
        return [n for n, _ in self.rules]

    def predicates(self) -> list[tuple[str, Column]]:
        """Rules as (name, Column), built on demand inside a session."""
        return [(n, F.expr(p)) for n, p in self.rules]


ORDERS = EventSpec(
    table="orders",
    event_type="order_created",
    payload=ORDER_PAYLOAD,
    columns=[
        *ENVELOPE_FIELDS, "order_id", "customer_id", "store_id", "order_channel", "order_status",
        "payment_method", "currency", "order_total", *EVENTHUB_COLUMNS,
    ],
    rules=[
        not_null("event_id"), not_null("order_id"), not_null("customer_id"), not_null("store_id"),
        at_least_zero("order_total"), type_is("order_created"),
    ],
    keys=["event_id"],
    hash_column="event_record_hash",
    hash_parts=["event_id", "order_id"],
)

ORDER_ITEMS = EventSpec(
    table="order_items",
    event_type="order_created",
    payload=ORDER_PAYLOAD,
    columns=[
        *ENVELOPE_FIELDS, "order_id", "customer_id", "store_id", "order_item_id", "product_id", "quantity",
        "unit_price", "discount_pct", "line_total", *EVENTHUB_COLUMNS,
    ],
    rules=[
        not_null("event_id"), not_null("order_id"), not_null("order_item_id"), not_null("product_id"),
        above_zero("quantity"), at_least_zero("line_total"),
    ],
    keys=["event_id", "order_item_id"],
    hash_column="order_item_record_hash",
    hash_parts=["event_id", "order_item_id"],
)

INVENTORY_MOVEMENTS = EventSpec(
    table="inventory_movements",
    event_type="inventory_updated",
    payload=INVENTORY_PAYLOAD,
    columns=[*ENVELOPE_FIELDS, *INVENTORY_PAYLOAD.fieldNames(), *EVENTHUB_COLUMNS],
    rules=[
        not_null("event_id"), not_null("inventory_event_id"), not_null("product_id"), not_null("location_id"),
        not_null("movement_type"), one_of("location_type", ["warehouse", "store"]),
        at_least_zero("stock_on_hand_after"), at_least_zero("reserved_stock_after"),
        at_least_zero("reorder_point"), at_least_zero("safety_stock"), type_is("inventory_updated"),
    ],
    keys=["event_id"],
    hash_column="inventory_record_hash",
    hash_parts=["event_id", "inventory_event_id", "product_id", "location_type", "location_id"],
)

SHIPMENT_TYPES = ("supplier_to_warehouse", "warehouse_to_store")
SHIPMENT_STATUSES = ("created", "in_transit", "delivered", "delayed")

SHIPMENTS = EventSpec(
    table="shipments",
    event_type="shipment_created",
    payload=SHIPMENT_PAYLOAD,
    columns=[*ENVELOPE_FIELDS, *SHIPMENT_PAYLOAD.fieldNames(), *EVENTHUB_COLUMNS],
    rules=[
        not_null("event_id"), not_null("shipment_id"), not_null("source_id"), not_null("destination_id"),
        not_null("product_id"), type_is("shipment_created"),
        one_of("shipment_type", SHIPMENT_TYPES), one_of("source_type", ["supplier", "warehouse"]),
        one_of("destination_type", ["warehouse", "store"]), one_of("shipment_status", SHIPMENT_STATUSES),
        above_zero("quantity"), at_least_zero("delay_days"),
        (
            "valid_supplier_to_warehouse_flow",
            "shipment_type <> 'supplier_to_warehouse' OR (source_type = 'supplier' AND destination_type = 'warehouse')",
        ),
        (
            "valid_warehouse_to_store_flow",
            "shipment_type <> 'warehouse_to_store' OR (source_type = 'warehouse' AND destination_type = 'store')",
        ),
    ],
    keys=["event_id"],
    hash_column="shipment_record_hash",
    hash_parts=["event_id", "shipment_id", "product_id", "source_id", "destination_id"],
)

SUPPLIER_PERFORMANCE = EventSpec(
    table="supplier_performance",
    event_type="supplier_performance",
    payload=PERFORMANCE_PAYLOAD,
    columns=[*ENVELOPE_FIELDS, *PERFORMANCE_PAYLOAD.fieldNames(), *EVENTHUB_COLUMNS],
    rules=[
        not_null("event_id"), not_null("performance_id"), not_null("supplier_id"), not_null("product_id"),
        type_is("supplier_performance"),
        ("valid_performance_month", "performance_month RLIKE '^[0-9]{4}-[0-9]{2}$'"),
        unit_range("on_time_delivery_rate"), unit_range("defect_rate"), unit_range("risk_score"),
        at_least_zero("avg_delay_days"), at_least_zero("fulfilled_quantity"), at_least_zero("rejected_quantity"),
    ],
    keys=["event_id"],
    hash_column="supplier_performance_record_hash",
    hash_parts=["event_id", "performance_id", "supplier_id", "product_id", "performance_month"],
)

SPECS = {s.table: s for s in (ORDERS, ORDER_ITEMS, INVENTORY_MOVEMENTS, SHIPMENTS, SUPPLIER_PERFORMANCE)}
SPEC_BY_EVENT_TYPE = {
    "order_created": ORDERS,
    "inventory_updated": INVENTORY_MOVEMENTS,
    "shipment_created": SHIPMENTS,
    "supplier_performance": SUPPLIER_PERFORMANCE,
}
# Silver tables fed by each topic's event type (orders feed two tables).
TABLES_BY_EVENT_TYPE = {
    "order_created": ["orders", "order_items"],
    "inventory_updated": ["inventory_movements"],
    "shipment_created": ["shipments"],
    "supplier_performance": ["supplier_performance"],
}

ARRIVAL = ["eventhub_enqueued_timestamp", "eventhub_partition", "eventhub_offset"]
DATE_FIELDS = ("shipment_date", "expected_delivery_date", "actual_delivery_date")


def _text_only(text: Column, path: Column | str) -> Column:
    """``text`` as ``from_json`` read it, but null if ``path`` of ``raw_payload`` holds an object or array.

    ``from_json`` writes those out as JSON text.  Only text that begins like one is looked up again.
    """
    value = F.try_variant_get(F.try_parse_json(F.col("raw_payload")), path, "variant")
    return F.when(~passes(text.rlike(r"^[\[{]")) | (F.schema_of_variant(value) == "STRING"), text)


def _plain_items(items: Column) -> Column:
    """Order lines with null for objects and arrays in their text fields; other lines stay as they are."""
    names = [f.name for f in ITEM_SCHEMA if f.dataType == S]
    nested = F.exists(items, lambda i: F.concat_ws("\n", *[i[n] for n in names]).rlike(r"(?m)^[\[{]"))

    def plain(item: Column, k: Column) -> Column:
        for n in names:
            path = F.concat(F.lit("$.payload.items["), k.cast("string"), F.lit(f"].{n}"))
            item = item.withField(n, _text_only(item[n], path))
        return item

    return F.when(passes(nested), F.transform(items, plain)).otherwise(items)


def parse_envelope(bronze: DataFrame, payload: T.StructType) -> DataFrame:
    """Parse ``raw_payload`` and flatten envelope and payload into typed columns.

    ``from_json`` gives the typing the silver layer wants: text fields take
    any JSON scalar as text, integer fields only JSON integers, double fields
    any number or NaN; anything else, and any value that is not a JSON
    object, is null.  ``event_timestamp`` is ISO-8601 text or null.
    """
    parsed = bronze.select(
        "*", F.from_json(F.col("raw_payload"), event_schema(payload)).alias("__e")
    )
    cols: list[Column] = []
    for f in ENVELOPE_FIELDS:
        c = F.col(f"__e.{f}")
        cols.append((iso_timestamp(c) if f == "event_timestamp" else _text_only(c, f"$.{f}")).alias(f))
    for f in payload:
        c = F.col(f"__e.payload.{f.name}")
        if f.name in DATE_FIELDS:
            c = iso_date(c)
        elif f.name == "items":
            c = _plain_items(c)
        elif f.dataType == S:
            c = _text_only(c, f"$.payload.{f.name}")
        cols.append(c.alias(f.name))
    lineage = [
        F.col("eventhub_name"), F.col("eventhub_partition"), F.col("eventhub_offset"),
        F.col("eventhub_enqueued_timestamp"), F.col("_ingestion_timestamp").alias("bronze_ingestion_timestamp"),
    ]
    return parsed.select(*cols, *lineage)


def explode_items(headers: DataFrame) -> DataFrame:
    """One row per order line with the header ids; null or empty arrays give none."""
    header_cols = [c for c in headers.columns if c != "items"]
    exploded = headers.select(*header_cols, F.posexplode("items").alias("item_position", "__item"))
    return exploded.select(
        *header_cols, "item_position", *[F.col(f"__item.{f}").alias(f) for f in ITEM_SCHEMA.fieldNames()]
    )


def first_arrival(df: DataFrame, keys: Sequence[str], extra_order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the lowest (broker time, partition, offset[, extra]).

    Null keys form a group of their own.  The pick is a partial aggregate,
    so a hot key never lands whole in one task.  Keys come from the picked row,
    so that rules on them do not make Spark parse every event twice.
    """
    order = [F.col(c) for c in (*ARRIVAL, *extra_order)]
    return pick_one(df, list(keys), order, keep=df.columns, greatest=False)


def first_arrivals(parsed: DataFrame, spec: EventSpec) -> DataFrame:
    """The rows of one silver table before its rules, from parsed events."""
    if spec.table == "order_items":
        rows = first_arrival(explode_items(parsed), spec.keys, extra_order=["item_position"])
    else:
        rows = first_arrival(parsed.select(*dict.fromkeys([*spec.columns, *spec.keys, *ARRIVAL])), spec.keys)
    return rows.select(*spec.columns)


def candidates(bronze: DataFrame, spec: EventSpec) -> DataFrame:
    """Parsed, deduplicated rows of one silver table, before its rules."""
    return first_arrivals(parse_envelope(bronze, spec.payload), spec)


def all_rules(spec: EventSpec) -> Column:
    out = F.lit(True)
    for _, pred in spec.predicates():
        out = out & passes(pred)
    return out


def failed_rules(spec: EventSpec) -> Column:
    """Sorted names of the rules a row breaks."""
    names = F.array(*[F.when(~passes(pred), F.lit(name)) for name, pred in spec.predicates()])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def finish(rows: DataFrame, spec: EventSpec, processed_at: Column | None = None) -> DataFrame:
    """Add the record hash and processing time in the table's column order."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return rows.select(
        *spec.columns, record_hash(*spec.hash_parts).alias(spec.hash_column), stamp.alias("_silver_processed_at")
    )


def build_silver(bronze: DataFrame, spec: EventSpec, processed_at: Column | None = None) -> DataFrame:
    """Batch silver table: parse, first arrival, drop rule breakers, hash.

    Records without a payload break a rule of every table, so they are left out
    before parsing and the scan can skip them.
    """
    readable = bronze.filter(F.col("raw_payload").isNotNull())
    return finish(candidates(readable, spec).filter(all_rules(spec)), spec, processed_at)


def split_rejects(rows: DataFrame, spec: EventSpec) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected rows carrying ``failed_rules``; together they are the input."""
    tagged = rows.withColumn("failed_rules", failed_rules(spec))
    accepted = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.filter(F.size("failed_rules") > 0)
    return accepted, rejected


def rule_failures(rows: DataFrame, spec: EventSpec) -> DataFrame:
    """One row per rule: how many rows break it, and how many there are."""
    failed = [F.count_if(~passes(pred)).alias(name) for name, pred in spec.predicates()]
    counts = rows.agg(F.count(F.lit(1)).alias("candidate_count"), *failed)
    per_rule = [F.struct(F.lit(n).alias("rule_name"), F.col(n).alias("failed_count")) for n in spec.rule_names()]
    return counts.select(F.inline(F.array(*per_rule)), "candidate_count")
