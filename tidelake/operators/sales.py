"""Sales events: strict per-topic decoding, one conformed shape, the unified view and its two projections.

Each topic has its own schema. Conforming tags the event type, keeps the operation's fields and
pads the rest with typed NULLs, so the three branches union by name. Event seconds come from
``raw_timestamp_sec`` when present, else ``timestamp``; without either the row is kept with a
NULL time and NULL date parts. Nothing is filtered, validated, deduplicated or applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions.dates import date_parts_int, epoch_to_timestamp, to_utc_wall_time
from tidelake.functions.json import json_event
from tidelake.schemas import NUMBER_TEXT_FIELD, SALES_RAW_SCHEMA, SALES_TRUSTED_SCHEMA
from tidelake.sources.log import parse_strict

#: Event type tag per operation.
EVENT_TYPES = {"create": "CREATE", "update": "UPDATE", "delete": "DELETE"}

#: The operation's own fields, in payload order, between ``sale_id`` and ``timestamp``.
OPERATION_FIELDS = {
    "create": ("client_id", "price", "items"),
    "update": ("changed_field", "new_value"),
    "delete": ("reason",),
}

#: Typed columns shared by every conformed branch, before the event type and time.
_TYPED = [
    ("client_id", "int"),
    ("price", "double"),
    ("items", "int"),
    ("changed_field", "string"),
    ("new_value", "string"),
    ("reason", "string"),
]


def parse_sales_events(messages: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode one sales topic's messages strictly with its own schema.

    A missing field or JSON null is NULL; a message that is not a JSON object of these types
    fails the query. ``keep`` carries log columns (such as the message position) alongside.
    """
    return parse_strict(messages, schema, keep)


def event_seconds(df: DataFrame) -> Column:
    """Event time in epoch seconds: ``raw_timestamp_sec`` when not NULL, else ``timestamp``."""
    return F.coalesce(df["raw_timestamp_sec"], df["timestamp"])


def sales_payload(operation: str, seconds: Column | None = None) -> Column:
    """Rebuild one JSON object: event_id, sale_id, the operation's fields, then the event seconds.

    NULL members are written as null, never left out. It is not the original message.
    """
    seconds = seconds if seconds is not None else F.coalesce("raw_timestamp_sec", "timestamp")
    members = [F.col("event_id"), F.col("sale_id")]
    members += [F.col(name) for name in OPERATION_FIELDS[operation]]
    members.append(seconds.alias("timestamp"))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def conform_sale(typed: DataFrame, operation: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform one operation's typed rows to the unified sales shape plus ``raw_payload``.

    ``timestamp`` here is the event instant; ``sales_trusted`` and ``sales_raw`` show it as a
    zoneless UTC wall time.
    """
    seconds = event_seconds(typed)
    own = set(OPERATION_FIELDS[operation])
    ts = epoch_to_timestamp(seconds)
    cols = [*keep, F.col("event_id").cast("string"), F.col("sale_id").cast("int")]
    for name, dtype in _TYPED:
        cols.append((F.col(name) if name in own else F.lit(None)).cast(dtype).alias(name))
    cols.append(F.lit(EVENT_TYPES[operation]).alias("event_type"))
    with_ts = typed.select(*cols, ts.alias("timestamp"), sales_payload(operation, seconds).alias("raw_payload"))
    parts = date_parts_int("timestamp")
    return with_ts.select(
        *keep,
        *[c for c in SALES_TRUSTED_SCHEMA.fieldNames() if c not in parts],
        *[parts[p].alias(p) for p in ("year", "month", "day")],
        "raw_payload",
    )


def conform_sale_create(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag CREATE; keep client, price and items; pad the other fields with typed NULLs."""
    return conform_sale(typed, "create", keep)


def conform_sale_update(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag UPDATE; keep the changed field and new value. The update is not applied."""
    return conform_sale(typed, "update", keep)


def conform_sale_delete(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag DELETE; keep the reason. The delete removes nothing."""
    return conform_sale(typed, "delete", keep)


def conform_sales(messages: DataFrame, topics: dict[str, str], schemas: dict[str, StructType]) -> DataFrame:
    """The unified sales view from one scan of the log, without a union.

    ``messages`` holds log rows of the three sales topics (``topics`` maps each operation to its
    topic, ``schemas`` to its schema). Each value is decoded strictly with its own topic's schema
    only: the decode of the other two schemas sees NULL. The three decodes are flattened through
    one generator, a barrier filters never cross, so a filter on a conformed column cannot make a
    decoder see another topic's messages. Equal to ``all_sales`` over the three conformed topics.
    """
    text = F.col("value").cast("string")
    decoded = [
        json_event(F.when(F.col("topic") == F.lit(topics[op]), text), schemas[op], True, NUMBER_TEXT_FIELD).alias(op)
        for op in ("create", "update", "delete")
    ]
    staged = messages.select("topic", F.inline(F.array(F.struct(*decoded))))
    c, u, d = F.col("create"), F.col("update"), F.col("delete")
    is_op = {op: F.col("topic") == F.lit(topics[op]) for op in topics}

    def pick(field: str) -> Column:
        return F.coalesce(c[field], u[field], d[field])

    seconds = F.coalesce(
        c["raw_timestamp_sec"], c["timestamp"], u["raw_timestamp_sec"], u["timestamp"],
        d["raw_timestamp_sec"], d["timestamp"],
    )
    ts = epoch_to_timestamp(F.col("_seconds"))
    payload = None
    for op, tag in EVENT_TYPES.items():
        members = [F.col("_event_id").alias("event_id"), F.col("_sale_id").alias("sale_id")]
        members += [F.col(name) for name in OPERATION_FIELDS[op]]
        members.append(F.col("_seconds").alias("timestamp"))
        branch = F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
        payload = F.when(is_op[op], branch) if payload is None else payload.when(is_op[op], branch)
    event_type = (
        F.when(is_op["create"], F.lit(EVENT_TYPES["create"]))
        .when(is_op["update"], F.lit(EVENT_TYPES["update"]))
        .when(is_op["delete"], F.lit(EVENT_TYPES["delete"]))
    )
    fields = staged.select(
        "topic",
        pick("event_id").alias("_event_id"),
        pick("sale_id").alias("_sale_id"),
        c["client_id"].alias("client_id"),
        c["price"].alias("price"),
        c["items"].alias("items"),
        u["changed_field"].alias("changed_field"),
        u["new_value"].alias("new_value"),
        d["reason"].alias("reason"),
        seconds.alias("_seconds"),
    )
    parts = date_parts_int("timestamp")
    return (
        fields.select(
            F.col("_event_id").alias("event_id"),
            F.col("_sale_id").alias("sale_id"),
            "client_id", "price", "items", "changed_field", "new_value", "reason",
            event_type.alias("event_type"),
            ts.alias("timestamp"),
            payload.alias("raw_payload"),
        )
        .select(
            *[c for c in SALES_TRUSTED_SCHEMA.fieldNames() if c not in parts],
            *[parts[p].alias(p) for p in ("year", "month", "day")],
            "raw_payload",
        )
    )


def all_sales(creates: DataFrame, updates: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union of the three conformed branches, keeping duplicates (UNION ALL)."""
    return creates.unionByName(updates).unionByName(deletes)


def sales_raw(unified: DataFrame) -> DataFrame:
    """The eight ``sales_raw`` columns: ``raw_payload`` becomes ``payload``, time becomes zoneless."""
    return unified.select(
        "event_id",
        "sale_id",
        "event_type",
        F.col("raw_payload").alias("payload"),
        to_utc_wall_time("timestamp").alias("timestamp"),
        "year",
        "month",
        "day",
    ).select(*SALES_RAW_SCHEMA.fieldNames())


def sales_trusted(unified: DataFrame) -> DataFrame:
    """The thirteen typed ``sales_trusted`` columns, with no filter, validation or deduplication."""
    return unified.withColumn("timestamp", to_utc_wall_time("timestamp")).select(
        *SALES_TRUSTED_SCHEMA.fieldNames()
    )
