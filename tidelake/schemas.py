"""Declared schemas: the message log envelope, the JSON payloads and the lake zones.

Every field is nullable, as the producers may leave any of them out. Zones are always read with
these schemas, never inferred, so ``month='03'`` stays a zero-padded string and an empty zone
still has a shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: The columns of a message log, as a Kafka source or a log directory presents them.
LOG_SCHEMA = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

#: Fields read from every client message (create, update and delete share it).
CLIENT_EVENT_SCHEMA = _struct(
    ("event_id", StringType()),
    ("client_id", IntegerType()),
    ("name", StringType()),
    ("email", StringType()),
    ("timestamp", DoubleType()),
)

#: Fields that only client updates carry.
CLIENT_UPDATE_SCHEMA = _struct(("changed_field", StringType()), ("new_value", StringType()))

#: Typed fields of each sales topic. Event time may sit in either time field.
SALE_CREATE_SCHEMA = _struct(
    ("event_id", StringType()),
    ("sale_id", IntegerType()),
    ("client_id", IntegerType()),
    ("price", DoubleType()),
    ("items", IntegerType()),
    ("raw_timestamp_sec", DoubleType()),
    ("timestamp", DoubleType()),
)
SALE_UPDATE_SCHEMA = _struct(
    ("event_id", StringType()),
    ("sale_id", IntegerType()),
    ("changed_field", StringType()),
    ("new_value", StringType()),
    ("raw_timestamp_sec", DoubleType()),
    ("timestamp", DoubleType()),
)
SALE_DELETE_SCHEMA = _struct(
    ("event_id", StringType()),
    ("sale_id", IntegerType()),
    ("reason", StringType()),
    ("raw_timestamp_sec", DoubleType()),
    ("timestamp", DoubleType()),
)

#: Client zones.
CLIENT_RAW_SCHEMA = _struct(
    ("source_topic", StringType()),
    ("key", StringType()),
    ("value", StringType()),
    ("kafka_timestamp", TimestampType()),
    ("event_id", StringType()),
    ("client_id", IntegerType()),
    ("name", StringType()),
    ("email", StringType()),
    ("event_timestamp", DoubleType()),
    ("ingest_ts", TimestampType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)
CLIENT_DLQ_SCHEMA = _struct(
    ("event_id", StringType()),
    ("client_id", IntegerType()),
    ("name", StringType()),
    ("email", StringType()),
    ("value", StringType()),
    ("invalid_reason", StringType()),
    ("processed_at", TimestampType()),
    ("source_topic", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)
CLIENT_PROCESSED_SCHEMA = _struct(
    ("event_id", StringType()),
    ("client_id", IntegerType()),
    ("name", StringType()),
    ("email", StringType()),
    ("event_timestamp", DoubleType()),
    ("processed_at", TimestampType()),
    ("source_topic", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)
#: The stored snapshot carries a legacy ``tier`` column after the processed columns.
CLIENT_SNAPSHOT_SCHEMA = _struct(
    ("client_id", IntegerType()),
    ("event_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("event_timestamp", DoubleType()),
    ("processed_at", TimestampType()),
    ("source_topic", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
    ("tier", StringType()),
)

#: Sales tables; ``timestamp`` is zoneless and holds the UTC wall time to the millisecond.
SALES_TRUSTED_SCHEMA = _struct(
    ("event_id", StringType()),
    ("sale_id", IntegerType()),
    ("client_id", IntegerType()),
    ("price", DoubleType()),
    ("items", IntegerType()),
    ("changed_field", StringType()),
    ("new_value", StringType()),
    ("reason", StringType()),
    ("event_type", StringType()),
    ("timestamp", TimestampNTZType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
)
SALES_RAW_SCHEMA = _struct(
    ("event_id", StringType()),
    ("sale_id", IntegerType()),
    ("event_type", StringType()),
    ("payload", StringType()),
    ("timestamp", TimestampNTZType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
)

#: Partition columns of every zone and sales table.
DATE_PARTITIONS = ("year", "month", "day")

#: The text field of sales events whose values are JSON numbers.
NUMBER_TEXT_FIELD = "new_value"
