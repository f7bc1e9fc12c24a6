"""From log messages to parsed, stamped client rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions.json import json_event
from tidelake.functions.dates import date_parts_padded
from tidelake.schemas import CLIENT_EVENT_SCHEMA, CLIENT_UPDATE_SCHEMA
from tidelake.timeutil import run_ts_literal

#: Columns of a decoded envelope.
ENVELOPE_COLUMNS = ("source_topic", "key", "value", "kafka_timestamp")
#: Columns parsed out of a client message, in output order.
CLIENT_EVENT_COLUMNS = ("event_id", "client_id", "name", "email", "event_timestamp")


def decode_envelope(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic, key and value as UTF-8 text plus the log timestamp; partition and offset are dropped.

    ``keep`` names log columns (such as ``partition`` and ``offset``) to carry in front, for
    callers that need a message's position.
    """
    return log.select(
        *keep,
        F.col("topic").alias("source_topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def parse_client_events(decoded: DataFrame, updates: bool = False) -> DataFrame:
    """Parse each message's JSON permissively into the five client fields and flatten them.

    A missing field, a JSON null or a value of the wrong type gives NULL for that field only; a
    value that is not a JSON object gives NULL in all five. Every row is kept. With ``updates`` an
    update's ``changed_field`` and ``new_value`` (a JSON string) follow.
    """
    schema = StructType([*CLIENT_EVENT_SCHEMA, *(CLIENT_UPDATE_SCHEMA if updates else [])])
    return decoded.withColumn("_event", json_event("value", schema, strict=False)).select(
        *[c for c in decoded.columns],
        F.col("_event.event_id").alias("event_id"),
        F.col("_event.client_id").alias("client_id"),
        F.col("_event.name").alias("name"),
        F.col("_event.email").alias("email"),
        F.when(F.abs("_event.timestamp") < float("inf"), F.col("_event.timestamp")).alias("event_timestamp"),
        *[F.col(f"_event.{f.name}").alias(f.name) for f in CLIENT_UPDATE_SCHEMA if updates],
    )


def stamp_ingest(parsed: DataFrame, run_ts: datetime | str | Column) -> DataFrame:
    """Add ``ingest_ts`` (the run's time) and its zero-padded UTC year, month and day."""
    ts = run_ts if isinstance(run_ts, Column) else run_ts_literal(run_ts)
    return parsed.withColumn("ingest_ts", ts).withColumns(date_parts_padded("ingest_ts"))


def stamp_processed(df: DataFrame, run_ts: datetime | str | Column) -> DataFrame:
    """Add ``processed_at`` (the run's time) and ``ingestion_date``, its UTC date."""
    ts = run_ts if isinstance(run_ts, Column) else run_ts_literal(run_ts)
    return df.withColumn("processed_at", ts).withColumn("ingestion_date", F.to_date("processed_at"))
