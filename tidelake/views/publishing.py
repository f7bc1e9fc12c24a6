"""Publishing views: the outbox as log messages, and a round trip through the jobs' readers."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.envelope import decode_envelope, parse_client_events
from tidelake.schemas import SALE_CREATE_SCHEMA, SALE_DELETE_SCHEMA, SALE_UPDATE_SCHEMA
from tidelake.session import new_work_root, prepare_session
from tidelake.sources import log as logsrc
from tidelake.sources.publish import publish_events as publish
from tidelake.views import load

_POSITION = ("topic", "partition", "offset")
_SALE_SCHEMAS = {"create": SALE_CREATE_SCHEMA, "update": SALE_UPDATE_SCHEMA, "delete": SALE_DELETE_SCHEMA}


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every outbox row to a new log directory; return the messages as written."""
    prepare_session(spark)
    log_path = f"{new_work_root(spark, 'publish')}/log"
    published = publish(load(spark, tables_dir, "outbox"), log_path)
    return published.select(
        "outbox_id", "topic", "key", F.col("value").cast("string").alias("value"), "timestamp"
    )


def _read_back(spark: SparkSession, log_path: str) -> DataFrame:
    """Every published message read with the jobs' own readers, one row per message position."""
    clients = parse_client_events(
        decode_envelope(logsrc.read_topics_batch(spark, log_path), keep=_POSITION)
    ).select(*_POSITION, "event_id", "client_id", "name", "email", F.col("event_timestamp").alias("timestamp"))
    parts = [clients]
    for op, schema in _SALE_SCHEMAS.items():
        parts.append(
            logsrc.read_typed_topic(spark, log_path, logsrc.SALES_TOPICS[op], schema, keep=_POSITION)
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def publish_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the outbox, read it back with the jobs' readers, and check every field survived."""
    prepare_session(spark)
    log_path = f"{new_work_root(spark, 'round-trip')}/log"
    outbox = load(spark, tables_dir, "outbox")
    published = publish(outbox, log_path).select("outbox_id", *_POSITION)
    read = _read_back(spark, log_path)
    joined = published.join(read, list(_POSITION), "left").join(
        outbox.select(*[F.col(c).alias(f"o_{c}") for c in outbox.columns]),
        F.col("outbox_id") == F.col("o_outbox_id"),
    )
    is_sales = F.col("topic").startswith("sales.")
    checks = [
        _same(F.col("event_id"), F.col("o_event_id")),
        _same(F.col("timestamp"), F.col("o_event_time")),
    ]
    sale_checks = [
        _same(F.col("sale_id"), F.col("o_sale_id")),
        _same(F.col("client_id"), F.col("o_client_id")),
        _same(F.col("price"), F.col("o_price")),
        _same(F.col("items"), F.col("o_items")),
        _same(F.col("changed_field"), F.col("o_changed_field")),
        _same(F.col("new_value").cast("double"), F.col("o_new_value").cast("double")),
        _same(F.col("reason"), F.col("o_reason")),
    ]
    client_checks = [
        _same(F.col("client_id"), F.col("o_client_id")),
        _same(F.col("name"), F.col("o_name")),
        _same(F.col("email"), F.col("o_email")),
    ]

    def all_of(cols):
        return functools.reduce(lambda a, b: a & b, cols)

    ok = all_of(checks) & F.when(is_sales, all_of(sale_checks)).otherwise(all_of(client_checks))
    # A message that no reader returned (its event_id is NULL after the outer join) is not ok.
    read_back = F.col("event_id").isNotNull() | F.col("o_event_id").isNull()
    return joined.select("outbox_id", "topic", F.coalesce(ok & read_back, F.lit(False)).alias("read_ok"))


# Reference SQL (DuckDB, over the tables registered as views under their names).

#: Every outbox row, on its operation's topic, reads back unchanged.
PUBLISH_ROUND_TRIP_SQL = r"""
SELECT outbox_id, domain || '.' || operation || '.v1' AS topic, true AS read_ok FROM outbox
"""
