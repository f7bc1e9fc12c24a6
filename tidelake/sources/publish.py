"""Publishing change events: outbox rows become keyless JSON messages on their operation's topic.

Each message is one UTF-8 JSON object with ``event_id``, the operation's fields and ``timestamp``
(event seconds), NULL fields written as null. The topic is ``<domain>.<operation>.v1``. Messages
go to Kafka, or are appended to a log directory partitioned by topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.schemas import LOG_SCHEMA
from tidelake.sources.fs import path_exists
from tidelake.sources.log import LogSource

#: Message fields per (domain, operation), between event_id and timestamp, in order.
MESSAGE_FIELDS = {
    ("clients", "create"): ("client_id", "name", "email"),
    ("clients", "update"): ("client_id", "changed_field", "new_value"),
    ("clients", "delete"): ("client_id", "reason"),
    ("sales", "create"): ("sale_id", "client_id", "price", "items"),
    ("sales", "update"): ("sale_id", "changed_field", "new_value"),
    ("sales", "delete"): ("sale_id", "reason"),
}


def _field(domain: str, name: str) -> Column:
    # A sales update carries its new value as a JSON number; the outbox holds it as decimal text.
    if domain == "sales" and name == "new_value":
        return F.col(name).cast("double").alias(name)
    return F.col(name)


def message_value(domain: str, operation: str) -> Column:
    """The JSON text of one operation's message, keys in order, NULL fields kept."""
    fields = [F.col("event_id")]
    fields += [_field(domain, name) for name in MESSAGE_FIELDS[(domain, operation)]]
    fields.append(F.col("event_time").alias("timestamp"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """One message per outbox row: outbox_id, topic, NULL key, JSON value text, timestamp = created_at.

    Rows queued twice give two messages.
    """
    value = None
    for (domain, operation) in MESSAGE_FIELDS:
        cond = (F.col("domain") == domain) & (F.col("operation") == operation)
        branch = message_value(domain, operation)
        value = F.when(cond, branch) if value is None else value.when(cond, branch)
    value = value.otherwise(F.raise_error(F.concat_ws(" ", F.lit("unknown outbox operation:"), "domain", "operation")))
    topic = F.concat_ws(".", F.col("domain"), F.col("operation"), F.lit("v1"))
    return outbox.select(
        "outbox_id",
        topic.alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.col("created_at").alias("timestamp"),
        "event_id",
    )


def publish_events(outbox: DataFrame, log: LogSource | str, partitions: int = 1) -> DataFrame:
    """Append one message per outbox row to the log; return the messages with their positions.

    For a log directory, a message's partition is a hash of its event id (keyless messages may
    go to any partition) and offsets continue after the log's highest one: unique and rising
    within each partition, assigned without a shuffle. The messages are checkpointed first, so
    what is returned is exactly what was written. For Kafka the broker assigns positions.
    """
    spark = outbox.sparkSession
    log = LogSource(path=log) if isinstance(log, str) else log
    messages = outbox_messages(outbox)
    if log.kind == "kafka":
        messages.select("topic", "key", F.col("value").cast("binary").alias("value")).write.format(
            "kafka"
        ).options(**log.options).save()
        return messages.drop("event_id")
    base = 0
    if path_exists(spark, log.path):
        top = spark.read.schema(LOG_SCHEMA).parquet(log.path).agg(F.max("offset").alias("m")).first()["m"]
        base = 0 if top is None else top + 1
    positioned = messages.select(
        "outbox_id",
        "topic",
        F.pmod(F.xxhash64("event_id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        "key",
        "value",
        "timestamp",
    ).checkpoint(eager=True)
    (
        positioned.select(
            "key",
            F.col("value").cast("binary").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.lit(0).alias("timestampType"),
        )
        .write.mode("append")
        .partitionBy("topic")
        .parquet(log.path)
    )
    return positioned
