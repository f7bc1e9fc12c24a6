"""The message log: a Kafka topic set, or a log directory of Parquet files with Kafka's columns.

A log directory holds the seven columns of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), optionally partitioned by ``topic`` so
topic selection prunes whole directories. Appending new files to it is how messages arrive; a
streaming read picks up only files it has not seen, tracked in its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions.json import json_event
from tidelake.schemas import LOG_SCHEMA, NUMBER_TEXT_FIELD
from tidelake.sources.fs import is_file

#: Client topics read by the clients job (version 1 only); matched against the whole topic name.
CLIENT_TOPIC_PATTERN = r"clients\.(create|update|delete)\.v1"

#: Sales topics read by the sales job, by operation.
SALES_TOPICS = {
    "create": "sales.create.v1",
    "update": "sales.update.v1",
    "delete": "sales.delete.v1",
}


@dataclass(frozen=True)
class LogSource:
    """Where messages come from.

    ``kind`` is ``"directory"`` (Parquet log directory at ``path``) or ``"kafka"`` (``options``
    carries ``kafka.bootstrap.servers`` and any other Kafka source settings). ``options`` also
    carries rate limits, so a first drain of a large retained log commits in bounded
    micro-batches: ``maxFilesPerTrigger`` for a directory, ``maxOffsetsPerTrigger`` for Kafka.
    """

    path: str = ""
    kind: str = "directory"
    options: dict[str, str] = field(default_factory=dict)


#: File streams skip files far older than the newest one. A log file counts whatever its age.
KEEP_ALL_FILES = {"maxFileAge": "36500d"}


def _as_source(log: LogSource | str) -> LogSource:
    return LogSource(path=log) if isinstance(log, str) else log


def topic_matches(pattern: str) -> F.Column:
    """Case-sensitive match of the whole topic name against a regular expression."""
    return F.col("topic").rlike(f"^(?:{pattern})$")


def _read(spark: SparkSession, log: LogSource, streaming: bool, kafka_select: dict[str, str]):
    reader = spark.readStream if streaming else spark.read
    if log.kind == "kafka":
        opts = {"startingOffsets": "earliest", **log.options, **kafka_select}
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
        return reader.format("kafka").options(**opts).load()
    if log.kind != "directory":
        raise ValueError(f"unknown log kind: {log.kind}")
    reader = reader.schema(LOG_SCHEMA).options(**KEEP_ALL_FILES, **log.options)
    path = log.path.rstrip("/")
    if streaming and is_file(spark, path):
        # A streaming file source watches a directory: watch the file's folder for that name only.
        parent, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    return reader.parquet(path).select(*LOG_SCHEMA.fieldNames())


def read_topics(spark: SparkSession, log: LogSource | str, pattern: str, streaming: bool) -> DataFrame:
    """Every message whose whole topic name matches ``pattern``, with the seven log columns."""
    log = _as_source(log)
    df = _read(spark, log, streaming, {"subscribePattern": pattern})
    return df.where(topic_matches(pattern))


def read_topics_batch(spark: SparkSession, log: LogSource | str, pattern: str = CLIENT_TOPIC_PATTERN) -> DataFrame:
    """The whole retained log as a bounded table, keeping topics that match ``pattern``. Used for rebuilds."""
    return read_topics(spark, log, pattern, streaming=False)


def read_topics_stream(spark: SparkSession, log: LogSource | str, pattern: str = CLIENT_TOPIC_PATTERN) -> DataFrame:
    """A stream of every matching message from the earliest position."""
    return read_topics(spark, log, pattern, streaming=True)


def read_topic(spark: SparkSession, log: LogSource | str, topic: str, streaming: bool) -> DataFrame:
    """Every message on exactly one topic."""
    log = _as_source(log)
    df = _read(spark, log, streaming, {"subscribe": topic})
    return df.where(F.col("topic") == F.lit(topic))


def read_topic_set(spark: SparkSession, log: LogSource | str, topics, streaming: bool) -> DataFrame:
    """Every message on any of the given topics (exact names), as one source."""
    log = _as_source(log)
    names = sorted(set(topics))
    df = _read(spark, log, streaming, {"subscribe": ",".join(names)})
    return df.where(F.col("topic").isin(*names))


def parse_strict(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``value`` as UTF-8 JSON with ``schema`` and flatten it.

    A missing field or JSON null is NULL and other fields are ignored; a value that is not a JSON
    object of these types fails the query.

    The fields are flattened through a generator rather than a projection. The optimizer never
    pushes a filter on generated columns below the generator, so the strict decode only sees rows
    that passed the filters beneath it (such as the topic filter): a filter on a decoded field
    can never make another topic's messages fail this reader.
    """
    event = json_event(F.col("value").cast("string"), schema, strict=True, number_text=NUMBER_TEXT_FIELD)
    return df.select(*keep, F.inline(F.array(event)))


def read_typed_topic(
    spark: SparkSession,
    log: LogSource | str,
    topic: str,
    schema: StructType,
    streaming: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One JSON topic as a typed table (or stream) of its fields, decoded strictly.

    Tombstones (messages with a NULL value) carry no event and yield no row; empty or malformed
    values fail the query.
    """
    messages = read_topic(spark, log, topic, streaming).where(F.col("value").isNotNull())
    return parse_strict(messages, schema, keep)
