"""Client views over the standard tables: per-message steps, zones, snapshot and job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.dates import date_parts_padded as padded_parts
from tidelake.functions.text import fold_accents as fold
from tidelake.operators import clients as ops
from tidelake.operators.envelope import decode_envelope as decode
from tidelake.operators.envelope import parse_client_events as parse
from tidelake.operators.envelope import stamp_ingest as stamp_ingest_op
from tidelake.operators.envelope import stamp_processed as stamp_processed_op
from tidelake.operators.latest import CLIENT_ORDER
from tidelake.operators.latest import latest_per_key as latest
from tidelake.operators.latest import union_evolving as union_ev
from tidelake.plans import clients as job
from tidelake.schemas import (
    CLIENT_DLQ_SCHEMA,
    CLIENT_PROCESSED_SCHEMA,
    CLIENT_RAW_SCHEMA,
    CLIENT_SNAPSHOT_SCHEMA,
    LOG_SCHEMA,
)
from tidelake.session import new_work_root, prepare_session
from tidelake.sources import log as logsrc
from tidelake.sources.snapshot import read_snapshot as read_snap
from tidelake.sources.snapshot import write_snapshot as write_snap
from tidelake.sources.zones import read_zone, write_zone
from tidelake.timeutil import epoch_micros
from tidelake.views import NEXT_RUN_TS, RUN_TS, load, table_path

POSITION = ("topic", "partition", "offset")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return logsrc.read_topics_batch(spark, table_path(tables_dir, "client_log"))


def _parsed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed client rows that keep each message's position (topic, partition, offset)."""
    return parse(decode(_log(spark, tables_dir), keep=POSITION))


def _validated(spark: SparkSession, tables_dir: str, keep_position: bool = False) -> DataFrame:
    parsed = _parsed_at(spark, tables_dir) if keep_position else parse(decode(_log(spark, tables_dir)))
    return ops.tag_invalid_reason(parsed)


def stored_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored client snapshot table with the snapshot's declared column types."""
    snap = load(spark, tables_dir, "client_snapshot")
    return snap.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLIENT_SNAPSHOT_SCHEMA.fields])


def read_topics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole retained client log as a bounded table, client v1 topics only."""
    return _log(spark, tables_dir)


def read_topics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the client v1 topics from the earliest position into a file sink; return it read back."""
    prepare_session(spark)
    root = new_work_root(spark, "read-topics-stream")
    stream = logsrc.read_topics_stream(spark, table_path(tables_dir, "client_log"))
    (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/out")


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source topic, key and value as text, and the log timestamp, per client message."""
    return decode(_log(spark, tables_dir))


def parse_client_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client messages with their five JSON fields parsed permissively."""
    return parse(decode(_log(spark, tables_dir)))


def stamp_ingest(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Parsed client rows with the run's ingest time and its date parts: the raw zone's rows."""
    return stamp_ingest_op(parse(decode(_log(spark, tables_dir))), run_ts)


def stamp_processed(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Normalised client rows with the run's processing time and date, by message position."""
    normalized = ops.normalize_client(_parsed_at(spark, tables_dir))
    return stamp_processed_op(normalized, run_ts).select(
        *POSITION, "name", "email", "name_norm", "email_norm", "processed_at", "ingestion_date"
    )


def date_parts_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded UTC year, month and day of each client message's log timestamp."""
    log = _log(spark, tables_dir)
    return log.select(*POSITION, *[c.alias(n) for n, c in padded_parts("timestamp").items()])


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent-folded name and email of every client message."""
    parsed = _parsed_at(spark, tables_dir)
    return parsed.select(*POSITION, fold("name").alias("name_folded"), fold("email").alias("email_folded"))


def normalize_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed and normalised name and email of every client message."""
    normalized = ops.normalize_client(_parsed_at(spark, tables_dir))
    return normalized.select(*POSITION, "name", "email", "name_norm", "email_norm")


def is_valid_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email rule per client message; NULL when the email is missing."""
    return _validated(spark, tables_dir, True).select(*POSITION, "email_norm", "email_ok")


def is_valid_client_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client-id rule per client message."""
    return _validated(spark, tables_dir, True).select(*POSITION, "client_id", "client_id_ok")


def is_valid_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name rule per client message."""
    return _validated(spark, tables_dir, True).select(*POSITION, "name_norm", "name_ok")


def tag_invalid_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing rule per client message, or NULL."""
    return _validated(spark, tables_dir, True).select(*POSITION, "invalid_reason")


def client_dlq(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Rejected client messages as dead-letter rows of one run."""
    return ops.client_dlq(_validated(spark, tables_dir), run_ts)


def client_processed(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Accepted client messages as processed rows of one run."""
    return ops.client_processed(_validated(spark, tables_dir), run_ts)


def latest_per_key(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """One processed row per client from a single run, by processing order."""
    return latest(client_processed(spark, tables_dir, run_ts), ["client_id"], CLIENT_ORDER)


def union_evolving(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """The stored snapshot's rows with one run's processed rows, although their columns differ."""
    return union_ev(stored_snapshot(spark, tables_dir), client_processed(spark, tables_dir, run_ts))


def _seeded_snapshot_root(spark: SparkSession, tables_dir: str, label: str) -> str:
    """A new snapshot root whose first version is the stored snapshot table."""
    root = f"{new_work_root(spark, label)}/snapshot"
    write_snap(stored_snapshot(spark, tables_dir), root)
    return root


def upsert_latest(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Merge one run's processed rows into the stored snapshot; return the new snapshot.

    Every new row carries the run time, so when that is later than the stored snapshot's newest
    row the new rows win outright and the cheaper anti-join merge applies.
    """
    root = _seeded_snapshot_root(spark, tables_dir, "upsert-latest")
    newest = read_snap(spark, root).data.agg(F.max(F.unix_micros("processed_at")).alias("m")).first()["m"]
    later = newest is None or epoch_micros(run_ts) > newest
    job.upsert_latest(spark, client_processed(spark, tables_dir, run_ts), root, new_rows_are_later=later)
    return read_snap(spark, root).data


def write_snapshot(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Write the merged snapshot as a new complete version beside the stored one; read it back."""
    return upsert_latest(spark, tables_dir, run_ts)


def write_client_raw(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Drain every client message into a new raw zone; return the zone read back."""
    prepare_session(spark)
    root = new_work_root(spark, "write-client-raw")
    config = job.ClientsConfig(table_path(tables_dir, "client_log"), f"{root}/lake", f"{root}/checkpoints")
    job.drain_to_raw(spark, config, run_ts)
    return read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA)


def write_client_dlq(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Append one run's rejected rows to a new DLQ zone (skipped when none); read it back."""
    path = f"{new_work_root(spark, 'write-client-dlq')}/dlq/clients"
    write_zone(client_dlq(spark, tables_dir, run_ts), path)
    return read_zone(spark, path, CLIENT_DLQ_SCHEMA)


def write_client_processed(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Append one run's accepted rows to a new processed zone (skipped when none); read it back."""
    path = f"{new_work_root(spark, 'write-client-processed')}/processed/clients"
    write_zone(client_processed(spark, tables_dir, run_ts), path)
    return read_zone(spark, path, CLIENT_PROCESSED_SCHEMA)


def clients_config(spark: SparkSession, tables_dir: str, label: str) -> job.ClientsConfig:
    """A fresh lake and checkpoint root over the client log, with the stored snapshot as version 1."""
    root = new_work_root(spark, label)
    config = job.ClientsConfig(table_path(tables_dir, "client_log"), f"{root}/lake", f"{root}/checkpoints")
    write_snap(stored_snapshot(spark, tables_dir), config.snapshot_root)
    return config


def run_clients(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """One full clients run over the whole log; returns the refreshed snapshot."""
    prepare_session(spark)
    config = clients_config(spark, tables_dir, "run-clients")
    job.run_clients(spark, config, run_ts)
    return read_snap(spark, config.snapshot_root).data


def _zone_frames(spark: SparkSession, config: job.ClientsConfig) -> dict[str, DataFrame]:
    return {
        "raw": read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA),
        "dlq": read_zone(spark, config.dlq_path, CLIENT_DLQ_SCHEMA),
        "processed": read_zone(spark, config.processed_path, CLIENT_PROCESSED_SCHEMA),
        "snapshot": read_snap(spark, config.snapshot_root).data,
    }


def _content(df: DataFrame) -> tuple:
    """Row count and sum of row hashes, equal for equal multisets of rows."""
    row = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row)).first())


def run_clients_rerun(
    spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS, next_run_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """Run the clients job twice on the same log, a day apart; report what the second run added.

    Zones and snapshot are compared by content: the number of rows and the sum of their hashes.
    """
    prepare_session(spark)
    config = clients_config(spark, tables_dir, "run-clients-rerun")
    job.run_clients(spark, config, run_ts)
    before = {zone: _content(df) for zone, df in _zone_frames(spark, config).items()}
    job.run_clients(spark, config, next_run_ts)
    after = {zone: _content(df) for zone, df in _zone_frames(spark, config).items()}
    rows = [(zone, after[zone][0] - before[zone][0], after[zone] == before[zone]) for zone in before]
    return spark.createDataFrame(rows, "zone string, rows_added bigint, unchanged boolean")


def rebuild_client_zones(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Rebuild DLQ and processed zones from the whole log into a new root; count what was written."""
    prepare_session(spark)
    root = f"{new_work_root(spark, 'rebuild')}/zones"
    paths = job.rebuild_client_zones(spark, table_path(tables_dir, "client_log"), root, run_ts)
    dlq = read_zone(spark, paths["dlq"], CLIENT_DLQ_SCHEMA).groupBy("source_topic", "invalid_reason").count()
    processed = read_zone(spark, paths["processed"], CLIENT_PROCESSED_SCHEMA).groupBy("source_topic").count()
    return dlq.select(
        F.lit("dlq").alias("zone"), "source_topic", "invalid_reason", F.col("count").alias("rows")
    ).unionByName(
        processed.select(
            F.lit("processed").alias("zone"),
            "source_topic",
            F.lit(None).cast("string").alias("invalid_reason"),
            F.col("count").alias("rows"),
        )
    )


def zone_reconciliation(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Per client topic: rows in the raw, DLQ and processed zones after one run, and whether they balance."""
    prepare_session(spark)
    config = clients_config(spark, tables_dir, "zone-reconciliation")
    job.run_clients(spark, config, run_ts)
    zones = _zone_frames(spark, config)
    counts = [
        zones[z].groupBy("source_topic").agg(F.count(F.lit(1)).alias(f"{z}_rows"))
        for z in ("raw", "dlq", "processed")
    ]
    joined = counts[0].join(counts[1], "source_topic", "left").join(counts[2], "source_topic", "left")
    filled = joined.fillna(0, subset=["dlq_rows", "processed_rows"])
    return filled.select(
        "source_topic",
        "raw_rows",
        "dlq_rows",
        "processed_rows",
        ((F.col("dlq_rows") + F.col("processed_rows")) == F.col("raw_rows")).alias("balanced"),
    )



def zone_files(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Rows and data files per zone and day partition after one run, to watch small-file growth."""
    prepare_session(spark)
    config = clients_config(spark, tables_dir, "zone-files")
    job.run_clients(spark, config, run_ts)
    zones = _zone_frames(spark, config)
    frames = [
        zones[z]
        .select(F.lit(z).alias("zone"), "year", "month", "day", F.input_file_name().alias("file"))
        .groupBy("zone", "year", "month", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))
        for z in ("raw", "dlq", "processed")
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])

# Reference SQL (DuckDB, over the tables registered as views under their names), used to test
# the views above: each states the same result independently of Spark.

#: Client v1 messages with the log's seven columns.
CLIENT_MESSAGES_SQL = r"""
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM client_log
WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
"""

#: Client v1 messages as text: source topic, key, value and log timestamp.
DECODED_CLIENT_MESSAGES_SQL = r"""
SELECT topic AS source_topic, decode(key) AS key, decode(value) AS value, "timestamp" AS kafka_timestamp
FROM client_log
WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
"""

#: Zero-padded UTC date parts of each client v1 message's log timestamp.
CLIENT_LOG_DATE_PARTS_SQL = r"""
SELECT topic, "partition", "offset",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y') AS year,
       strftime("timestamp" AT TIME ZONE 'UTC', '%m') AS month,
       strftime("timestamp" AT TIME ZONE 'UTC', '%d') AS day
FROM client_log
WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
"""

# A JSON member as a 32-bit integer, NULL when absent, not an integer or out of range; and as a
# double, NULL when absent or not a number. Values that are not JSON objects give NULL.
_CLIENT_FIELDS_SQL = r"""
  SELECT *,
    CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS obj
  FROM client_log
  WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
"""

#: Client v1 messages with their five JSON fields parsed permissively.
PARSED_CLIENT_EVENTS_SQL = (
    "SELECT topic AS source_topic, decode(key) AS key, decode(value) AS value,\n"
    "       \"timestamp\" AS kafka_timestamp,\n"
    "       json_extract_string(obj, '$.event_id') AS event_id,\n"
    "       CASE WHEN json_type(obj, '$.client_id') IN ('BIGINT', 'UBIGINT')\n"
    "             AND json_extract_string(obj, '$.client_id')::HUGEINT BETWEEN -2147483648 AND 2147483647\n"
    "            THEN json_extract_string(obj, '$.client_id')::INTEGER END AS client_id,\n"
    "       json_extract_string(obj, '$.name') AS name,\n"
    "       json_extract_string(obj, '$.email') AS email,\n"
    "       CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')\n"
    "            THEN json_extract_string(obj, '$.timestamp')::DOUBLE END AS event_timestamp\n"
    f"FROM ({_CLIENT_FIELDS_SQL})"
)

#: The client-id rule per client v1 message.
CLIENT_ID_RULE_SQL = (
    "SELECT topic, \"partition\", \"offset\", client_id, client_id IS NOT NULL AS client_id_ok FROM (\n"
    "  SELECT topic, \"partition\", \"offset\",\n"
    "         CASE WHEN json_type(obj, '$.client_id') IN ('BIGINT', 'UBIGINT')\n"
    "               AND json_extract_string(obj, '$.client_id')::HUGEINT BETWEEN -2147483648 AND 2147483647\n"
    "              THEN json_extract_string(obj, '$.client_id')::INTEGER END AS client_id\n"
    f"  FROM ({_CLIENT_FIELDS_SQL})\n"
    ")"
)

#: Parsed client v1 messages stamped with the default run's ingest time and its padded date parts.
STAMPED_CLIENT_EVENTS_SQL = (
    "SELECT *, TIMESTAMPTZ '2024-03-16 02:00:00+00' AS ingest_ts, '2024' AS year, '03' AS month, '16' AS day\n"
    f"FROM ({PARSED_CLIENT_EVENTS_SQL})"
)
