"""The clients job: log -> raw zone -> (DLQ zone, processed zone) -> latest-record snapshot.

Each zone is fed by its own ``availableNow`` streaming query with its own checkpoint, so a run
processes only what arrived since the last one and a rerun with nothing new writes nothing. The
raw zone is read back as a stream for the DLQ and processed zones; they never re-read the log.
The snapshot step merges the processed rows not yet in the snapshot (processed later than the
snapshot's newest row), so a run stopped before it is caught up by the next run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.clients import client_dlq, client_processed, tag_invalid_reason
from tidelake.operators.envelope import (
    CLIENT_EVENT_COLUMNS,
    decode_envelope,
    parse_client_events,
    stamp_ingest,
)
from tidelake.operators.latest import CLIENT_ORDER, latest_per_key, union_evolving
from tidelake.schemas import (
    CLIENT_PROCESSED_SCHEMA,
    CLIENT_RAW_SCHEMA,
)
from tidelake.session import prepare_session
from tidelake.session import stored as stored_table
from tidelake.sources.fs import path_exists
from tidelake.sources.log import CLIENT_TOPIC_PATTERN, LogSource, read_topics_batch, read_topics_stream
from tidelake.sources.snapshot import read_snapshot, write_snapshot
from tidelake.sources.zones import (
    read_zone,
    read_zone_stream,
    write_client_dlq,
    write_client_processed,
    write_client_raw,
    write_zone,
)
from tidelake.streaming.runner import await_all
from tidelake.timeutil import as_utc, from_epoch_micros


@dataclass(frozen=True)
class ClientsConfig:
    """Where the clients job reads and writes. Every location is a setting."""

    log: LogSource | str
    lake_root: str
    checkpoint_root: str
    topic_pattern: str = CLIENT_TOPIC_PATTERN

    @property
    def raw_path(self) -> str:
        return f"{self.lake_root}/raw/clients"

    @property
    def dlq_path(self) -> str:
        return f"{self.lake_root}/dlq/clients"

    @property
    def processed_path(self) -> str:
        return f"{self.lake_root}/processed/clients"

    @property
    def snapshot_root(self) -> str:
        return f"{self.lake_root}/curated/clients/latest"

    def checkpoint(self, zone: str) -> str:
        return f"{self.checkpoint_root}/clients/{zone}"


@dataclass(frozen=True)
class ClientsRun:
    """What one run did: the snapshot version it wrote (None if it wrote none) and whether it stopped early."""

    run_ts: datetime
    snapshot_version: int | None
    stopped_after: str | None


def raw_rows(log_messages: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Client log messages as raw-zone rows: decoded, parsed and stamped with the ingest time."""
    return stamp_ingest(parse_client_events(decode_envelope(log_messages)), run_ts)


def validated_from_raw(raw: DataFrame) -> DataFrame:
    """Raw-zone rows normalised and validated (``invalid_reason`` set on rejects)."""
    parsed = raw.select("source_topic", "key", "value", "kafka_timestamp", *CLIENT_EVENT_COLUMNS)
    return tag_invalid_reason(parsed)


def drain_to_raw(spark: SparkSession, config: ClientsConfig, run_ts: datetime | str) -> None:
    """Process what the log holds into the raw zone and stop; the next drain takes only new messages."""
    prepare_session(spark)
    log = LogSource(path=config.log) if isinstance(config.log, str) else config.log
    if log.kind == "directory" and not path_exists(spark, log.path):
        return  # nothing has arrived yet
    stream = raw_rows(read_topics_stream(spark, log, config.topic_pattern), run_ts)
    write_client_raw(stream, config.raw_path, config.checkpoint("raw")).awaitTermination()


def split_raw(spark: SparkSession, config: ClientsConfig, run_ts: datetime | str) -> None:
    """Feed new raw rows to the DLQ and processed zones, each query with its own checkpoint."""
    prepare_session(spark)
    if not path_exists(spark, config.raw_path):
        return
    validated = validated_from_raw(read_zone_stream(spark, config.raw_path, CLIENT_RAW_SCHEMA))
    queries = [
        write_client_dlq(client_dlq(validated, run_ts), config.dlq_path, config.checkpoint("dlq")),
        write_client_processed(
            client_processed(validated, run_ts), config.processed_path, config.checkpoint("processed")
        ),
    ]
    await_all(queries)


def upsert_latest(
    spark: SparkSession,
    new: DataFrame,
    snapshot_root: str,
    keys: tuple[str, ...] = ("client_id",),
    order: tuple[str, ...] = CLIENT_ORDER,
    new_rows_are_later: bool = False,
) -> int | None:
    """Merge new rows into the stored snapshot and write the result as a new version.

    Whole rows are replaced by processing order and nothing is deleted. With no new rows nothing
    is written and None is returned; otherwise the new version number.

    ``new_rows_are_later`` promises that every new row comes before every stored row in
    ``order`` (true when the new rows were processed after the snapshot's newest row). Then
    only the new rows are ranked, and stored rows pass through an anti-join on the keys: the
    snapshot is neither sorted nor ranked, and when the run's new rows are small the adaptive
    planner broadcasts them so the snapshot is not shuffled at all.
    """
    if new_rows_are_later:
        # Ranked once, in shared storage: the check, the anti-join and the union all read that.
        new = stored_table(latest_per_key(new, keys, order), "new-records")
    if new.isEmpty():
        return None
    stored = read_snapshot(spark, snapshot_root)
    if not stored.exists:
        merged = new if new_rows_are_later else latest_per_key(new, keys, order)
    elif new_rows_are_later:
        kept = stored.data.join(new.select(*keys), list(keys), "left_anti")
        merged = union_evolving(kept, new)
    else:
        merged = latest_per_key(union_evolving(stored.data, new), keys, order)
    return write_snapshot(merged, snapshot_root, known_non_empty=True)


def unmerged_processed(spark: SparkSession, config: ClientsConfig) -> DataFrame:
    """Processed rows as new as the snapshot's newest row or newer, that beat their client's row.

    Rows of the newest run itself count, since a run may be repeated at the same time with more input.
    """
    processed = read_zone(spark, config.processed_path, CLIENT_PROCESSED_SCHEMA)
    stored = read_snapshot(spark, config.snapshot_root)
    if not stored.exists:
        return processed
    # The instant crosses to the driver as epoch microseconds, never as a local-time datetime.
    newest = stored.data.agg(F.max(F.unix_micros("processed_at")).alias("m")).first()["m"]
    if newest is None:
        return processed
    day = f"{from_epoch_micros(newest):%Y%m%d}"
    # The date parts are partition columns: this prunes the days already merged.
    recent = processed.where(
        (F.concat("year", "month", "day") >= F.lit(day))
        & (F.col("processed_at") >= F.timestamp_micros(F.lit(newest)))
    )
    best = latest_per_key(recent, ("client_id",), CLIENT_ORDER)
    # No stored row is newer than these, and one that is older loses: only the newest are compared.
    held = stored.data.where(F.unix_micros("processed_at") == newest)
    best = best.join(held.select("client_id", F.struct(*CLIENT_ORDER).alias("_held")), "client_id", "left")
    beats = F.col("_held").isNull() | (F.struct(*CLIENT_ORDER) > F.col("_held"))
    return best.where(beats).select(*processed.columns)


def newest_processed(spark: SparkSession, config: ClientsConfig) -> datetime | None:
    """The latest processing time in the stored snapshot; None without one."""
    stored = read_snapshot(spark, config.snapshot_root)
    micros = stored.data.agg(F.max(F.unix_micros("processed_at")).alias("m")).first()["m"] if stored.exists else None
    return None if micros is None else from_epoch_micros(micros)


def refresh_snapshot(spark: SparkSession, config: ClientsConfig) -> int | None:
    """Bring the snapshot up to date with every processed row not yet merged."""
    prepare_session(spark)
    new = unmerged_processed(spark, config)
    # Unmerged rows beat the stored row of their client.
    return upsert_latest(spark, new, config.snapshot_root, new_rows_are_later=True)


def run_clients(
    spark: SparkSession,
    config: ClientsConfig,
    run_ts: datetime | str,
    stop_after: str | None = None,
) -> ClientsRun:
    """One run of the clients job. ``stop_after='processed'`` stops before the snapshot step.

    Every row the run writes carries the same ``run_ts``. A run may be repeated at the same time; a
    time before the snapshot's newest row raises an error, since its rows could never win.
    """
    prepare_session(spark)
    newest = newest_processed(spark, config)
    if newest is not None and as_utc(run_ts) < newest:
        raise ValueError(f"run_ts {run_ts} is before the snapshot's newest row, {newest}")
    drain_to_raw(spark, config, run_ts)
    split_raw(spark, config, run_ts)
    if stop_after == "processed":
        return ClientsRun(as_utc(run_ts), None, stop_after)
    return ClientsRun(as_utc(run_ts), refresh_snapshot(spark, config), None)


def rebuild_client_zones(
    spark: SparkSession,
    log: LogSource | str,
    new_root: str,
    run_ts: datetime | str,
    topic_pattern: str = CLIENT_TOPIC_PATTERN,
) -> dict[str, str]:
    """Rebuild the DLQ and processed zones from the whole retained log as one batch.

    Writes under ``new_root``, which must not be fed by a streaming sink. The validated rows are
    checkpointed once so the log is read and folded once for both zones.
    """
    prepare_session(spark)
    if path_exists(spark, new_root):
        raise FileExistsError(f"rebuild target already exists: {new_root}")
    parsed = parse_client_events(decode_envelope(read_topics_batch(spark, log, topic_pattern)))
    validated = tag_invalid_reason(parsed).checkpoint(eager=True)
    paths = {"dlq": f"{new_root}/dlq/clients", "processed": f"{new_root}/processed/clients"}
    write_zone(client_dlq(validated, run_ts), paths["dlq"])
    write_zone(client_processed(validated, run_ts), paths["processed"])
    return paths


def snapshot_regressions(final_snapshot: DataFrame, candidates: DataFrame) -> DataFrame:
    """Clients whose final snapshot row holds an older event than another accepted event of theirs.

    ``candidates`` are every row that competed for the snapshot (the stored rows and all processed
    rows). Because the snapshot follows processing order, an old event processed late can replace
    a newer one; this lists, per such client, the kept event and the newest candidate event
    (greatest event_timestamp, then greatest event_id).
    """
    newest = latest_per_key(
        candidates.where(F.col("event_timestamp").isNotNull()).select(
            "client_id", "event_id", "event_timestamp"
        ),
        ["client_id"],
        ["event_timestamp", "event_id"],
    ).select(
        "client_id",
        F.col("event_id").alias("newest_event_id"),
        F.col("event_timestamp").alias("newest_event_timestamp"),
    )
    kept = final_snapshot.select(
        "client_id",
        F.col("event_id").alias("kept_event_id"),
        F.col("event_timestamp").alias("kept_event_timestamp"),
    )
    regressed = F.col("kept_event_timestamp").isNull() | (
        F.col("newest_event_timestamp") > F.col("kept_event_timestamp")
    )
    return kept.join(newest, "client_id").where(regressed).select(
        F.col("client_id").cast("int").alias("client_id"),
        "kept_event_id",
        "kept_event_timestamp",
        "newest_event_id",
        "newest_event_timestamp",
    )
