"""Client lake zones: Parquet directories partitioned by zero-padded year, month and day.

Zones fed by a streaming sink keep a ``_spark_metadata`` log, and readers see only committed
files. Batch writes never go into such a directory (their files would be invisible); rebuilds
write into a new root instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelake.schemas import DATE_PARTITIONS
from tidelake.sources.fs import path_exists
from tidelake.sources.log import KEEP_ALL_FILES


def read_zone(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a zone with its declared schema; a zone never written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_zone_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a zone's committed files; new files of later commits arrive as new rows."""
    return spark.readStream.schema(schema).options(**KEEP_ALL_FILES).parquet(path)


def write_zone(df: DataFrame, path: str, partition_by: tuple[str, ...] = DATE_PARTITIONS) -> bool:
    """Append a batch to a zone, partitioned by date parts; skip it when there are no rows.

    Returns whether anything was written. A skipped write creates no directory or file.
    """
    return skip_if_empty(df, lambda d: d.write.mode("append").partitionBy(*partition_by).parquet(path))


def start_zone_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    query_name: str | None = None,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = DATE_PARTITIONS,
) -> StreamingQuery:
    """Append a stream to a zone with exactly-once file commits and a durable checkpoint.

    ``trigger`` defaults to ``{"availableNow": True}``: process what is there, then stop.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def skip_if_empty(df: DataFrame, write: Callable[[DataFrame], object]) -> bool:
    """Run ``write(df)`` unless the batch has no rows; returns whether it ran.

    The check looks for a single row, so it stops at the first non-empty partition.
    """
    if df.isEmpty():
        return False
    write(df)
    return True


def _zone_write(df: DataFrame, path: str, checkpoint: str | None, trigger: dict | None):
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming zone write needs a checkpoint")
        return start_zone_stream(df, path, checkpoint, trigger=trigger)
    return write_zone(df, path)


def write_client_raw(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every client message, valid or not, to the raw zone by ingest day (streaming)."""
    return start_zone_stream(stream, path, checkpoint, trigger=trigger)


def write_client_dlq(df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Append rejected rows to the DLQ zone by processing day.

    A stream starts a checkpointed query (returned); a batch is appended unless empty (returns
    whether it was written).
    """
    return _zone_write(df, path, checkpoint, trigger)


def write_client_processed(df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Append accepted rows to the processed zone by processing day, as ``write_client_dlq``."""
    return _zone_write(df, path, checkpoint, trigger)
