"""The message log: flat tables and topic-partitioned directories, batch and streaming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidelake.schemas import LOG_SCHEMA
from tidelake.sources.fs import is_file, list_child_dirs, path_exists
from tidelake.sources.log import read_topics_batch, read_topics_stream
from tidelake.sources.snapshot import expire_versions, hold_snapshot, read_snapshot, stored_versions, version_path, write_snapshot


def _rows(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.select(*LOG_SCHEMA.fieldNames()).collect())


def test_partitioned_directory_reads_like_flat_table(spark, tables, scratch):
    flat = f"{tables}/client_log.parquet"
    spark.read.parquet(flat).write.partitionBy("topic").parquet(f"{scratch}/log")
    from_flat = read_topics_batch(spark, flat)
    from_dir = read_topics_batch(spark, f"{scratch}/log")
    assert _rows(from_flat) == _rows(from_dir)
    plan = from_dir._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan and "RLIKE(topic" in plan


def test_stream_equals_batch(spark, tables, scratch):
    flat = f"{tables}/client_log.parquet"
    (
        read_topics_stream(spark, flat)
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    streamed = spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/out")
    assert _rows(streamed) == _rows(read_topics_batch(spark, flat))
    assert streamed.where(F.col("topic") == "clients.create.v2").isEmpty()


def test_file_system_helpers(spark, tables, scratch):
    assert is_file(spark, f"{tables}/client_log.parquet")
    assert not path_exists(spark, f"{scratch}/missing")
    assert list_child_dirs(spark, f"{scratch}/missing") == []
    assert not read_snapshot(spark, f"{scratch}/missing").exists


def test_zone_writers_skip_empty_batches_and_stream(spark, scratch):
    from tidelake.schemas import CLIENT_DLQ_SCHEMA
    from tidelake.sources.zones import read_zone, write_client_dlq

    empty = spark.createDataFrame([], CLIENT_DLQ_SCHEMA)
    assert write_client_dlq(empty, f"{scratch}/dlq") is False
    assert not path_exists(spark, f"{scratch}/dlq")
    row = spark.createDataFrame(
        [("e", 1, "n", None, "{}", "invalid_name", None, "clients.update.v1", "2024", "03", "16")], CLIENT_DLQ_SCHEMA
    )
    assert write_client_dlq(row, f"{scratch}/dlq") is True
    row.write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(CLIENT_DLQ_SCHEMA).parquet(f"{scratch}/src")
    write_client_dlq(stream, f"{scratch}/dlq2", f"{scratch}/ckpt").awaitTermination()
    assert read_zone(spark, f"{scratch}/dlq", CLIENT_DLQ_SCHEMA).count() == 1
    assert read_zone(spark, f"{scratch}/dlq2", CLIENT_DLQ_SCHEMA).collect() == row.collect()


def test_exact_wait_covers_rate_limited_file_sources(spark, scratch):
    import json
    import time

    from tidelake.sources.log import LogSource
    from tidelake.streaming import await_caught_up, stop_all

    for i in range(3):
        value = json.dumps({"event_id": f"e{i}"}).encode()
        spark.createDataFrame(
            [(None, value, "clients.create.v1", 0, i, None, 0)], LOG_SCHEMA
        ).write.mode("append").partitionBy("topic").parquet(f"{scratch}/log")
    source = LogSource(path=f"{scratch}/log", options={"maxFilesPerTrigger": "1"})
    since = time.time() * 1000
    query = (
        read_topics_stream(spark, source)
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .trigger(processingTime="1 second")
        .start()
    )
    await_caught_up([query], timeout_seconds=120, since_ms=since, exact=True)
    stop_all([query])
    assert spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/out").count() == 3


def test_held_versions_outlive_newer_ones(spark, scratch):
    with hold_snapshot(spark, scratch) as none:
        assert not none.exists and expire_versions(spark, scratch) == []
    write_snapshot(spark.range(1), scratch)
    with hold_snapshot(spark, scratch) as held:
        for n in (2, 3):
            write_snapshot(spark.range(n), scratch)
        with pytest.raises(Exception):
            write_snapshot(spark.range(4).selectExpr("raise_error('the write stops half way')"), scratch)
        foreign = version_path(scratch, 9)
        spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(foreign)
        assert expire_versions(spark, scratch) == [2, 4] and held.data.count() == 1
        assert stored_versions(spark, scratch) == [1, 3, 9] and read_snapshot(spark, scratch).data.count() == 3
    assert expire_versions(spark, scratch) == [1] and expire_versions(spark, scratch) == []
    assert stored_versions(spark, scratch) == [3, 9]
