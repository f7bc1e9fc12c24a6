"""Jobs across runs: reruns, stopped runs, snapshot versions, sales restarts, publishing."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidelake.plans import clients as clients_job
from tidelake.schemas import (
    CLIENT_DLQ_SCHEMA,
    CLIENT_PROCESSED_SCHEMA,
    CLIENT_RAW_SCHEMA,
    LOG_SCHEMA,
)
from tidelake.sources.publish import publish_events
from tidelake.sources.snapshot import read_snapshot, version_path, write_snapshot
from tidelake.sources.zones import read_zone


def _utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _append_log(spark, log_dir, messages, topic="clients.create.v1", start_offset=0):
    """Append made-up messages to a log directory, as a broker would receive them."""
    rows = [
        (None, json.dumps(m).encode(), topic, 0, start_offset + i, _utc("2024-03-01 00:00:00"), 0)
        for i, m in enumerate(messages)
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").partitionBy("topic").parquet(log_dir)


def _client(event_id, client_id, name, ts, email=None):
    return {"event_id": event_id, "client_id": client_id, "name": name, "email": email, "timestamp": ts}


def _zones(spark, config):
    return (
        read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA).count(),
        read_zone(spark, config.dlq_path, CLIENT_DLQ_SCHEMA).count(),
        read_zone(spark, config.processed_path, CLIENT_PROCESSED_SCHEMA).count(),
    )


def test_clients_runs_are_incremental_and_exactly_once(spark, scratch):
    config = clients_job.ClientsConfig(f"{scratch}/log", f"{scratch}/lake", f"{scratch}/ckpt")
    # Only invalid input and no snapshot: no snapshot is created.
    _append_log(spark, config.log, [{"client_id": 1, "name": "  "}])
    first = clients_job.run_clients(spark, config, "2024-03-02 01:00:00")
    assert first.snapshot_version is None and not read_snapshot(spark, config.snapshot_root).exists
    _append_log(spark, config.log, [
        _client("e1", 1, "ana", 100.0),
        _client("e2", 1, "ana b", 200.0),
        _client("e0", 2, "bo", 50.0),
    ], start_offset=10)
    clients_job.run_clients(spark, config, "2024-03-03 01:00:00")
    snap = {r.client_id: r for r in read_snapshot(spark, config.snapshot_root).data.collect()}
    assert snap[1].event_id == "e2" and snap[1].name == "Ana B"
    # Rerun with nothing new: no zone or snapshot write.
    before = _zones(spark, config)
    again = clients_job.run_clients(spark, config, "2024-03-04 01:00:00")
    assert again.snapshot_version is None and _zones(spark, config) == before == (4, 1, 3)
    # An older event arriving later wins, because the snapshot follows processing time; a delete
    # never removes a client.
    _append_log(spark, config.log, [_client("e9", 1, "old", 10.0), {"client_id": 2, "reason": "User request"}],
                start_offset=20)
    clients_job.run_clients(spark, config, "2024-03-05 01:00:00")
    snap = {r.client_id: r for r in read_snapshot(spark, config.snapshot_root).data.collect()}
    assert snap[1].event_id == "e9" and 2 in snap


def test_stopped_run_is_caught_up(spark, scratch):
    config = clients_job.ClientsConfig(f"{scratch}/log", f"{scratch}/lake", f"{scratch}/ckpt")
    _append_log(spark, config.log, [_client("a", 1, "x", 1.0)])
    stopped = clients_job.run_clients(spark, config, "2024-03-02 01:00:00", stop_after="processed")
    assert stopped.snapshot_version is None and not read_snapshot(spark, config.snapshot_root).exists
    _append_log(spark, config.log, [_client("b", 2, "y", 2.0)], start_offset=5)
    clients_job.run_clients(spark, config, "2024-03-02 03:00:00")
    snap = read_snapshot(spark, config.snapshot_root).data
    assert sorted(r.client_id for r in snap.collect()) == [1, 2]
    assert _zones(spark, config) == (2, 0, 2)


def test_snapshot_reader_skips_incomplete_version(spark, scratch):
    root = f"{scratch}/snapshot"
    assert not read_snapshot(spark, root).exists
    v1 = spark.createDataFrame([(1, "a")], "client_id int, event_id string")
    assert write_snapshot(v1, root) == 1
    # A version left without its completion marker, as a crashed writer would leave it.
    spark.createDataFrame([(9, "z")], "client_id int, event_id string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(version_path(root, 2))
    read = read_snapshot(spark, root)
    assert read.version == 1 and [r.client_id for r in read.data.collect()] == [1]
    assert write_snapshot(v1.limit(0), root) is None
    assert write_snapshot(v1, root) == 3


def test_rebuild_refuses_existing_root(spark, scratch, tables):
    paths = clients_job.rebuild_client_zones(spark, f"{tables}/client_log.parquet", f"{scratch}/z", "2024-03-16 02:00:00")
    dlq = read_zone(spark, paths["dlq"], CLIENT_DLQ_SCHEMA).count()
    processed = read_zone(spark, paths["processed"], CLIENT_PROCESSED_SCHEMA).count()
    from tidelake.views import clients as views

    assert dlq + processed == views.read_topics_batch(spark, tables).count()
    with pytest.raises(FileExistsError):
        clients_job.rebuild_client_zones(spark, f"{tables}/client_log.parquet", f"{scratch}/z", "2024-03-16 02:00:00")


def _sale_log(spark, log_dir, n, start):
    msgs = [
        {"event_id": f"s{i}", "sale_id": i, "client_id": 7, "price": 1.5, "items": 1, "timestamp": 1709251200.0 + i}
        for i in range(start, start + n)
    ]
    _append_log(spark, log_dir, msgs, topic="sales.create.v1", start_offset=start)


def test_publish_round_trip_small(spark, scratch):
    # Outbox rows made up for the test, one per operation plus a row queued twice.
    rows = [
        (1, "clients", "create", "e1", 5, None, "Zoë", " a@b.co", None, None, None, None, None, 1.5),
        (2, "clients", "update", "e2", 5, None, None, None, None, None, "email", "x@y.z", None, 2.5),
        (3, "sales", "update", "e3", None, 9, None, None, None, None, "price", "12.50", None, 3.5),
        (4, "sales", "create", "e4", 5, 9, None, None, 10.25, 2, None, None, None, None),
        (5, "sales", "create", "e4", 5, 9, None, None, 10.25, 2, None, None, None, None),
    ]
    schema = (
        "outbox_id bigint, domain string, operation string, event_id string, client_id int, sale_id int, "
        "name string, email string, price double, items int, changed_field string, new_value string, "
        "reason string, event_time double"
    )
    outbox = spark.createDataFrame(rows, schema).withColumn("created_at", F.lit("2024-03-01").cast("timestamp"))
    published = publish_events(outbox, f"{scratch}/log").collect()
    assert len(published) == 5 and len({(r.topic, r.partition, r.offset) for r in published}) == 5
    values = {r.outbox_id: json.loads(r.value) for r in published}
    assert list(values[1]) == ["event_id", "client_id", "name", "email", "timestamp"]
    assert values[1]["name"] == "Zoë" and values[3]["new_value"] == 12.5
    assert values[4]["timestamp"] is None and values[4] == values[5]


def test_upserting_twice_changes_nothing(spark, scratch, tables):
    from tidelake.views import clients as views

    root = f"{scratch}/snapshot"
    write_snapshot(views.stored_snapshot(spark, tables), root)
    new = views.client_processed(spark, tables)
    first = clients_job.upsert_latest(spark, new, root)
    once = read_snapshot(spark, root).data
    second = clients_job.upsert_latest(spark, new, root)
    twice = read_snapshot(spark, root).data
    assert (first, second) == (2, 3)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_batch_rebuild_equals_streaming_run(spark, scratch, tables):
    from tidelake.views import clients as views

    run_ts = "2024-03-16 02:00:00"
    config = clients_job.ClientsConfig(f"{tables}/client_log.parquet", f"{scratch}/lake", f"{scratch}/ckpt")
    clients_job.run_clients(spark, config, run_ts, stop_after="processed")
    paths = clients_job.rebuild_client_zones(spark, config.log, f"{scratch}/rebuilt", run_ts)
    for zone, schema, streamed in (
        ("dlq", CLIENT_DLQ_SCHEMA, config.dlq_path),
        ("processed", CLIENT_PROCESSED_SCHEMA, config.processed_path),
    ):
        a, b = read_zone(spark, streamed, schema), read_zone(spark, paths[zone], schema)
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert views.read_topics_batch(spark, tables).count() == read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA).count()


def test_rate_limited_drain_commits_in_batches(spark, scratch):
    from tidelake.sources.log import LogSource

    log_dir = f"{scratch}/log"
    for i in range(3):
        _append_log(spark, log_dir, [_client(f"r{i}", i, "x", 1.0)], start_offset=i)
    config = clients_job.ClientsConfig(
        LogSource(path=log_dir, options={"maxFilesPerTrigger": "1"}), f"{scratch}/lake", f"{scratch}/ckpt"
    )
    clients_job.drain_to_raw(spark, config, "2024-03-02 01:00:00")
    raw = read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA)
    assert raw.count() == 3
    assert len(spark.read.parquet(config.raw_path).inputFiles()) >= 3


def test_later_rows_merge_matches_general_merge(spark, scratch, tables):
    from tidelake.views import clients as views

    new = views.client_processed(spark, tables)
    results = []
    for i, later in enumerate((False, True)):
        root = f"{scratch}/snapshot{i}"
        write_snapshot(views.stored_snapshot(spark, tables), root)
        clients_job.upsert_latest(spark, new, root, new_rows_are_later=later)
        results.append(read_snapshot(spark, root).data)
    general, fast = results
    assert general.columns == fast.columns
    assert general.exceptAll(fast).isEmpty() and fast.exceptAll(general).isEmpty()


def test_snapshot_from_one_file_is_spread_over_all_tasks(spark, scratch):
    # Clients made up for the test, all in one partition, as a table in a single file is read.
    stored = spark.range(0, 4000, 1, 1).select(F.col("id").alias("client_id"), F.lit("old").alias("name"))
    order = ("name",)
    write_snapshot(stored, scratch)
    new = stored.where("client_id < 40").withColumn("name", F.lit("new"))
    clients_job.upsert_latest(spark, new, scratch, order=order, new_rows_are_later=True)
    tasks = spark.sparkContext.defaultParallelism
    for version in (1, 2):
        rows = spark.read.parquet(version_path(scratch, version))
        files = rows.where("name = 'old'").groupBy(F.input_file_name()).count().collect()
        assert max(f["count"] for f in files) <= 4000 / tasks * 1.5
    assert rows.count() == 4000 and rows.where("name = 'new'").count() == 40


def test_publish_halves_then_run_lands_each_message_once(spark, scratch, tables):
    outbox = spark.read.parquet(f"{tables}/outbox.parquet")
    config = clients_job.ClientsConfig(f"{scratch}/log", f"{scratch}/lake", f"{scratch}/ckpt")
    publish_events(outbox.where(F.col("outbox_id") % 2 == 0), config.log)
    clients_job.run_clients(spark, config, "2024-03-10 01:00:00")
    after_first = _zones(spark, config)
    publish_events(outbox.where(F.col("outbox_id") % 2 == 1), config.log)
    clients_job.run_clients(spark, config, "2024-03-11 01:00:00")
    raw, dlq, processed = _zones(spark, config)
    expected = outbox.where(F.col("domain") == "clients").count()
    assert raw == expected and dlq + processed == raw
    assert 0 < after_first[0] < raw
    ids = read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA).groupBy("event_id").count()
    dupes = outbox.where(F.col("domain") == "clients").groupBy("event_id").count().where("count > 1").count()
    assert ids.where("count > 1").count() == dupes


def test_command_line_runs_both_jobs(spark, scratch, tables):
    from tidelake.__main__ import main

    out = main([
        "clients", "--log", f"{tables}/client_log.parquet", "--log-option", "maxFilesPerTrigger=1",
        "--lake", f"{scratch}/lake",
        "--checkpoints", f"{scratch}/ckpt", "--run-ts", "2024-03-16 02:00:00",
    ])
    assert out["snapshot_version"] == 1
    out = main([
        "sales", "--log", f"{tables}/sale_log.parquet", "--checkpoints", f"{scratch}/sales-ckpt",
        "--warehouse", f"{scratch}/wh", "--namespace", "sales_cli_test",
    ])
    assert spark.table(out["tables"]["sales_trusted"]).count() > 0


def test_zone_files_accounts_for_every_row(spark, tables):
    from tidelake.views import clients as views

    rows = {r.zone: r for r in views.zone_files(spark, tables).collect()}
    messages = views.read_topics_batch(spark, tables).count()
    assert rows["raw"].rows == messages == rows["dlq"].rows + rows["processed"].rows
    assert all(r.files >= 1 and (r.year, r.month, r.day) == ("2024", "03", "16") for r in rows.values())


def test_rerun_view_reports_nothing_added(spark, tables):
    from tidelake.views import clients as views

    rows = {r.zone: (r.rows_added, r.unchanged) for r in views.run_clients_rerun(spark, tables).collect()}
    assert rows == {z: (0, True) for z in ("raw", "dlq", "processed", "snapshot")}
