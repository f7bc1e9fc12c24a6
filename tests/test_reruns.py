"""Late log files, repeated run times and damaged messages. All messages are made up for the tests."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.test_jobs import _append_log, _client
from tidelake.functions.json import is_json_object
from tidelake.plans.clients import ClientsConfig, run_clients
from tidelake.schemas import CLIENT_RAW_SCHEMA
from tidelake.sources.log import parse_strict
from tidelake.sources.snapshot import latest_complete_version, read_snapshot
from tidelake.sources.zones import read_zone


def _config(scratch):
    return ClientsConfig(f"{scratch}/log", f"{scratch}/lake", f"{scratch}/checkpoints")


def _clients(spark, config):
    return {r.client_id for r in read_snapshot(spark, config.snapshot_root).data.collect()}


def test_repeated_run_time_keeps_new_clients(spark, scratch):
    config = _config(scratch)
    for client in (1, 2):
        _append_log(spark, config.log, [_client(f"e{client}", client, "Ann", 1e9, "a@b.c")], start_offset=client)
        run_clients(spark, config, "2024-03-02 01:00:00")
    assert _clients(spark, config) == {1, 2}
    version = latest_complete_version(spark, config.snapshot_root)
    run_clients(spark, config, "2024-03-02 01:00:00")
    assert latest_complete_version(spark, config.snapshot_root) == version
    with pytest.raises(ValueError):
        run_clients(spark, config, "2024-03-01 01:00:00")


def test_repeated_run_stopped_early_is_caught_up(spark, scratch):
    config = _config(scratch)
    runs = (("2024-03-02 01:00:00", None), ("2024-03-02 01:00:00", "processed"), ("2024-03-03 01:00:00", None))
    for client, (run_ts, stop_after) in enumerate(runs, 1):
        messages = [_client(f"e{client}", client, "Ann", 1e9, "a@b.c"), _client(f"f{client}", 9, "Bob", 1e9 - client, "b@b.c")]
        _append_log(spark, config.log, messages[: 1 if client == 3 else 2], start_offset=2 * client)
        run_clients(spark, config, run_ts, stop_after=stop_after)
    assert _clients(spark, config) == {1, 2, 3, 9}
    # Of two events processed at the same time the later one stays, whichever run brought it.
    assert read_snapshot(spark, config.snapshot_root).data.where("client_id = 9").first().event_id == "f1"


def test_old_log_files_are_read(spark, scratch):
    config = _config(scratch)
    _append_log(spark, config.log, [_client("e1", 1, "Ann", 1e9, "a@b.c")])
    run_clients(spark, config, "2024-03-02 01:00:00")
    known = set(glob.glob(f"{config.log}/**/*.parquet", recursive=True))
    _append_log(spark, config.log, [_client("e2", 2, "Bob", 1e9, "b@b.c")], start_offset=1)
    for path in set(glob.glob(f"{config.log}/**/*.parquet", recursive=True)) - known:
        os.utime(path, (1e9, 1e9))
    run_clients(spark, config, "2024-03-03 01:00:00")
    assert read_zone(spark, config.raw_path, CLIENT_RAW_SCHEMA).count() == 2


@pytest.mark.parametrize("value", ["", "  ", '{"a":"x"} tail', '{"a":"x"}{"a":"y"}', '{"a":"x"},{"a":"y"}', "[1]"])
def test_only_one_json_object_is_accepted(spark, value):
    rows = spark.createDataFrame([(value,)], "value string")
    assert not rows.select(is_json_object("value")).first()[0]
    from pyspark.sql.types import StructType

    with pytest.raises(Exception, match="not one JSON object|MALFORMED_RECORD"):
        parse_strict(rows.select(F.col("value").cast("binary")), StructType.fromDDL("a string")).collect()


def test_one_json_object_with_space_around_is_accepted(spark):
    rows = spark.createDataFrame([(" " + json.dumps({"a": "}{"}) + "\n",)], "value string")
    assert rows.select(is_json_object("value")).first()[0]
