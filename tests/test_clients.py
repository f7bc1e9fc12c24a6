"""Client transforms: edge cases on small rows, and a brute-force check over whole tables."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rules
from tidelake.operators.clients import client_dlq, client_processed, tag_invalid_reason
from tidelake.operators.envelope import decode_envelope, parse_client_events
from tidelake.operators.latest import CLIENT_ORDER, latest_per_key, union_evolving
from tidelake.schemas import LOG_SCHEMA
from tidelake.views import clients as views

RUN_TS = "2024-03-16 02:00:00"

# Client messages made up for the test, each with the reason it must get (None: accepted).
EDGE_CASES = [
    ('{"client_id":1,"name":" JOÃO  dias ","email":" Á@B.co "}', None),
    ('{"client_id":1,"name":"o\'neil mary-jane"}', None),
    ('{"client_id":-1,"name":"Ana","email":"a@b..c"}', None),
    ('{"client_id":1,"name":"Ana","email":"a@b.c\\n"}', None),
    ('{"client_id":1,"name":"\\t"}', None),
    ('{"client_id":1,"name":"\\u00a0"}', None),
    ('{"client_id":1,"name":"Ana","email":""}', "invalid_email"),
    ('{"name":"","email":"a@b"}', "invalid_email"),
    ('{"client_id":"7","name":"Ana"}', "invalid_client_id"),
    ('{"client_id":1.9,"name":"Ana"}', "invalid_client_id"),
    ('{"client_id":3000000000,"name":"Ana"}', "invalid_client_id"),
    ("{bad", "invalid_client_id"),
    ("", "invalid_client_id"),
    (None, "invalid_client_id"),
    ('{"client_id":1,"name":"   "}', "invalid_name"),
    ('{"client_id":1,"changed_field":"email","new_value":"a@b.c"}', "invalid_name"),
    ('{"client_id":1,"reason":"User request"}', "invalid_name"),
]


def _log(spark, values, topic="clients.create.v1"):
    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA).withColumn(
        "timestamp", F.lit("2024-03-01 00:00:00").cast("timestamp")
    )


def test_edge_cases(spark):
    log = _log(spark, [v for v, _ in EDGE_CASES])
    tagged = tag_invalid_reason(parse_client_events(decode_envelope(log, keep=("offset",))))
    got = {r.offset: r for r in tagged.collect()}
    for i, (_, reason) in enumerate(EDGE_CASES):
        assert got[i].invalid_reason == reason, (i, EDGE_CASES[i])
    assert got[0].name_norm == "Joao  Dias" and got[0].email_norm == "a@b.co"
    assert got[1].name_norm == "O'neil Mary-jane" and got[1].email_norm is None
    assert got[5].name_norm == " "


def test_split_keeps_originals_and_counts(spark):
    log = _log(spark, [v for v, _ in EDGE_CASES])
    validated = tag_invalid_reason(parse_client_events(decode_envelope(log)))
    dlq, processed = client_dlq(validated, RUN_TS), client_processed(validated, RUN_TS)
    assert dlq.count() + processed.count() == len(EDGE_CASES)
    first = processed.where(F.col("name") == "Joao  Dias").first()
    assert first.email == "a@b.co" and (first.year, first.month, first.day) == ("2024", "03", "16")
    bad = dlq.where(F.col("invalid_reason") == "invalid_email").orderBy("value").first()
    assert bad.value is not None and bad.processed_at is not None
    assert set(dlq.columns) >= {"value", "invalid_reason"} and "value" not in processed.columns


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_whole_table_against_python_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    log = pq.read_table(f"{tables}/client_log.parquet").to_pylist()
    want = Counter()
    for row in log:
        if row["topic"] not in ("clients.create.v1", "clients.update.v1", "clients.delete.v1"):
            continue
        parsed = rules.parse_client(row["value"])
        want[(row["topic"], row["partition"], row["offset"], rules.normalize_name(parsed["name"]),
              rules.normalize_email(parsed["email"]), rules.invalid_reason(parsed))] += 1
    got = Counter(
        (r.topic, r.partition, r.offset, r.name_norm, r.email_norm, r.invalid_reason)
        for r in views._validated(spark, tables, keep_position=True)
        .select("topic", "partition", "offset", "name_norm", "email_norm", "invalid_reason")
        .collect()
    )
    assert got == want


def test_client_views_balance(spark, tables):
    dlq = views.client_dlq(spark, tables)
    processed = views.client_processed(spark, tables)
    raw = views.read_topics_batch(spark, tables)
    assert dlq.count() + processed.count() == raw.count()
    assert dlq.where(F.col("invalid_reason").isNull()).isEmpty()
    assert processed.where(F.col("client_id").isNull() | (F.length("name") == 0)).isEmpty()


def test_other_topics_ignored(spark, tables):
    topics = {r.topic for r in views.read_topics_batch(spark, tables).select("topic").distinct().collect()}
    assert topics == {"clients.create.v1", "clients.update.v1", "clients.delete.v1"}


def test_latest_per_key_order_and_nulls(spark):
    rows = [
        (1, "a", 10.0, "2024-03-01"),
        (1, "b", 10.0, "2024-03-01"),
        (1, "c", None, "2024-03-01"),
        (2, "x", 5.0, "2024-03-02"),
        (2, "y", 9.0, "2024-03-01"),
        (None, "n", 1.0, "2024-03-01"),
    ]
    df = spark.createDataFrame(rows, "client_id int, event_id string, event_timestamp double, d string").withColumn(
        "processed_at", F.col("d").cast("timestamp")
    )
    got = {r.client_id: r.event_id for r in latest_per_key(df, ["client_id"], CLIENT_ORDER).collect()}
    assert got == {1: "b", 2: "x", None: "n"}


def test_union_evolving_both_ways(spark):
    stored = spark.createDataFrame([(1, "a", "gold")], "client_id int, name string, tier string")
    extra = spark.createDataFrame([(2, "b", "t", 5)], "client_id int, name string, tier string, more int")
    cut = union_evolving(stored, extra)
    assert cut.columns == ["client_id", "name", "tier"] and cut.count() == 2
    lacking = spark.createDataFrame([(3, "c", 7)], "client_id int, name string, other int")
    padded = union_evolving(stored, lacking)
    assert padded.columns == ["client_id", "name", "tier", "other"]
    rows = {r.client_id: r for r in padded.collect()}
    assert rows[1].other is None and rows[3].tier is None


def test_upsert_law_and_idempotence(spark, tables):
    snap = views.upsert_latest(spark, tables)
    assert snap.count() == snap.select("client_id").distinct().count()
    stored_ids = {r.client_id for r in views.stored_snapshot(spark, tables).select("client_id").collect()}
    new_ids = {r.client_id for r in views.client_processed(spark, tables).select("client_id").collect()}
    assert {r.client_id for r in snap.select("client_id").collect()} == stored_ids | new_ids
    assert snap.where(F.col("client_id").isin(list(new_ids)) & F.col("tier").isNotNull()).isEmpty()


def test_unparseable_listed_messages_go_to_dlq(spark, tables):
    from tidelake.views import monitoring

    bad = monitoring.unparseable_client_messages(spark, tables)
    reasons = views._validated(spark, tables, keep_position=True).select(
        "topic", "partition", "offset", "invalid_reason"
    )
    joined = bad.join(reasons, ["topic", "partition", "offset"])
    assert joined.count() == bad.count()
    assert joined.where(F.col("invalid_reason") != "invalid_client_id").isEmpty()
    assert json.dumps(sorted({r.kind for r in bad.collect()})) != "[]"


def test_latest_per_key_matches_brute_force_with_nulls_and_ties(spark):
    import random
    from datetime import datetime

    rng = random.Random(5)

    def pick(values):
        return rng.choice(values + [None])

    times = [datetime(2024, 3, d) for d in (1, 2, 3)]
    rows = [
        (pick([1, 2, 3, 4]), pick(["a", "b", "c"]), pick([1.0, 2.0, 3.0]), pick(times), i)
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "client_id int, event_id string, event_timestamp double, processed_at timestamp, n int")

    def key(row):
        # Descending with NULLs last: a present value beats NULL, then the greater value wins.
        return tuple((v is not None, v) if v is not None else (False, 0) for v in (row[3], row[2], row[1]))

    best = {}
    for row in rows:
        if row[0] not in best or key(row) > key(best[row[0]]):
            best[row[0]] = row
    got = {r.client_id: key((r.client_id, r.event_id, r.event_timestamp, r.processed_at)) for r in
           latest_per_key(df, ["client_id"], CLIENT_ORDER).collect()}
    assert got == {k: key(v) for k, v in best.items()}
