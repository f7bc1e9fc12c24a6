"""Sales transforms: strict decoding, conforming, payloads, and checks against Python and DuckDB."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tests import rules
from tidelake.operators.sales import all_sales, conform_sale, sales_raw, sales_trusted
from tidelake.schemas import LOG_SCHEMA, SALE_CREATE_SCHEMA, SALE_DELETE_SCHEMA, SALE_UPDATE_SCHEMA
from tidelake.sources.log import parse_strict, read_typed_topic
from tidelake.views import clients as client_views
from tidelake.views import monitoring as monitoring_views
from tidelake.views import publishing as publishing_views
from tidelake.views import sales as views

SCHEMAS = {"create": SALE_CREATE_SCHEMA, "update": SALE_UPDATE_SCHEMA, "delete": SALE_DELETE_SCHEMA}
TOPIC = {"create": "sales.create.v1", "update": "sales.update.v1", "delete": "sales.delete.v1"}


def _typed(spark, op, messages):
    rows = [(None, m.encode(), TOPIC[op], 0, i, None, 0) for i, m in enumerate(messages)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    return parse_strict(log, SCHEMAS[op])


def test_conform_edge_cases(spark):
    creates = _typed(spark, "create", [
        '{"event_id":"a","sale_id":1,"client_id":2,"price":9.5,"items":1,"timestamp":1700000000.1239}',
        '{"event_id":"b","sale_id":1,"client_id":2,"items":1,"raw_timestamp_sec":1704067199.9999,"timestamp":1.0}',
        '{"event_id":"c","sale_id":2}',
        '{"event_id":"c","sale_id":2}',
    ])
    updates = _typed(spark, "update", ['{"event_id":"u","sale_id":1,"changed_field":"price","new_value":12.50,"timestamp":1709164800.5}'])
    deletes = _typed(spark, "delete", ['{"event_id":"d","sale_id":1,"reason":"Cancelation","timestamp":1.001}'])
    unified = all_sales(conform_sale(creates, "create"), conform_sale(updates, "update"), conform_sale(deletes, "delete"))
    rows = {r.event_id + str(i): r for i, r in enumerate(sales_trusted(unified).orderBy("event_id").collect())}
    trusted = sales_trusted(unified).orderBy("event_id").collect()
    assert len(trusted) == 6 and len(rows) == 6
    a, b, c1, c2, d, u = trusted
    assert a.timestamp == datetime(2023, 11, 14, 22, 13, 20, 123000) and a.event_type == "CREATE"
    assert b.timestamp == datetime(2023, 12, 31, 23, 59, 59, 999000) and (b.year, b.month, b.day) == (2023, 12, 31)
    assert c1 == c2 and c1.timestamp is None and (c1.year, c1.month, c1.day) == (None, None, None)
    assert d.timestamp == datetime(1970, 1, 1, 0, 0, 1) and d.reason == "Cancelation" and d.price is None
    assert u.new_value == "12.5" and u.timestamp == datetime(2024, 2, 29, 0, 0, 0, 500000)
    payloads = {r.event_id: json.loads(r.payload) for r in sales_raw(unified).collect()}
    assert list(payloads["b"]) == ["event_id", "sale_id", "client_id", "price", "items", "timestamp"]
    assert payloads["b"]["price"] is None and payloads["b"]["timestamp"] == 1704067199.9999
    assert list(payloads["u"]) == ["event_id", "sale_id", "changed_field", "new_value", "timestamp"]
    assert payloads["u"]["new_value"] == "12.5"
    assert list(payloads["d"]) == ["event_id", "sale_id", "reason", "timestamp"]


def test_number_text_has_no_exponent(spark):
    numbers = {"12345678.9": "12345678.9", "0.0005": "0.0005", "1e7": "10000000.0", "-1.25e-9": "-0.00000000125", "3e22": "3" + "0" * 22 + ".0",
               "-123456789.125": "-123456789.125", "12345678901": "12345678901", "0.0": "0.0", '"SIZE"': "SIZE", "null": None}
    messages = [f'{{"event_id":"u","sale_id":{i},"new_value":{n}}}' for i, n in enumerate(numbers)]
    typed = _typed(spark, "update", messages)
    assert [r.new_value for r in typed.orderBy("sale_id").collect()] == list(numbers.values())


@pytest.mark.parametrize("bad", ["{bad", '{"event_id":"x","sale_id":"7"}'])
def test_malformed_sale_fails(spark, bad):
    with pytest.raises(Exception):
        _typed(spark, "create", ['{"event_id":"ok","sale_id":1}', bad]).collect()


def test_filter_on_decoded_field_never_parses_other_topics(spark):
    # A cancel message with a quoted id sits in the same log; a filter on a decoded field of the
    # create reader must not make the strict decode run on it.
    rows = [
        (None, b'{"event_id":"ok","sale_id":1,"price":5.0}', "sales.create.v1", 0, 0, None, 0),
        (None, b'{"event_id":"x","sale_id":"7","ts":1}', "sales.cancel.v1", 0, 1, None, 0),
    ]
    log_df = spark.createDataFrame(rows, LOG_SCHEMA)
    typed = parse_strict(log_df.where(F.col("topic") == "sales.create.v1"), SALE_CREATE_SCHEMA)
    assert typed.where(F.col("price") > 1).count() == 1


def _python_trusted(tables):
    out = Counter()
    for row in pq.read_table(f"{tables}/sale_log.parquet").to_pylist():
        op = {v: k for k, v in TOPIC.items()}.get(row["topic"])
        if op is None or row["value"] is None:
            continue
        obj = json.loads(row["value"])
        seconds = obj.get("raw_timestamp_sec")
        seconds = obj.get("timestamp") if seconds is None else seconds
        ts = rules.sale_instant(None if seconds is None else float(seconds))
        nv = obj.get("new_value") if op == "update" else None
        nv = None if nv is None else (str(nv) if isinstance(nv, int) else repr(float(nv)))
        out[(
            obj.get("event_id"), obj.get("sale_id"),
            obj.get("client_id") if op == "create" else None,
            None if op != "create" or obj.get("price") is None else float(obj["price"]),
            obj.get("items") if op == "create" else None,
            obj.get("changed_field") if op == "update" else None, nv,
            obj.get("reason") if op == "delete" else None,
            op.upper(), ts,
            None if ts is None else ts.year, None if ts is None else ts.month, None if ts is None else ts.day,
        )] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trusted_against_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = Counter(tuple(r) for r in views.sales_trusted(spark, tables).collect())
    assert got == _python_trusted(tables)


def test_typed_topic_and_branch_law(spark, tables):
    unified = views.all_sales(spark, tables)
    updates = read_typed_topic(spark, f"{tables}/sale_log.parquet", TOPIC["update"], SALE_UPDATE_SCHEMA)
    assert unified.where(F.col("event_type") == "UPDATE").count() == updates.count()
    assert views.sales_raw(spark, tables).count() == unified.count()


def _duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("client_log", "sale_log", "topic_specs", "outbox"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(value, instant=False):
    """Comparable form: instants as naive UTC, zoneless timestamps as they are, bytes as bytes.

    PySpark returns an instant as a naive datetime in the Python process's local zone, and
    DuckDB returns one as an aware datetime; both become naive UTC.
    """
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.astimezone(timezone.utc).replace(tzinfo=None) if instant else value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


REFERENCE = [
    ("read_topics_batch", client_views.read_topics_batch, client_views.CLIENT_MESSAGES_SQL),
    ("decode_envelope", client_views.decode_envelope, client_views.DECODED_CLIENT_MESSAGES_SQL),
    ("parse_client_events", client_views.parse_client_events, client_views.PARSED_CLIENT_EVENTS_SQL),
    ("is_valid_client_id", client_views.is_valid_client_id, client_views.CLIENT_ID_RULE_SQL),
    ("conform_sale_create", views.conform_sale_create, views.CONFORMED_SALE_CREATES_SQL),
    ("conform_sale_delete", views.conform_sale_delete, views.CONFORMED_SALE_DELETES_SQL),
    ("conform_sale_update", views.conform_sale_update, views.CONFORMED_SALE_UPDATES_SQL),
    ("read_typed_topic", views.read_typed_topic, views.TYPED_SALE_UPDATES_SQL),
    ("sales_trusted", views.sales_trusted, views.SALES_TRUSTED_SQL),
    ("latest_sale_event", views.latest_sale_event, views.LATEST_SALE_EVENT_SQL),
    ("read_topics_stream", client_views.read_topics_stream, client_views.CLIENT_MESSAGES_SQL),
    ("stamp_ingest", client_views.stamp_ingest, client_views.STAMPED_CLIENT_EVENTS_SQL),
    ("write_client_raw", client_views.write_client_raw, client_views.STAMPED_CLIENT_EVENTS_SQL),
    ("run_sales", views.run_sales, views.SALES_TRUSTED_SQL),
    ("insert_sales_trusted", views.insert_sales_trusted, views.SALES_TRUSTED_SQL),
    ("run_continuous", views.run_continuous, views.SALES_TRUSTED_SQL),
    ("preview_stream", views.preview_stream, views.TYPED_SALE_CREATES_SQL),
    ("parse_sales_events", views.parse_sales_events, views.PARSED_SALE_EVENTS_SQL),
    ("fan_out", views.fan_out, views.FAN_OUT_SQL),
    ("ensure_sales_tables", views.ensure_sales_tables, views.SALES_TABLE_COLUMNS_SQL),
    ("publish_round_trip", publishing_views.publish_round_trip, publishing_views.PUBLISH_ROUND_TRIP_SQL),
    ("date_parts_padded", client_views.date_parts_padded, client_views.CLIENT_LOG_DATE_PARTS_SQL),
    ("unparseable_client_messages", monitoring_views.unparseable_client_messages,
     monitoring_views.UNPARSEABLE_CLIENT_MESSAGES_SQL),
    ("topic_audit", monitoring_views.topic_audit, monitoring_views.TOPIC_AUDIT_SQL),
    ("retried_messages", monitoring_views.retried_messages, monitoring_views.RETRIED_MESSAGES_SQL),
    ("epoch_to_timestamp", views.epoch_to_timestamp, views.SALE_EVENT_INSTANTS_SQL),
    ("date_parts_int", views.date_parts_int, views.SALE_EVENT_DATE_PARTS_SQL),
    ("sales_partition_counts", views.sales_partition_counts, views.SALES_PARTITION_COUNTS_SQL),
    ("late_sales", views.late_sales, views.LATE_SALES_SQL),
    ("sales_daily_summary", views.sales_daily_summary, views.SALES_DAILY_SUMMARY_SQL),
    ("hot_keys", monitoring_views.hot_keys, monitoring_views.HOT_KEYS_SQL),
]


@pytest.mark.parametrize("name,view,sql", REFERENCE, ids=[r[0] for r in REFERENCE])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder, name, view, sql):
    tables = f"{data_root}/{folder}"
    df = view(spark, tables)
    instants = [isinstance(f.dataType, TimestampType) for f in df.schema.fields]
    got = Counter(tuple(_norm(v, i) for v, i in zip(r, instants)) for r in df.collect())
    con = _duck(tables)
    result = con.execute(sql)
    assert [d[0] for d in result.description] == df.columns
    want = Counter(tuple(_norm(v) for v in r) for r in result.fetchall())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payloads_against_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    members = {
        "sales.create.v1": ["client_id", "price", "items"],
        "sales.update.v1": ["changed_field", "new_value"],
        "sales.delete.v1": ["reason"],
    }
    want = {}
    for row in pq.read_table(f"{tables}/sale_log.parquet").to_pylist():
        if row["topic"] not in members or row["value"] is None:
            continue
        obj = json.loads(row["value"])
        seconds = obj.get("raw_timestamp_sec")
        seconds = obj.get("timestamp") if seconds is None else seconds
        expected = {"event_id": obj.get("event_id"), "sale_id": obj.get("sale_id")}
        for name in members[row["topic"]]:
            value = obj.get(name)
            if name == "new_value" and value is not None:
                value = str(value) if isinstance(value, int) else repr(float(value))
            expected[name] = value
        expected["timestamp"] = seconds
        want[(row["topic"], row["partition"], row["offset"])] = expected
    got = {(r.topic, r.partition, r.offset): json.loads(r.payload) for r in views.sales_payload(spark, tables).collect()}
    assert set(got) == set(want)
    for key, payload in got.items():
        assert list(payload) == list(want[key])
        for name, value in want[key].items():
            if isinstance(value, float) or isinstance(payload[name], float):
                assert payload[name] == pytest.approx(value, rel=0, abs=0)
            else:
                assert payload[name] == value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_sale_event_against_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = list(_python_trusted(tables).elements())
    best = {}
    for row in rows:
        key = (row[9] is not None, row[9] or datetime.min, row[0] is not None, row[0] or "")
        if row[1] not in best or key > best[row[1]][0]:
            best[row[1]] = (key, row)
    got = {r.sale_id: tuple(r) for r in views.latest_sale_event(spark, tables).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_streamed_outputs_equal_batch_views(spark, tables):
    streamed = views.run_sales(spark, tables)
    batch = views.sales_trusted(spark, tables)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    preview = views.preview_stream(spark, tables)
    typed = read_typed_topic(spark, f"{tables}/sale_log.parquet", TOPIC["create"], SALE_CREATE_SCHEMA)
    assert preview.exceptAll(typed).isEmpty() and typed.exceptAll(preview).isEmpty()
