"""Current-state views and operators against plain-Python statements of their rules."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rules
from tidelake.operators import current as ops
from tidelake.views import current

FOLDERS = ["sf0.001", "odd"]


def low(*values):
    """A sort key in which None comes before any value."""
    return tuple((value is not None, value) if value is not None else (False, 0) for value in values)


def rows_of(data_root, folder, name):
    return pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()


def plain_sales(data_root, folder):
    """Every sale event as (operation, fields, instant)."""
    for message in rows_of(data_root, folder, "sale_log"):
        operation = re.fullmatch(r"sales\.(create|update|delete)\.v1", message["topic"])
        if operation and message["value"] is not None:
            event = json.loads(message["value"])
            seconds = event.get("raw_timestamp_sec")
            seconds = event.get("timestamp") if seconds is None else seconds
            yield operation[1], event, rules.sale_instant(seconds)


def plain_current_sales(data_root, folder):
    events = defaultdict(list)
    for operation, event, at in plain_sales(data_root, folder):
        if event.get("sale_id") is not None:
            events[event["sale_id"]].append((operation, event, at))
    out = {}
    for key, own in events.items():
        def latest(field):
            given = []
            for operation, event, at in own:
                value = event.get(field) if operation == "create" else None
                if operation == "update" and event.get("changed_field") == field != "client_id":
                    value = event.get("new_value")
                    if isinstance(value, (str, bool)) or field == "items" and not (isinstance(value, int) and abs(value) < 2**31):
                        value = None
                if value is not None:
                    given.append((low(at, event.get("event_id")), value))
            return max(given)[1] if given else None

        created = [at for operation, _, at in own if operation == "create"]
        out[key] = (latest("client_id"), latest("price"), latest("items"), bool(created), any(o == "delete" for o, *_ in own),
                    min((at for at in created if at), default=None), max((at for *_, at in own if at), default=None))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_sales(spark, data_root, folder):
    found = {row[0]: tuple(row)[1:] for row in current.current_sales(spark, f"{data_root}/{folder}").collect()}
    assert found == plain_current_sales(data_root, folder)


def test_current_sales_with_odd_events(spark):
    columns = "event_id string, sale_id int, client_id int, price double, items int, changed_field string, new_value string, event_type string, timestamp timestamp_ntz"
    t = [datetime(2024, 3, d) for d in range(1, 9)]
    rows = [
        ("b", 1, 7, 5.0, 2, None, None, "CREATE", t[1]), ("c", 1, None, None, None, "price", "6.5", "UPDATE", t[2]),
        ("d", 1, None, None, None, "price", "cheap", "UPDATE", t[3]), ("e", 1, None, None, None, "items", "2.0", "UPDATE", t[3]),
        ("f", 1, None, None, None, "items", "3000000000", "UPDATE", t[4]), ("g", 1, None, None, None, "Price", "9", "UPDATE", t[4]),
        ("a", 1, None, None, None, "items", "9", "UPDATE", None), ("h", 1, None, None, None, None, None, "DELETE", t[0]),
        ("x", 2, None, None, None, "items", "4", "UPDATE", t[5]), ("x", 2, None, None, None, "items", "3", "UPDATE", t[5]),
        ("y", None, 1, 1.0, 1, None, None, "CREATE", t[5]),
    ]
    trusted = spark.createDataFrame(rows + rows[:3], columns).repartition(4)
    found = {row.sale_id: tuple(row)[1:] for row in ops.current_sales(trusted).collect()}
    assert found == {1: (7, 6.5, 2, True, True, t[1], t[4]), 2: (None, None, 4, False, False, None, t[5])}
    assert ops.current_sales(trusted.limit(0)).count() == 0


def plain_client_messages(data_root, folder):
    for message in rows_of(data_root, folder, "client_log"):
        operation = re.fullmatch(r"clients\.(create|update|delete)\.v1", message["topic"])
        if operation:
            parsed = rules.parse_client(message["value"])
            try:
                event = json.loads(message["value"] or b"")
            except ValueError:
                event = None
            yield operation[1], parsed, event if isinstance(event, dict) else {}


def plain_records(data_root, folder, creates_only):
    """Each client's records as (time, event id, name, email)."""
    records = defaultdict(list)
    for row in rows_of(data_root, folder, "client_snapshot"):
        records[row["client_id"]].append((row["event_timestamp"], row["event_id"], row["name"], row["email"]))
    for operation, parsed, _ in plain_client_messages(data_root, folder):
        if rules.invalid_reason(parsed) is None and (operation == "create" or not creates_only):
            records[parsed["client_id"]].append((parsed["timestamp"], parsed["event_id"], rules.normalize_name(parsed["name"]), rules.normalize_email(parsed["email"])))
    return records


def plain_changes(data_root, folder):
    """Each client's updates and deletes as (operation, order, event, time)."""
    changes = defaultdict(list)
    for operation, parsed, event in plain_client_messages(data_root, folder):
        if operation != "create" and parsed["client_id"] is not None:
            changes[parsed["client_id"]].append((operation, low(parsed["timestamp"], parsed["event_id"]), event, parsed["timestamp"]))
    return changes


def plain_client(records, changes):
    """A client's name, email and latest time out of its records and changes; None if it does not exist."""
    if not records:
        return None
    at, event_id, name, email = max(records, key=lambda r: low(*r))
    after = [change for change in changes if change[1] > low(at, event_id)]
    if any(operation == "delete" for operation, *_ in after):
        return None
    state, times = {"name": name, "email": email}, [at]
    for field, normal, fits in (("name", rules.normalize_name, bool), ("email", rules.normalize_email, rules.email_ok)):
        given = [(when, normal(event["new_value"]), seconds) for operation, when, event, seconds in after
                 if operation == "update" and event.get("changed_field") == field and isinstance(event.get("new_value"), str)]
        given = [g for g in given if fits(g[1])]
        if given:
            state[field] = max(given)[1]
            times.append(max(given)[2])
    return state["name"], state["email"], max((t for t in times if t is not None), default=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_clients(spark, data_root, folder):
    changes = plain_changes(data_root, folder)
    expected = {client: plain_client(records, changes[client]) for client, records in plain_records(data_root, folder, creates_only=True).items()}
    found = {row[0]: tuple(row)[1:] for row in current.current_clients(spark, f"{data_root}/{folder}").collect()}
    assert found == {client: state for client, state in expected.items() if state}


def plain_history(records, changes):
    """A client's periods (name, email, from, to), by working out its state anew at each time."""
    periods, before = [], None
    for time in sorted({r[0] for r in records} | {c[3] for c in changes}, key=low):
        now = plain_client([r for r in records if low(r[0]) <= low(time)], [c for c in changes if low(c[3]) <= low(time)])
        now = now and now[:2]
        if now != before:
            if before:
                periods[-1][3] = time
            if now:
                periods.append([*now, time, None])
            before = now
    return [tuple(period) for period in periods]


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_history(spark, data_root, folder):
    changes = plain_changes(data_root, folder)
    records = plain_records(data_root, folder, creates_only=True)
    expected = [(client, *period) for client, own in records.items() for period in plain_history(own, changes[client])]
    found = [tuple(row) for row in current.client_history(spark, f"{data_root}/{folder}").collect()]
    assert sorted(found, key=lambda row: low(*row)) == sorted(expected, key=lambda row: low(*row))


def test_client_history_across_spans(spark):
    """Made-up changes of one client: undated, of one time, without effect, and a new start after a delete."""
    columns = "client_id int, kind string, event_timestamp double, event_id string, name string, email string"
    record = spark.createDataFrame([(1, None, "a", "Ana", "a@x.io"), (2, 5.0, "a", "Bo", None)], "client_id long, event_timestamp double, event_id string, name string, email string")
    rows = [(1, "name", 10.0, "b", "Eva", None), (1, "name", 10.0, "c", "Ida", None), (1, "name", 25.0, "d", "Ida", None),
            (1, "email", 31.0, "e", None, "i@x.io"), (1, "delete", 90.0, "f", None, None), (1, "name", 95.0, "g", "Liv", None),
            (1, "record", 200.0, "h", "Ida", "i@x.io"), (3, "delete", 1.0, "a", None, None), (3, "name", 2.0, "b", "Una", None)]
    changes = spark.createDataFrame(rows + rows[:4], columns).repartition(3)
    expected = [(1, "Ana", "a@x.io", None, 10.0), (1, "Ida", "a@x.io", 10.0, 31.0), (1, "Ida", "i@x.io", 31.0, 90.0),
                (1, "Ida", "i@x.io", 200.0, None), (2, "Bo", None, 5.0, None)]
    for span in (1, 20, 10_000):
        found = [tuple(row) for row in ops.client_history(record, changes, span_seconds=span).collect()]
        assert sorted(found, key=lambda row: low(*row)) == expected
    assert ops.client_history(record.limit(0), changes.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_get_the_record_of_their_time(spark, data_root, folder):
    records = plain_records(data_root, folder, creates_only=False)
    expected = []
    for operation, event, at in plain_sales(data_root, folder):
        if operation == "create":
            old = [r for r in records[event.get("client_id")] if r[0] is not None and at is not None and rules.sale_instant(r[0]) <= at]
            time, event_id, name, email = max(old, key=lambda r: low(*r), default=(None,) * 4)
            expected.append((event.get("event_id"), event.get("sale_id"), event.get("client_id"), event.get("price"), event.get("items"), at, event_id, name, email, time))
    found = [tuple(row) for row in current.enrich_sales(spark, f"{data_root}/{folder}").collect()]
    assert sorted(found, key=lambda r: low(*r)) == sorted(expected, key=lambda r: low(*r))
    assert any(row[6] for row in found)


def test_a_busy_client_is_spread_over_time(spark):
    sales = spark.range(4000).select(F.lit(1).alias("client_id"), F.col("id").cast("string").alias("event_id"),
                                     F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("timestamp"))
    records = spark.range(0, 4000, 50).select(F.lit(1).alias("client_id"), (F.col("id") * 60.0).alias("event_timestamp"),
                                              F.col("id").cast("string").alias("event_id"), F.lit("n").alias("name"), F.lit(None).cast("string").alias("email"))
    found = ops.enrich_sales(sales, records)
    assert "_span" in found._jdf.queryExecution().executedPlan().toString()
    assert all(int(row.client_event_id) == int(row.event_id) // 50 * 50 for row in found.collect())
    assert found.count() == 4000 and ops.enrich_sales(sales, records.limit(0)).where("client_event_id is null").count() == 4000


def test_client_360(spark, tables, data_root):
    found = {row.client_id: row for row in current.client_360(spark, tables).collect()}
    bought = defaultdict(list)
    for client, price, items, _, deleted, created_at, _ in plain_current_sales(data_root, "sf0.001").values():
        if client is not None:
            bought[client].append((price or 0, items or 0, deleted, created_at))
    known = plain_records(data_root, "sf0.001", creates_only=False)
    assert set(found) == set(known) | set(bought)
    for client, row in found.items():
        live = [sale for sale in bought[client] if not sale[2]]
        assert (row.sales, row.deleted_sales, row.items_total) == (len(live), len(bought[client]) - len(live), sum(s[1] for s in live))
        assert math.isclose(row.price_total, sum(s[0] for s in live), abs_tol=1e-6)
        assert row.last_sale_at == max((s[3] for s in live if s[3]), default=None)
        assert (row.name is not None) == (client in known)
