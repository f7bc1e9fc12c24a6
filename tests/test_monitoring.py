"""Monitoring jobs against exact and brute-force answers, and the one-run snapshot against Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rules
from tidelake.plans.clients import snapshot_regressions
from tidelake.views import clients as client_views
from tidelake.views import monitoring as views

CLIENT_TOPICS = ("clients.create.v1", "clients.update.v1", "clients.delete.v1")


def _client_rows(tables):
    for row in pq.read_table(f"{tables}/client_log.parquet").to_pylist():
        if row["topic"] in CLIENT_TOPICS:
            yield row, rules.parse_client(row["value"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_lag_exact(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    groups = defaultdict(list)
    for row, parsed in _client_rows(tables):
        if parsed["timestamp"] is None:
            continue
        log_ts = rules.utc(row["timestamp"])
        lag = int(log_ts.timestamp() * 1000) / 1000.0 - parsed["timestamp"]
        groups[(row["topic"], log_ts.date())].append(lag)
    got = {(r.source_topic, r.arrival_date): r for r in views.client_event_lag(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        r = got[key]
        assert r.events == len(lags) and r.min_lag == min(lags) and r.max_lag == max(lags)
        assert math.isclose(r.avg_lag, sum(lags) / len(lags), rel_tol=1e-12, abs_tol=1e-6)
        assert r.late_events == sum(x > 3600 for x in lags) and r.early_events == sum(x < 0 for x in lags)


def test_distinct_clients_within_bound(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = defaultdict(set)
    messages = defaultdict(int)
    for row, parsed in _client_rows(tables):
        if parsed["client_id"] is not None:
            day = rules.utc(row["timestamp"]).date()
            exact[day].add(parsed["client_id"])
            messages[day] += 1
    got = {r.arrival_date: r for r in views.approx_distinct_clients_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert got[day].messages == messages[day]
        assert abs(got[day].clients_approx - len(ids)) <= 0.10 * len(ids)


def test_lag_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lags = defaultdict(list)
    for row, parsed in _client_rows(tables):
        if parsed["timestamp"] is not None:
            ms = int(rules.utc(row["timestamp"]).timestamp() * 1000)
            lags[row["topic"]].append(ms / 1000.0 - parsed["timestamp"])
    for r in views.approx_lag_quantiles(spark, tables).collect():
        values = sorted(lags[r.source_topic])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_one_run_snapshot_against_python(spark, tables):
    stored = {r["client_id"]: r for r in pq.read_table(f"{tables}/client_snapshot.parquet").to_pylist()}
    best = {}
    for row, parsed in _client_rows(tables):
        if rules.invalid_reason(parsed) is not None:
            continue
        key = (parsed["timestamp"] is not None, parsed["timestamp"] or 0.0, parsed["event_id"] or "")
        cid = parsed["client_id"]
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, parsed)
    got = {r.client_id: r for r in client_views.run_clients(spark, tables).collect()}
    assert set(got) == set(stored) | set(best)
    for cid, r in got.items():
        if cid in best:
            want = best[cid][1]
            assert (r.event_id, r.name, r.email, r.tier) == (
                want["event_id"], rules.normalize_name(want["name"]), rules.normalize_email(want["email"]), None
            )
        else:
            assert (r.event_id, r.name, r.tier) == (stored[cid]["event_id"], stored[cid]["name"], stored[cid]["tier"])


def test_snapshot_regressions_small(spark):
    final = spark.createDataFrame(
        [(1, "a", 5.0), (2, "b", 9.0), (3, "c", None)], "client_id int, event_id string, event_timestamp double"
    )
    candidates = spark.createDataFrame(
        [(1, "a", 5.0), (1, "z", 7.0), (1, "y", 7.0), (2, "b", 9.0), (2, "q", 3.0), (3, "c", None), (3, "d", 1.0)],
        "client_id int, event_id string, event_timestamp double",
    )
    got = {r.client_id: (r.newest_event_id, r.newest_event_timestamp) for r in snapshot_regressions(final, candidates).collect()}
    assert got == {1: ("z", 7.0), 3: ("d", 1.0)}


def test_retries_counted_in_raw(spark, tables):
    retried = views.retried_messages(spark, tables).where(F.col("topic").isin(*CLIENT_TOPICS))
    extra = retried.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    raw = client_views.read_topics_batch(spark, tables)
    distinct_payloads = raw.where(F.col("value").isNotNull()).select("topic", "partition", "value").distinct().count()
    with_values = raw.where(F.col("value").isNotNull()).count()
    unusable = views.unparseable_client_messages(spark, tables).where(F.col("kind") != "null").count()
    assert extra <= with_values - distinct_payloads + unusable


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_event_lag_exact(spark, data_root, folder):
    import json

    from tidelake.views import sales as sales_views

    tables = f"{data_root}/{folder}"
    groups = defaultdict(lambda: {"lags": [], "untimed": 0})
    for row in pq.read_table(f"{tables}/sale_log.parquet").to_pylist():
        if row["topic"] not in ("sales.create.v1", "sales.update.v1", "sales.delete.v1") or row["value"] is None:
            continue
        obj = json.loads(row["value"])
        seconds = obj.get("raw_timestamp_sec")
        seconds = obj.get("timestamp") if seconds is None else seconds
        log_ts = rules.utc(row["timestamp"])
        g = groups[(row["topic"], log_ts.date())]
        if seconds is None:
            g["untimed"] += 1
        else:
            g["lags"].append(int(log_ts.timestamp() * 1000) / 1000.0 - float(seconds))
    got = {(r.source_topic, r.arrival_date): r for r in sales_views.sales_event_lag(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        r, lags = got[key], g["lags"]
        assert (r.events, r.untimed_events) == (len(lags), g["untimed"])
        if lags:
            assert r.min_lag == min(lags) and r.max_lag == max(lags)
            assert math.isclose(r.avg_lag, sum(lags) / len(lags), rel_tol=1e-12, abs_tol=1e-6)
            assert r.late_events == sum(x > 3600 for x in lags) and r.early_events == sum(x < 0 for x in lags)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dlq_reason_summary_against_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows, clients = defaultdict(int), defaultdict(set)
    for row, parsed in _client_rows(tables):
        reason = rules.invalid_reason(parsed)
        if reason is not None:
            rows[(row["topic"], reason)] += 1
            if parsed["client_id"] is not None:
                clients[(row["topic"], reason)].add(parsed["client_id"])
    got = {(r.source_topic, r.invalid_reason): (r.rows, r.clients) for r in views.dlq_reason_summary(spark, tables).collect()}
    assert got == {k: (n, len(clients[k])) for k, n in rows.items()}
