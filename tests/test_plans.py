"""Plan shapes that matter at scale: pruned scans, one vectorised UDF pass, one shuffle per top-1."""

from __future__ import annotations

from tidelake.views import clients as client_views
from tidelake.views import sales as sales_views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_folding_runs_once_and_vectorised(spark, tables):
    plan = _plan(client_views.client_processed(spark, tables))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_latest_per_key_limits_before_its_only_shuffle(spark, tables):
    plan = _plan(client_views.latest_per_key(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(client_views.date_parts_padded(spark, tables))
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_decoded_field_filters_stay_above_the_decoder(spark, tables):
    plan = sales_views.late_sales(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    lines = [ln.strip(" :+-") for ln in plan.splitlines()]
    generate = next(i for i, ln in enumerate(lines) if ln.startswith("Generate"))
    assert lines[generate - 1].startswith("Filter")


def test_unified_sales_scans_the_log_once(spark, tables):
    df = sales_views.all_sales(spark, tables)
    physical = _plan(df)
    assert physical.count("FileScan parquet") == 1 and "Union" not in physical
    assert physical.count("FAILFAST") == 3
