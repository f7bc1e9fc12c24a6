"""Sales views over the standard tables: strict decoding, conformed branches, the unified view and the job."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.dates import date_parts_int as int_parts
from tidelake.functions.dates import epoch_to_timestamp as to_ts
from tidelake.operators import sales as ops
from tidelake.operators.latest import latest_per_key
from tidelake.plans import sales as job
from tidelake.schemas import (
    SALE_CREATE_SCHEMA,
    SALE_DELETE_SCHEMA,
    SALE_UPDATE_SCHEMA,
    SALES_TRUSTED_SCHEMA,
)
from tidelake.session import new_work_root, prepare_session
from tidelake.sources import log as logsrc
from tidelake.sources.tables import declared_columns, ensure_sales_tables as ensure_tables
from tidelake.streaming.runner import await_all, await_caught_up, stop_all
from tidelake.views import table_path
from tidelake.views.monitoring import LATE_AFTER_SECONDS

POSITION = ("topic", "partition", "offset")
_SCHEMAS = {"create": SALE_CREATE_SCHEMA, "update": SALE_UPDATE_SCHEMA, "delete": SALE_DELETE_SCHEMA}
#: Columns of every strictly decoded sale message, whatever its topic.
PARSED_COLUMNS = (
    *POSITION, "event_id", "sale_id", "client_id", "price", "items",
    "changed_field", "new_value", "reason", "raw_timestamp_sec", "timestamp",
)


def _log_path(tables_dir: str) -> str:
    return table_path(tables_dir, "sale_log")


def _typed(spark: SparkSession, tables_dir: str, operation: str, keep=POSITION) -> DataFrame:
    prepare_session(spark)
    topic = logsrc.SALES_TOPICS[operation]
    return logsrc.read_typed_topic(spark, _log_path(tables_dir), topic, _SCHEMAS[operation], keep=keep)


def _conformed(spark: SparkSession, tables_dir: str, operation: str) -> DataFrame:
    return ops.conform_sale(_typed(spark, tables_dir, operation, ()), operation)


def _unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified view from one scan of the sale log (equal to the union of the three branches)."""
    prepare_session(spark)
    topics = logsrc.SALES_TOPICS
    messages = logsrc.read_topic_set(spark, _log_path(tables_dir), topics.values(), False)
    return ops.conform_sales(messages.where(F.col("value").isNotNull()), topics, _SCHEMAS)


def parse_sales_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale message decoded strictly with its topic's schema, by message position."""
    parts = [_typed(spark, tables_dir, op) for op in ("create", "update", "delete")]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.select(*PARSED_COLUMNS)


def read_typed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales update topic as a typed table of its JSON fields."""
    return _typed(spark, tables_dir, "update", ())


def conform_sale_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales creates in the unified typed shape."""
    return ops.sales_trusted(_conformed(spark, tables_dir, "create"))


def conform_sale_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales updates in the unified typed shape."""
    return ops.sales_trusted(_conformed(spark, tables_dir, "update"))


def conform_sale_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales deletes in the unified typed shape."""
    return ops.sales_trusted(_conformed(spark, tables_dir, "delete"))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event seconds of every sale message and the millisecond instant they truncate to."""
    parsed = parse_sales_events(spark, tables_dir)
    seconds = F.coalesce("raw_timestamp_sec", "timestamp")
    return parsed.select(*POSITION, seconds.alias("seconds"), to_ts(seconds).alias("ts"))


def date_parts_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer UTC year, month and day of every sale message's event time."""
    ts = epoch_to_timestamp(spark, tables_dir)
    return ts.select(*POSITION, *[c.alias(n) for n, c in int_parts("ts").items()])


def sales_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt JSON payload of every sale message."""
    parts = [
        _typed(spark, tables_dir, op).select(*POSITION, ops.sales_payload(op).alias("payload"))
        for op in ("create", "update", "delete")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified sales view: every conformed event with its instant and rebuilt payload."""
    return _unified(spark, tables_dir)


def sales_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified view projected to the sales_raw columns."""
    return ops.sales_raw(_unified(spark, tables_dir))


def sales_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified view projected to the sales_trusted columns."""
    return ops.sales_trusted(_unified(spark, tables_dir))


def latest_sale_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's latest event in the trusted log, by event time then event id."""
    return latest_per_key(sales_trusted(spark, tables_dir), ["sale_id"], ["timestamp", "event_id"])


def sales_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows per event-day partition and event type, the NULL partition included."""
    trusted = sales_trusted(spark, tables_dir)
    return trusted.groupBy("year", "month", "day", "event_type").agg(F.count(F.lit(1)).alias("rows"))


def _events_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale event with its position, type, arrival (log) time and event seconds."""
    prepare_session(spark)
    parts = []
    for op in ("create", "update", "delete"):
        msgs = logsrc.read_topic(spark, _log_path(tables_dir), logsrc.SALES_TOPICS[op], False)
        msgs = msgs.where(F.col("value").isNotNull()).withColumnRenamed("timestamp", "log_ts")
        typed = logsrc.parse_strict(msgs, _SCHEMAS[op], (*POSITION, "log_ts"))
        parts.append(
            typed.select(
                *POSITION,
                F.lit(ops.EVENT_TYPES[op]).alias("event_type"),
                "log_ts",
                F.coalesce("raw_timestamp_sec", "timestamp").alias("seconds"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales events whose UTC event day differs from the day the log received them."""
    events = _events_with_arrival(spark, tables_dir).select(
        *POSITION, "event_type", to_ts("seconds").alias("ts"), "log_ts"
    )
    return events.where(F.to_date("ts") != F.to_date("log_ts")).withColumn(
        "lag_seconds", (F.unix_micros("log_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    )


def sales_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far sales event time trails arrival, per topic and UTC arrival day.

    ``events`` counts messages with an event time; ``untimed_events`` those without one, which
    land in the NULL partition. Lag is the log timestamp minus the event seconds; ``late_events``
    trail by more than an hour, ``early_events`` claim a later time than their arrival.
    """
    events = _events_with_arrival(spark, tables_dir)
    lag = F.unix_millis("log_ts") / F.lit(1000.0) - F.col("seconds")
    return events.groupBy(
        F.col("topic").alias("source_topic"), F.to_date("log_ts").alias("arrival_date")
    ).agg(
        F.count("seconds").alias("events"),
        F.count_if(F.col("seconds").isNull()).alias("untimed_events"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.avg(lag).alias("avg_lag"),
        F.count_if(lag > F.lit(LATE_AFTER_SECONDS)).alias("late_events"),
        F.count_if(lag < 0).alias("early_events"),
    )


def sales_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day of the trusted log: events by type, the value and items of creates, and the
    distinct sales and creating clients. Prices are summed as exact two-place decimals."""
    trusted = sales_trusted(spark, tables_dir)
    is_create = F.col("event_type") == "CREATE"
    return trusted.groupBy("year", "month", "day").agg(
        F.count_if(is_create).alias("creates"),
        F.count_if(F.col("event_type") == "UPDATE").alias("updates"),
        F.count_if(F.col("event_type") == "DELETE").alias("deletes"),
        F.sum(F.when(is_create, F.col("price").cast("decimal(18,2)"))).alias("created_value"),
        F.sum(F.when(is_create, F.col("items")).cast("bigint")).alias("created_items"),
        F.count_distinct("sale_id").alias("sales"),
        F.count_distinct(F.when(is_create, F.col("client_id"))).alias("creating_clients"),
    )


def sales_config(spark: SparkSession, tables_dir: str, label: str) -> job.SalesConfig:
    """A fresh namespace, warehouse folder and checkpoint root over the sale log."""
    root = new_work_root(spark, label)
    return job.SalesConfig(
        log=_log_path(tables_dir),
        checkpoint_root=f"{root}/checkpoints",
        namespace=f"sales_{uuid.uuid4().hex[:12]}",
        warehouse=f"{root}/warehouse",
    )


def ensure_sales_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up the sales tables as the job does before reading the log, run the job over the
    whole sale log, and set up again: the second setup must change nothing and keep every row.
    Reports the declared columns of both tables."""
    config = sales_config(spark, tables_dir, "ensure-sales-tables")
    names = job.run_sales(spark, config)
    before = {t: spark.table(n).count() for t, n in names.items()}
    names = ensure_tables(spark, config.namespace, config.warehouse)
    after = {t: spark.table(n).count() for t, n in names.items()}
    if before != after:
        raise RuntimeError(f"setting up existing sales tables changed their rows: {before} -> {after}")
    return declared_columns(spark, names)


def run_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales job over the whole sale log; return sales_trusted read back."""
    config = sales_config(spark, tables_dir, "run-sales")
    names = job.run_sales(spark, config)
    return spark.table(names["sales_trusted"]).select(*SALES_TRUSTED_SCHEMA.fieldNames())


def _run_one_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    config = sales_config(spark, tables_dir, f"insert-{table}")
    await_all(job.start_sales(spark, config, tables=(table,)).values())
    names = ensure_tables(spark, config.namespace, config.warehouse)
    return spark.table(names[table])


def insert_sales_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every sales event to sales_raw; return the table read back."""
    return _run_one_table(spark, tables_dir, "sales_raw")


def insert_sales_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every sales event to sales_trusted; return the table read back."""
    return _run_one_table(spark, tables_dir, "sales_trusted")


_SHARED = ["event_id", "sale_id", "timestamp", "year", "month", "day"]


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed both tables from one view; per event type, compare what each table holds."""
    config = sales_config(spark, tables_dir, "fan-out")
    names = job.run_sales(spark, config)
    raw = spark.table(names["sales_raw"])
    trusted = spark.table(names["sales_trusted"])
    counts = (
        raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("raw_rows"))
        .join(trusted.groupBy("event_type").agg(F.count(F.lit(1)).alias("trusted_rows")), "event_type", "full")
    )
    a = raw.select("event_type", *_SHARED)
    b = trusted.select("event_type", *_SHARED)
    mismatched = a.exceptAll(b).unionByName(b.exceptAll(a)).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("diff")
    )
    return counts.join(mismatched, "event_type", "left").select(
        "event_type",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("trusted_rows", F.lit(0)).cast("bigint").alias("trusted_rows"),
        F.col("diff").isNull().alias("matched"),
    )


def run_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales job on a 30-second trigger, stop it, restart it from its checkpoints, and
    return sales_trusted once the input is exhausted."""
    config = sales_config(spark, tables_dir, "run-continuous")
    for _ in range(2):
        since_ms = time.time() * 1000
        queries = job.run_continuous(spark, config)
        await_caught_up(queries.values(), timeout_seconds=600, since_ms=since_ms)
        stop_all(queries.values())
    names = ensure_tables(spark, config.namespace, config.warehouse)
    return spark.table(names["sales_trusted"]).select(*SALES_TRUSTED_SCHEMA.fieldNames())


def preview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate, self-ending preview of the typed sales create stream, written to a scratch sink."""
    root = new_work_root(spark, "preview")
    return job.preview_typed_topic(
        spark, _log_path(tables_dir), logsrc.SALES_TOPICS["create"], SALE_CREATE_SCHEMA,
        f"{root}/out", f"{root}/checkpoint",
    )


# Reference SQL (DuckDB, over the tables registered as views under their names), used to test
# the views above: each states the same result independently of Spark. Event seconds are
# raw_timestamp_sec when present, else timestamp; milliseconds are truncated, never rounded.

_SALE_SECONDS_SQL = r"""
  SELECT topic, "partition", "offset", "timestamp" AS log_ts,
         CASE topic WHEN 'sales.create.v1' THEN 'CREATE' WHEN 'sales.update.v1' THEN 'UPDATE'
                    ELSE 'DELETE' END AS event_type,
         coalesce(json_extract_string(decode(value), '$.raw_timestamp_sec')::DOUBLE,
                  json_extract_string(decode(value), '$.timestamp')::DOUBLE) AS seconds
  FROM sale_log
  WHERE topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1') AND value IS NOT NULL
"""

#: Event seconds of every sale message and the instant they truncate to.
SALE_EVENT_INSTANTS_SQL = (
    "SELECT topic, \"partition\", \"offset\", seconds,\n"
    "       timezone('UTC', epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT))) AS ts\n"
    f"FROM ({_SALE_SECONDS_SQL})"
)

#: Integer UTC year, month and day of every sale message's event time.
SALE_EVENT_DATE_PARTS_SQL = (
    "SELECT topic, \"partition\", \"offset\",\n"
    "       year(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS year,\n"
    "       month(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS month,\n"
    "       day(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS day\n"
    f"FROM ({_SALE_SECONDS_SQL})"
)

#: Sale events per event-day partition and type, the partition without time included.
SALES_PARTITION_COUNTS_SQL = (
    f"SELECT year, month, day, event_type, count(*)::BIGINT AS rows FROM (\n"
    "  SELECT event_type,\n"
    "         year(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS year,\n"
    "         month(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS month,\n"
    "         day(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS day\n"
    f"  FROM ({_SALE_SECONDS_SQL})\n"
    ") GROUP BY year, month, day, event_type"
)

#: Sale events whose UTC event day differs from their UTC arrival day, with the lag in seconds.
LATE_SALES_SQL = (
    "SELECT topic, \"partition\", \"offset\", event_type, ts, log_ts,\n"
    "       (epoch_us(log_ts) - epoch_us(ts)) / 1000000.0 AS lag_seconds\n"
    "FROM (\n"
    "  SELECT *, timezone('UTC', epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT))) AS ts\n"
    f"  FROM ({_SALE_SECONDS_SQL}) WHERE seconds IS NOT NULL\n"
    ") WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) <> CAST(log_ts AT TIME ZONE 'UTC' AS DATE)"
)

_CONFORMED_SQL = r"""
SELECT json_extract_string(v, '$.event_id') AS event_id,
       json_extract_string(v, '$.sale_id')::INTEGER AS sale_id,
       {client_id} AS client_id, {price} AS price, {items} AS items,
       NULL::VARCHAR AS changed_field, NULL::VARCHAR AS new_value, {reason} AS reason,
       '{event_type}' AS event_type,
       epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)) AS "timestamp",
       year(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS year,
       month(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS month,
       day(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS day
FROM (
  SELECT decode(value) AS v,
         coalesce(json_extract_string(decode(value), '$.raw_timestamp_sec')::DOUBLE,
                  json_extract_string(decode(value), '$.timestamp')::DOUBLE) AS seconds
  FROM sale_log WHERE topic = '{topic}' AND value IS NOT NULL
)
"""

#: Sales creates in the unified typed shape (time as UTC wall time, milliseconds truncated).
CONFORMED_SALE_CREATES_SQL = _CONFORMED_SQL.format(
    client_id="json_extract_string(v, '$.client_id')::INTEGER",
    price="json_extract_string(v, '$.price')::DOUBLE",
    items="json_extract_string(v, '$.items')::INTEGER",
    reason="NULL::VARCHAR",
    event_type="CREATE",
    topic="sales.create.v1",
)

#: Sales deletes in the unified typed shape.
CONFORMED_SALE_DELETES_SQL = _CONFORMED_SQL.format(
    client_id="NULL::INTEGER",
    price="NULL::DOUBLE",
    items="NULL::INTEGER",
    reason="json_extract_string(v, '$.reason')",
    event_type="DELETE",
    topic="sales.delete.v1",
)

#: Per event day: events by type, exact created value and items, distinct sales and creating clients.
SALES_DAILY_SUMMARY_SQL = (
    "SELECT year, month, day,\n"
    "       count(*) FILTER (WHERE event_type = 'CREATE')::BIGINT AS creates,\n"
    "       count(*) FILTER (WHERE event_type = 'UPDATE')::BIGINT AS updates,\n"
    "       count(*) FILTER (WHERE event_type = 'DELETE')::BIGINT AS deletes,\n"
    "       sum(CASE WHEN event_type = 'CREATE' THEN price::DECIMAL(18, 2) END)::DECIMAL(28, 2) AS created_value,\n"
    "       sum(CASE WHEN event_type = 'CREATE' THEN items END)::BIGINT AS created_items,\n"
    "       count(DISTINCT sale_id)::BIGINT AS sales,\n"
    "       count(DISTINCT CASE WHEN event_type = 'CREATE' THEN client_id END)::BIGINT AS creating_clients\n"
    "FROM (\n"
    "  SELECT event_type, seconds,\n"
    "         json_extract_string(decode(value), '$.sale_id')::INTEGER AS sale_id,\n"
    "         json_extract_string(decode(value), '$.client_id')::INTEGER AS client_id,\n"
    "         json_extract_string(decode(value), '$.price')::DOUBLE AS price,\n"
    "         json_extract_string(decode(value), '$.items')::INTEGER AS items,\n"
    "         year(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS year,\n"
    "         month(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS month,\n"
    "         day(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS day\n"
    f"  FROM ({_SALE_SECONDS_SQL.replace('SELECT topic,', 'SELECT value, topic,', 1)})\n"
    ") GROUP BY year, month, day"
)

# new_value: an integer token as written; any other number in its shortest round-trip form.
_NEW_VALUE_SQL = (
    "CASE WHEN json_type(v, '$.new_value') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.new_value')\n"
    "     WHEN json_type(v, '$.new_value') = 'DOUBLE' THEN json_extract_string(v, '$.new_value')::DOUBLE::VARCHAR\n"
    "     ELSE json_extract_string(v, '$.new_value') END"
)

#: The sales update topic as a typed table of its JSON fields.
TYPED_SALE_UPDATES_SQL = (
    "SELECT json_extract_string(v, '$.event_id') AS event_id,\n"
    "       json_extract_string(v, '$.sale_id')::INTEGER AS sale_id,\n"
    "       json_extract_string(v, '$.changed_field') AS changed_field,\n"
    f"       {_NEW_VALUE_SQL} AS new_value,\n"
    "       json_extract_string(v, '$.raw_timestamp_sec')::DOUBLE AS raw_timestamp_sec,\n"
    "       json_extract_string(v, '$.timestamp')::DOUBLE AS \"timestamp\"\n"
    "FROM (SELECT decode(value) AS v FROM sale_log WHERE topic = 'sales.update.v1' AND value IS NOT NULL)"
)

#: Sales updates in the unified typed shape.
CONFORMED_SALE_UPDATES_SQL = (
    "SELECT event_id, sale_id, NULL::INTEGER AS client_id, NULL::DOUBLE AS price, NULL::INTEGER AS items,\n"
    "       changed_field, new_value, NULL::VARCHAR AS reason, 'UPDATE' AS event_type,\n"
    "       epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)) AS \"timestamp\",\n"
    "       year(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS year,\n"
    "       month(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS month,\n"
    "       day(epoch_ms(CAST(trunc(seconds * 1000) AS BIGINT)))::INT AS day\n"
    f"FROM (SELECT *, coalesce(raw_timestamp_sec, \"timestamp\") AS seconds FROM ({TYPED_SALE_UPDATES_SQL}))"
)

#: The trusted sales event log: every create, update and delete in the unified typed shape.
SALES_TRUSTED_SQL = (
    f"{CONFORMED_SALE_CREATES_SQL}\nUNION ALL\n{CONFORMED_SALE_UPDATES_SQL}\nUNION ALL\n{CONFORMED_SALE_DELETES_SQL}"
)

#: Each sale's latest trusted event by event time, then event id; NULLs lose.
LATEST_SALE_EVENT_SQL = (
    f"SELECT * FROM ({SALES_TRUSTED_SQL})\n"
    "QUALIFY row_number() OVER (PARTITION BY sale_id\n"
    "                           ORDER BY \"timestamp\" DESC NULLS LAST, event_id DESC NULLS LAST) = 1"
)

#: The sales create topic as a typed table of its JSON fields.
TYPED_SALE_CREATES_SQL = (
    "SELECT json_extract_string(v, '$.event_id') AS event_id,\n"
    "       json_extract_string(v, '$.sale_id')::INTEGER AS sale_id,\n"
    "       json_extract_string(v, '$.client_id')::INTEGER AS client_id,\n"
    "       json_extract_string(v, '$.price')::DOUBLE AS price,\n"
    "       json_extract_string(v, '$.items')::INTEGER AS items,\n"
    "       json_extract_string(v, '$.raw_timestamp_sec')::DOUBLE AS raw_timestamp_sec,\n"
    "       json_extract_string(v, '$.timestamp')::DOUBLE AS \"timestamp\"\n"
    "FROM (SELECT decode(value) AS v FROM sale_log WHERE topic = 'sales.create.v1' AND value IS NOT NULL)"
)

#: Every sale message decoded with its topic's schema, by message position.
PARSED_SALE_EVENTS_SQL = (
    "SELECT topic, \"partition\", \"offset\",\n"
    "       json_extract_string(v, '$.event_id') AS event_id,\n"
    "       json_extract_string(v, '$.sale_id')::INTEGER AS sale_id,\n"
    "       CASE WHEN topic = 'sales.create.v1' THEN json_extract_string(v, '$.client_id')::INTEGER END AS client_id,\n"
    "       CASE WHEN topic = 'sales.create.v1' THEN json_extract_string(v, '$.price')::DOUBLE END AS price,\n"
    "       CASE WHEN topic = 'sales.create.v1' THEN json_extract_string(v, '$.items')::INTEGER END AS items,\n"
    "       CASE WHEN topic = 'sales.update.v1' THEN json_extract_string(v, '$.changed_field') END AS changed_field,\n"
    f"       CASE WHEN topic = 'sales.update.v1' THEN {_NEW_VALUE_SQL} END AS new_value,\n"
    "       CASE WHEN topic = 'sales.delete.v1' THEN json_extract_string(v, '$.reason') END AS reason,\n"
    "       json_extract_string(v, '$.raw_timestamp_sec')::DOUBLE AS raw_timestamp_sec,\n"
    "       json_extract_string(v, '$.timestamp')::DOUBLE AS \"timestamp\"\n"
    "FROM (SELECT topic, \"partition\", \"offset\", decode(value) AS v FROM sale_log\n"
    "      WHERE topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1') AND value IS NOT NULL)"
)

#: Per event type: the rows each sales table holds after the job (both equal the topic's messages).
FAN_OUT_SQL = r"""
SELECT CASE topic WHEN 'sales.create.v1' THEN 'CREATE' WHEN 'sales.update.v1' THEN 'UPDATE' ELSE 'DELETE' END
         AS event_type,
       count(*)::BIGINT AS raw_rows, count(*)::BIGINT AS trusted_rows, true AS matched
FROM sale_log
WHERE topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1') AND value IS NOT NULL
GROUP BY 1
"""

#: The declared columns of both sales tables.
SALES_TABLE_COLUMNS_SQL = r"""
SELECT * FROM (VALUES
  ('sales_raw', 'event_id', 1, 'string', NULL), ('sales_raw', 'sale_id', 2, 'int', NULL),
  ('sales_raw', 'event_type', 3, 'string', NULL), ('sales_raw', 'payload', 4, 'string', NULL),
  ('sales_raw', 'timestamp', 5, 'timestamp_ntz', NULL), ('sales_raw', 'year', 6, 'int', 1),
  ('sales_raw', 'month', 7, 'int', 2), ('sales_raw', 'day', 8, 'int', 3),
  ('sales_trusted', 'event_id', 1, 'string', NULL), ('sales_trusted', 'sale_id', 2, 'int', NULL),
  ('sales_trusted', 'client_id', 3, 'int', NULL), ('sales_trusted', 'price', 4, 'double', NULL),
  ('sales_trusted', 'items', 5, 'int', NULL), ('sales_trusted', 'changed_field', 6, 'string', NULL),
  ('sales_trusted', 'new_value', 7, 'string', NULL), ('sales_trusted', 'reason', 8, 'string', NULL),
  ('sales_trusted', 'event_type', 9, 'string', NULL), ('sales_trusted', 'timestamp', 10, 'timestamp_ntz', NULL),
  ('sales_trusted', 'year', 11, 'int', 1), ('sales_trusted', 'month', 12, 'int', 2),
  ('sales_trusted', 'day', 13, 'int', 3)
) AS t(table_name, column_name, ordinal, data_type, partition_ordinal)
"""
