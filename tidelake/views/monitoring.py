"""Monitoring views over both logs: rejects triage, unusable and retried messages, event lag.

All of them are single-pass aggregations that combine partially before the shuffle, so a hot
topic, client or retried payload collapses map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.json import is_json_object, json_string_member, message_kind
from tidelake.session import new_work_root, prepare_session
from tidelake.sources.log import CLIENT_TOPIC_PATTERN, SALES_TOPICS, topic_matches
from tidelake.views import clients as client_views
from tidelake.views import load

#: A client event counts as late when it trails its arrival by more than this many seconds.
LATE_AFTER_SECONDS = 3600
#: Relative standard deviation asked of the distinct-count sketch (well inside a 10% bound).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
#: Keys listed per domain by the hot-key report.
HOT_KEYS = 10


def _both_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return load(spark, tables_dir, "client_log").unionByName(load(spark, tables_dir, "sale_log"))


def dlq_reason_summary(spark: SparkSession, tables_dir: str, run_ts: str = client_views.RUN_TS) -> DataFrame:
    """One run's dead letters per source topic and reason, with the distinct clients involved."""
    dlq = client_views.client_dlq(spark, tables_dir, run_ts)
    return dlq.groupBy("source_topic", "invalid_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("client_id").alias("clients")
    )


def unparseable_client_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client messages whose value is NULL, empty or not one JSON object, for quarantine."""
    log = client_views.read_topics_batch(spark, tables_dir)
    text = F.col("value").cast("string")
    return (
        log.select("topic", "partition", "offset", "timestamp", text.alias("value"))
        .withColumn("kind", message_kind("value"))
        .where(F.col("kind").isNotNull())
    )


def topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic in both logs: messages, partitions seen, whether setup declared it, who reads it, unusable messages."""
    log = _both_logs(spark, tables_dir)
    per_topic = log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.count_if(message_kind(F.col("value").cast("string")).isNotNull()).alias("unusable"),
    )
    declared = load(spark, tables_dir, "topic_specs").select("topic", F.lit(True).alias("declared"))
    read_by = (
        F.when(topic_matches(CLIENT_TOPIC_PATTERN), F.lit("clients"))
        .when(F.col("topic").isin(*SALES_TOPICS.values()), F.lit("sales"))
    )
    return per_topic.join(declared, "topic", "left").select(
        "topic",
        "messages",
        "partitions",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        read_by.alias("read_by"),
        "unusable",
    )


def retried_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads repeated on one topic and partition (producer retries), with their offsets."""
    log = _both_logs(spark, tables_dir).where("value is not null").withColumn("_hash", F.xxhash64("value"))
    # Most messages are unique. Only their hashes are shuffled; bytes are compared where a hash
    # repeats. The stored list has a known size, by which the planner picks the join.
    place = ["topic", "partition", "_hash"]
    path = f"{new_work_root(spark, 'retried')}/hashes"
    log.groupBy(*place).count().where("count > 1").select(*place).write.parquet(path)
    often = spark.read.schema(log.select(*place).schema).parquet(path)
    again = log.join(often, place, "left_semi").where(is_json_object(F.col("value").cast("string")))
    groups = again.groupBy("topic", "partition", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return groups.where(F.col("copies") > 1).select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "copies",
        json_string_member(F.col("value").cast("string"), "event_id").alias("event_id"),
    )


def _top_keys(keyed: DataFrame, domain: str, k: int) -> DataFrame:
    """The k keys with the most messages (ties by smaller key), with their share of the domain.

    Counting is a partial-aggregated group-by; the top k is an ordered limit, which keeps k rows
    per partition before merging, so neither step gathers all keys into one task.
    """
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(k)
    return top.select(
        F.lit(domain).alias("domain"),
        F.col("key").cast("bigint").alias("key"),
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest client ids (valid client v1 messages) and sale ids (sales topics), top 10 each,
    with their share of their domain's keyed messages: the skew the pipelines must absorb."""
    from tidelake.views import sales as sales_views

    clients = client_views.parse_client_events(spark, tables_dir).where(F.col("client_id").isNotNull())
    sales = sales_views.sales_trusted(spark, tables_dir).where(F.col("sale_id").isNotNull())
    return _top_keys(clients.select(F.col("client_id").alias("key")), "clients", HOT_KEYS).unionByName(
        _top_keys(sales.select(F.col("sale_id").alias("key")), "sales", HOT_KEYS)
    )


def _client_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = client_views.parse_client_events(spark, tables_dir).where(F.col("event_timestamp").isNotNull())
    lag = F.unix_millis("kafka_timestamp") / F.lit(1000.0) - F.col("event_timestamp")
    return parsed.select(
        "source_topic", F.to_date("kafka_timestamp").alias("arrival_date"), lag.alias("lag")
    )


def client_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far client events trail their arrival, per topic and arrival day."""
    return _client_lags(spark, tables_dir).groupBy("source_topic", "arrival_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_events"),
        F.count_if(F.col("lag") < 0).alias("early_events"),
    )


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active clients per arrival day (HyperLogLog++), with exact message counts."""
    parsed = client_views.parse_client_events(spark, tables_dir).where(F.col("client_id").isNotNull())
    return parsed.groupBy(F.to_date("kafka_timestamp").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double").alias("clients_approx"),
    )


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of client event lag per topic."""
    quantiles = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = _client_lags(spark, tables_dir).groupBy("source_topic").agg(
        F.count(F.lit(1)).alias("events"), quantiles.alias("q")
    )
    return agg.select(
        "source_topic",
        "events",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# Reference SQL (DuckDB, over the tables registered as views under their names), used to test
# the views above: each states the same result independently of Spark.

#: Client v1 messages whose value is NULL, empty or not one JSON object, with the reason.
UNPARSEABLE_CLIENT_MESSAGES_SQL = r"""
SELECT * FROM (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN coalesce(try(json_type(decode(value))), '') <> 'OBJECT' THEN 'malformed'
         END AS kind
  FROM client_log
  WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
) WHERE kind IS NOT NULL
"""

#: Per topic of both logs: messages, partitions, declared at setup, reading job, unusable messages.
TOPIC_AUDIT_SQL = r"""
WITH logs AS (SELECT * FROM client_log UNION ALL SELECT * FROM sale_log),
per_topic AS (
  SELECT topic,
         count(*)::BIGINT AS messages,
         count(DISTINCT "partition")::BIGINT AS partitions,
         count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0
                          OR coalesce(try(json_type(decode(value))), '') <> 'OBJECT')::BIGINT AS unusable
  FROM logs GROUP BY topic
)
SELECT p.topic, p.messages, p.partitions, s.topic IS NOT NULL AS declared,
       CASE WHEN regexp_full_match(p.topic, 'clients\.(create|update|delete)\.v1') THEN 'clients'
            WHEN p.topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1') THEN 'sales'
       END AS read_by,
       p.unusable
FROM per_topic p LEFT JOIN topic_specs s ON s.topic = p.topic
"""

#: JSON-object payloads repeated on one topic and partition, with their offsets and event id.
RETRIED_MESSAGES_SQL = r"""
WITH logs AS (SELECT * FROM client_log UNION ALL SELECT * FROM sale_log)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS copies,
       CASE WHEN try(json_type(decode(value), '$.event_id')) = 'VARCHAR'
            THEN json_extract_string(decode(value), '$.event_id') END AS event_id
FROM logs
WHERE value IS NOT NULL AND coalesce(try(json_type(decode(value))), '') = 'OBJECT'
GROUP BY topic, "partition", value
HAVING count(*) > 1
"""

#: The ten busiest client ids and sale ids with their share of their domain's keyed messages.
HOT_KEYS_SQL = r"""
WITH client_objects AS (
  SELECT CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS obj
  FROM client_log
  WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
),
client_keys AS (
  SELECT key FROM (
    SELECT CASE WHEN json_type(obj, '$.client_id') IN ('BIGINT', 'UBIGINT')
                 AND json_extract_string(obj, '$.client_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
                THEN json_extract_string(obj, '$.client_id')::INTEGER END AS key
    FROM client_objects
  ) WHERE key IS NOT NULL
),
sale_keys AS (
  SELECT json_extract_string(decode(value), '$.sale_id')::INTEGER AS key
  FROM sale_log
  WHERE topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1') AND value IS NOT NULL
    AND json_extract_string(decode(value), '$.sale_id') IS NOT NULL
),
ranked AS (
  SELECT * FROM (SELECT 'clients' AS domain, key, count(*)::BIGINT AS messages FROM client_keys GROUP BY key
                 ORDER BY messages DESC, key ASC LIMIT 10)
  UNION ALL
  SELECT * FROM (SELECT 'sales' AS domain, key, count(*)::BIGINT AS messages FROM sale_keys GROUP BY key
                 ORDER BY messages DESC, key ASC LIMIT 10)
)
SELECT domain, key::BIGINT AS key, messages,
       messages / (CASE domain WHEN 'clients' THEN (SELECT count(*) FROM client_keys)
                               ELSE (SELECT count(*) FROM sale_keys) END)::DOUBLE AS share
FROM ranked
"""
