"""Current-state views over the standard tables: updates and deletes applied, and both domains joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.operators import current as ops
from tidelake.operators.envelope import decode_envelope, parse_client_events
from tidelake.session import shared_checkpoint_dir
from tidelake.views import clients, sales


def current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale as it stands after all its events."""
    return ops.current_sales(sales.sales_trusted(spark, tables_dir))


def current_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each remaining client's current name and email, from the stored snapshot and the client log."""
    messages = parse_client_events(decode_envelope(clients.read_topics_batch(spark, tables_dir)), updates=True)
    return ops.current_clients(clients.stored_snapshot(spark, tables_dir), ops.client_changes(messages))


def client_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and email a client has had, with the time each was valid, for reports as of any date."""
    messages = parse_client_events(decode_envelope(clients.read_topics_batch(spark, tables_dir)), updates=True)
    shared_checkpoint_dir(spark)
    # The history reads the changes more than once; stored, their names are folded once.
    changes = ops.client_changes(messages).checkpoint()
    return ops.client_history(clients.stored_snapshot(spark, tables_dir), changes)


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every created sale with the client record that was valid then."""
    created = sales.sales_trusted(spark, tables_dir).where("event_type = 'CREATE'")
    columns = ["client_id", *ops.RECORD]
    records = clients.stored_snapshot(spark, tables_dir).select(*columns).unionByName(
        clients.client_processed(spark, tables_dir).select(*columns))
    shared_checkpoint_dir(spark)
    # Both passes over the records then read them stored, with their names folded once.
    records = records.checkpoint()
    return ops.enrich_sales(created.select("event_id", "sale_id", "client_id", "price", "items", "timestamp"), records)


def client_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each client bought: the snapshot after a clients run, with the current state of all sales."""
    return ops.client_360(clients.run_clients(spark, tables_dir), current_sales(spark, tables_dir))
