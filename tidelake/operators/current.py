"""Current state out of change events: sales and clients with their updates and deletes applied.

Events are ordered by their own time, then event id, a NULL coming first, so neither the order of the log
nor repeated messages matter. Each value is the greatest of its candidates in that order, which Spark
combines before the shuffle: a key with a large share of all events sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.dates import epoch_to_timestamp, to_utc_wall_time
from tidelake.functions.text import normalize_email, normalize_name
from tidelake.functions.validation import invalid_reason, is_valid_client_id, is_valid_email, is_valid_name

#: Columns of a client record that compete for a client, in order of precedence.
RECORD = ("event_timestamp", "event_id", "name", "email")
#: What orders a client's changes.
WHEN = ("event_timestamp", "event_id")
#: Seconds of a client's events that are looked through together.
SPAN_SECONDS = 3600


def _number(text: Column, pattern: str, kind: str) -> Column:
    """Text written as a JSON number of the pattern, as that type; NULL for any other text."""
    return F.when(text.rlike(pattern), text.try_cast(kind))


def current_sales(trusted: DataFrame) -> DataFrame:
    """Each sale's current state from the ``sales_trusted`` event log, one row per ``sale_id``.

    ``client_id``, ``price`` and ``items`` are the latest that a create, or an update of exactly that field,
    gives; updates that hold no fitting number are passed over, and updates without a create count.
    ``created`` and ``deleted`` tell whether there is such an event; a delete is final and keeps the
    values. Events without ``sale_id`` are left out.
    """
    create, update = F.col("event_type") == "CREATE", F.col("event_type") == "UPDATE"
    number = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
    price = F.when(create, F.col("price")).when(
        update & (F.col("changed_field") == "price"), _number(F.col("new_value"), number, "double"))
    items = F.when(create, F.col("items")).when(
        update & (F.col("changed_field") == "items"), _number(F.col("new_value"), "^-?(0|[1-9][0-9]*)$", "int"))

    def latest(value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("timestamp", "event_id", value.alias("value"))))["value"]

    return trusted.where("sale_id is not null").groupBy("sale_id").agg(
        latest(F.when(create, F.col("client_id"))).alias("client_id"),
        latest(price).alias("price"),
        latest(items).alias("items"),
        F.max(create).alias("created"),
        F.max(F.col("event_type") == "DELETE").alias("deleted"),
        F.min(F.when(create, F.col("timestamp"))).alias("created_at"),
        F.max("timestamp").alias("updated_at"),
    )


def client_changes(parsed: DataFrame) -> DataFrame:
    """Client messages as changes: ``client_id``, ``kind``, event time and id, and the values they set.

    ``parsed`` are messages with ``changed_field`` and ``new_value`` beside the client fields (see
    ``parse_client_events``). ``kind`` is ``record`` for creates that pass the client rules, ``delete`` for
    deletes, and ``name`` or ``email`` for updates with a valid new value; all else is left out. Values are
    normalised, each once.
    """
    operation = F.split_part("source_topic", F.lit("."), F.lit(2))

    def given(field: str) -> Column:
        new = F.when(F.col("changed_field") == field, F.col("new_value"))
        return F.when(F.col("operation") == "create", F.col(field)).when(F.col("operation") == "update", new)

    changes = parsed.where("client_id is not null").withColumn("operation", operation)
    changes = changes.select("client_id", "operation", "event_timestamp", "event_id", given("name").alias("name"), given("email").alias("email"))
    changes = changes.withColumns({"name": normalize_name("name"), "email": normalize_email("email")})
    email_ok, name_ok = is_valid_email("email"), is_valid_name("name")
    passes = invalid_reason(email_ok, is_valid_client_id("client_id"), name_ok).isNull()
    create, update = F.col("operation") == "create", F.col("operation") == "update"
    kind = (
        F.when(create & passes, "record").when(F.col("operation") == "delete", "delete")
        .when(update & name_ok, "name").when(update & email_ok, "email")
    )
    return changes.select("client_id", kind.alias("kind"), *RECORD).where("kind is not null")


def current_clients(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Each remaining client's current ``name``, ``email`` and ``event_timestamp``.

    A client's records are its rows of ``records`` (a stored snapshot) and of kind ``record`` in ``changes`` (see
    ``client_changes``). The latest one counts, then every later update; a later delete removes the client.
    """
    found = _latest_changes(records, changes, "client_id")
    times = [F.when(_later(field), F.col(f"_{field}.event_timestamp")) for field in ("name", "email")]
    return found.where(_exists()).select(
        "client_id", _value("name"), _value("email"), F.greatest("_record.event_timestamp", *times).alias("event_timestamp"))


def _latest_changes(records: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """The latest change of each kind, in columns named for the kinds, for each value of ``keys``."""
    stored = records.select(F.col("client_id").cast("int").alias("client_id"), F.lit("record").alias("kind"), *RECORD)

    def latest(kind: str, *columns: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.struct(*columns))).alias(f"_{kind}")

    return stored.unionByName(changes).groupBy(*keys).agg(
        latest("record", *RECORD), latest("delete", *WHEN), latest("name", *WHEN, "name"), latest("email", *WHEN, "email"))


def _later(kind: str) -> Column:
    """Whether there is a change of the kind that came after the record."""
    at = [F.struct(*[F.col(f"{source}.{c}").alias(c) for c in WHEN]) for source in (f"_{kind}", "_record")]
    return F.col(f"_{kind}").isNotNull() & (at[0] > at[1])


def _exists() -> Column:
    return F.col("_record").isNotNull() & ~_later("delete")


def _value(field: str) -> Column:
    return F.when(_later(field), F.col(f"_{field}.{field}")).otherwise(F.col(f"_record.{field}")).alias(field)


def client_history(records: DataFrame, changes: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Every client's past and present ``name`` and ``email``, each pair with ``valid_from`` and ``valid_to``.

    What holds at a time is what ``current_clients`` gives for the records and changes up to then. Both times
    are event times: ``valid_from`` is NULL for what rests on undated events alone, ``valid_to`` for what still
    holds. Changes of one time count as one. A client created again after a delete starts a new row.

    Each client's changes are cut into spans of time, and what was known before a span is carried into it,
    so a client with a large share of all changes is spread over its spans.
    """
    kinds, first, at = ["_record", "_delete", "_name", "_email"], Window.unboundedPreceding, F.col("event_timestamp")
    span = F.coalesce(F.floor(at / span_seconds), F.lit(-(2**63)))
    moments = _latest_changes(records, changes, "client_id", "event_timestamp").withColumns({"_span": span, "_own": F.lit(True)})
    spans = Window.partitionBy("client_id").orderBy("_span")
    carried = moments.groupBy("client_id", "_span").agg(*[F.max(kind).alias(kind) for kind in kinds]).select(
        "client_id", "_span", F.lit(False).alias("_own"), *[F.max(kind).over(spans.rowsBetween(first, -1)).alias(kind) for kind in kinds])
    inside = Window.partitionBy("client_id", "_span").orderBy("_own", at.asc_nulls_first())
    known = moments.unionByName(carried, allowMissingColumns=True).select(
        "client_id", "_span", "_own", "event_timestamp", *[F.max(kind).over(inside.rowsBetween(first, 0)).alias(kind) for kind in kinds])
    states = known.select("client_id", "_span", "_own", "event_timestamp", F.when(_exists(), F.struct(_value("name"), _value("email"))).alias("_state"))
    turns = states.withColumn("_before", F.lag("_state").over(inside)).where(F.col("_own") & ~F.col("_state").eqNullSafe(F.col("_before")))
    turns = turns.select("client_id", "_span", "event_timestamp", "_state")
    # The last state of a span holds until the first turn of the client's next one.
    after = turns.groupBy("client_id", "_span").agg(F.min("event_timestamp").alias("event_timestamp")).select(
        "client_id", "_span", F.lead("event_timestamp").over(spans).alias("event_timestamp")).where("event_timestamp is not null")
    until = F.lead("event_timestamp").over(Window.partitionBy("client_id", "_span").orderBy(at.asc_nulls_first()))
    return turns.unionByName(after, allowMissingColumns=True).withColumn("valid_to", until).where("_state is not null").select(
        "client_id", "_state.name", "_state.email", at.alias("valid_from"), "valid_to")


def enrich_sales(creates: DataFrame, records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Give every sale the client record that was valid when it was made.

    That is, of the client's ``records`` not later than the sale's ``timestamp`` (a zoneless UTC time), the
    latest by event time, then event id, name and email. Its values come as ``client_event_id``,
    ``client_name``, ``client_email`` and ``client_event_timestamp``, all NULL where there is none. Every row of
    ``creates`` stays.

    Each client's events are cut into spans of time. The latest record before a span is carried into
    it, so one pass over a span finds the records of all its sales: no sale is paired with more than one
    record, and a client with a large share of all sales is spread over its spans.
    """
    columns = creates.columns
    dated = F.col("timestamp").isNotNull() & F.col("client_id").isNotNull()
    sales = creates.select(
        F.when(dated, F.col("client_id")).alias("_client"), F.col("timestamp").alias("_at"),
        F.lit(None).cast("struct<event_timestamp: double, event_id: string, name: string, email: string>").alias("_record"),
        F.struct(*columns).alias("_sale"))
    known = records.where("client_id is not null and event_timestamp is not null").select(
        F.col("client_id").cast("int").alias("_client"), to_utc_wall_time(epoch_to_timestamp("event_timestamp")).alias("_at"),
        F.struct(*RECORD).alias("_record"))
    # Sales that can have no record are spread evenly: nothing of theirs is looked up.
    spans = F.floor(F.unix_seconds(F.col("_at").cast("timestamp")) / span_seconds)
    events = known.unionByName(sales, allowMissingColumns=True).withColumn(
        "_span", F.when(F.col("_client").isNotNull(), spans).otherwise(F.pmod(F.xxhash64("_sale.event_id"), F.lit(4096))))
    before = Window.partitionBy("_client").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.where("_client is not null").groupBy("_client", "_span").agg(F.max("_record").alias("_record")).select(
        "_client", "_span", F.max("_record").over(before).alias("_record")).where("_record is not null")
    until = Window.partitionBy("_client", "_span").orderBy(F.col("_at").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.unionByName(carried, allowMissingColumns=True).withColumn("_record", F.max("_record").over(until))
    return found.where("_sale is not null").select(
        *[F.col(f"_sale.`{c}`").alias(c) for c in columns],
        F.col("_record.event_id").alias("client_event_id"), F.col("_record.name").alias("client_name"),
        F.col("_record.email").alias("client_email"), F.col("_record.event_timestamp").alias("client_event_timestamp"))


def client_360(snapshot: DataFrame, sales: DataFrame) -> DataFrame:
    """What each client bought: the client snapshot joined in full with ``current_sales``.

    Sales are first added up by client, so the join meets one row per client on both sides. Clients without
    sales stay, with zeros, and so do sales of clients that the snapshot lacks; sales without ``client_id`` are
    left out. Deleted sales only count in ``deleted_sales``. ``price`` is that of the whole sale.
    """
    live = ~F.col("deleted")
    bought = sales.where("client_id is not null").groupBy("client_id").agg(
        F.count_if(live).alias("sales"),
        F.sum(F.when(live, F.col("price"))).alias("price_total"),
        F.sum(F.when(live, F.col("items"))).alias("items_total"),
        F.max(F.when(live, F.col("created_at"))).alias("last_sale_at"),
        F.count_if(F.col("deleted")).alias("deleted_sales"),
    )
    clients = snapshot.select(F.col("client_id").cast("int").alias("client_id"), "name", "email")
    joined = clients.join(bought, "client_id", "full")
    return joined.select(
        "client_id", "name", "email", F.coalesce("sales", F.lit(0).cast("long")).alias("sales"),
        F.coalesce("price_total", F.lit(0.0)).alias("price_total"), F.coalesce("items_total", F.lit(0).cast("long")).alias("items_total"),
        "last_sale_at", F.coalesce("deleted_sales", F.lit(0).cast("long")).alias("deleted_sales"))
