"""tidelake: change-event pipelines from a message log into analytics-ready lake tables, on Spark.

Two domains are handled:

* clients: every message is archived in a raw zone, normalised and validated; rejects go to a
  dead-letter zone with a reason, accepted rows to a processed zone, and a latest-record-per-client
  snapshot is kept as versioned Parquet.
* sales: create, update and delete events are decoded strictly, conformed to one shape, unioned,
  and appended to a raw and a typed catalog table partitioned by event day.

Transforms are plain ``DataFrame -> DataFrame`` or ``Column -> Column`` functions that serve batch
and Structured Streaming alike; only sources, sinks and plans do I/O.
"""

__version__ = "0.1.0"
