"""Ready-made jobs over a folder of the standard tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``client_log.parquet``,
``sale_log.parquet``, ``client_snapshot.parquet``, ``outbox.parquet``, ``job_runs.parquet`` and
``topic_specs.parquet``, and returns a DataFrame. Jobs that write (zones, snapshots, tables) work
in a fresh folder under the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Default run time of the single-run client views (each takes ``run_ts`` to override it).
RUN_TS = "2024-03-16 02:00:00"
#: Default time of the rerun with nothing new, a day later.
NEXT_RUN_TS = "2024-03-17 02:00:00"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
