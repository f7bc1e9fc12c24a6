"""The sales catalog tables: created once, partitioned by event year, month and day.

The table provider is a setting: Parquet in the session catalog by default, or Iceberg (format
version 2) where its runtime is on the classpath and a catalog is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.schemas import DATE_PARTITIONS, SALES_RAW_SCHEMA, SALES_TRUSTED_SCHEMA

#: Declared sales tables, in creation order.
SALES_TABLES = {"sales_raw": SALES_RAW_SCHEMA, "sales_trusted": SALES_TRUSTED_SCHEMA}


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_sales_tables(
    spark: SparkSession,
    namespace: str = "sales",
    location: str | None = None,
    provider: str = "parquet",
    catalog: str | None = None,
) -> dict[str, str]:
    """Create the database and both partitioned tables when absent; existing ones keep their rows.

    Returns the qualified table names. ``location`` places the database (and so its managed
    tables) under a chosen root; ``catalog`` selects a configured catalog such as an Iceberg one.
    """
    prefix = f"`{catalog}`." if catalog else ""
    db = f"{prefix}`{namespace}`"
    create_db = f"CREATE DATABASE IF NOT EXISTS {db}"
    if location:
        create_db += f" LOCATION '{location}'"
    spark.sql(create_db)
    names = {}
    props = " TBLPROPERTIES ('format-version' = '2')" if provider == "iceberg" else ""
    for table, schema in SALES_TABLES.items():
        qualified = f"{db}.`{table}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns(schema)}) USING {provider} "
            f"PARTITIONED BY ({', '.join(DATE_PARTITIONS)}){props}"
        )
        names[table] = f"{prefix}{namespace}.{table}"
    return names


def declared_columns(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per declared column of each table: name, 1-based ordinal, type and partition ordinal."""
    rows = []
    for short, qualified in tables.items():
        schema = spark.table(qualified).schema
        for i, f in enumerate(schema.fields, start=1):
            part = DATE_PARTITIONS.index(f.name) + 1 if f.name in DATE_PARTITIONS else None
            rows.append((short, f.name, i, f.dataType.simpleString(), part))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string, partition_ordinal int"
    ).orderBy(F.col("table_name"), F.col("ordinal"))
