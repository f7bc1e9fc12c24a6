"""Latest row per key, and unions across an evolving stored schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Processing order of client rows: later processing wins, then the later event, then the
#: greater event id; a NULL loses to any value.
CLIENT_ORDER = ("processed_at", "event_timestamp", "event_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (each descending, NULLs last).

    Ranking with ``row_number`` and keeping rank 1 lets the optimizer cut each group to one row
    per partition before the shuffle, so a hot key does not pile all its rows into one task.
    """
    ordering = [
        (F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order
    ]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def union_evolving(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union new rows under stored ones although their columns differ, matching by name.

    If the new rows have every stored column, they are cut down to those and their extra columns
    are dropped. Otherwise the result has the stored columns in stored order, then the new rows'
    other columns, with missing values NULL.
    """
    stored = existing.columns
    if set(stored).issubset(new.columns):
        return existing.unionByName(new.select(*stored))
    return existing.unionByName(new, allowMissingColumns=True)
