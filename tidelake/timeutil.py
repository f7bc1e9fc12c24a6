"""Run timestamps: one instant per run, shared by every row that run writes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(value: datetime | str) -> datetime:
    """A run time as an aware UTC datetime; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: datetime | str) -> int:
    ts = as_utc(value)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_epoch_micros(micros: int) -> datetime:
    """An aware UTC datetime from epoch microseconds."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def run_ts_literal(value: datetime | str) -> Column:
    """A timestamp literal for a run time, independent of the Python process's local zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))
