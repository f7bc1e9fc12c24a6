"""Date parts and epoch conversions. All expect the session time zone to be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_parts_padded(ts: Column | str) -> dict[str, Column]:
    """Year, month and day of an instant as zero-padded strings such as '2024', '03', '05'."""
    ts = _c(ts)
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to an instant with millisecond precision.

    The seconds are multiplied by 1000 in double precision and truncated toward zero, never
    rounded, so 1.001 gives 00:00:01.000 because the product is just under 1001.
    """
    return F.timestamp_millis((_c(seconds) * F.lit(1000)).cast("long"))


def to_utc_wall_time(ts: Column | str) -> Column:
    """An instant as a zoneless timestamp holding its UTC wall time."""
    return _c(ts).cast("timestamp_ntz")


def date_parts_int(ts: Column | str) -> dict[str, Column]:
    """Year, month and day of an instant's UTC date as integers; NULL gives NULL."""
    ts = _c(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}
