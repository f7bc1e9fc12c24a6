"""Client normalisation, validation and the split into dead letters and accepted rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.dates import date_parts_padded
from tidelake.functions.text import normalize_email, normalize_name
from tidelake.functions.validation import (
    invalid_reason,
    is_valid_client_id,
    is_valid_email,
    is_valid_name,
)
from tidelake.operators.envelope import stamp_processed
from tidelake.schemas import CLIENT_DLQ_SCHEMA, CLIENT_PROCESSED_SCHEMA


def normalize_client(parsed: DataFrame) -> DataFrame:
    """Add ``name_norm`` and ``email_norm``; the parsed originals stay beside them."""
    return parsed.withColumns(
        {"name_norm": normalize_name("name"), "email_norm": normalize_email("email")}
    )


def validate_client(normalized: DataFrame) -> DataFrame:
    """Add the three rule results and ``invalid_reason``, the first rule that fails (or NULL)."""
    checked = normalized.withColumns(
        {
            "email_ok": is_valid_email("email_norm"),
            "client_id_ok": is_valid_client_id("client_id"),
            "name_ok": is_valid_name("name_norm"),
        }
    )
    return checked.withColumn(
        "invalid_reason",
        invalid_reason(F.col("email_ok"), F.col("client_id_ok"), F.col("name_ok")),
    )


def tag_invalid_reason(parsed: DataFrame) -> DataFrame:
    """Normalise and validate parsed client rows in one step."""
    return validate_client(normalize_client(parsed))


def _stamped(validated: DataFrame, run_ts: datetime | str | Column) -> DataFrame:
    return stamp_processed(validated, run_ts).withColumns(date_parts_padded("processed_at"))


def client_dlq(validated: DataFrame, run_ts: datetime | str | Column) -> DataFrame:
    """Rejected rows with their reason and their original name, email and message text."""
    rejected = validated.where(F.col("invalid_reason").isNotNull())
    return _stamped(rejected, run_ts).select(*CLIENT_DLQ_SCHEMA.fieldNames())


def client_processed(validated: DataFrame, run_ts: datetime | str | Column) -> DataFrame:
    """Accepted rows with the normalised name and email."""
    accepted = validated.where(F.col("invalid_reason").isNull())
    return (
        _stamped(accepted, run_ts)
        .withColumn("name", F.col("name_norm"))
        .withColumn("email", F.col("email_norm"))
        .select(*CLIENT_PROCESSED_SCHEMA.fieldNames())
    )
