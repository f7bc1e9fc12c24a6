"""Column functions: text folding and normalisation, date parts, epoch conversion, validation, JSON shape."""

from tidelake.functions.dates import date_parts_int, date_parts_padded, epoch_to_timestamp, to_utc_wall_time
from tidelake.functions.json import json_string_member, message_kind
from tidelake.functions.text import fold_accents, fold_lower, normalize_email, normalize_name, trim_spaces
from tidelake.functions.validation import (
    EMAIL_PATTERN,
    invalid_reason,
    is_valid_client_id,
    is_valid_email,
    is_valid_name,
)

__all__ = [
    "EMAIL_PATTERN",
    "date_parts_int",
    "date_parts_padded",
    "epoch_to_timestamp",
    "fold_accents",
    "fold_lower",
    "invalid_reason",
    "is_valid_client_id",
    "is_valid_email",
    "is_valid_name",
    "json_string_member",
    "message_kind",
    "normalize_email",
    "normalize_name",
    "to_utc_wall_time",
    "trim_spaces",
]
