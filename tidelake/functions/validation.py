"""Validation rules for normalised client rows and the reason naming the first rule that fails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Loose email address pattern, evaluated with Java regex semantics: ``\s`` is ASCII white space
#: and ``$`` also matches just before one final line terminator.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

#: Reasons, in the order the rules are checked.
INVALID_EMAIL = "invalid_email"
INVALID_CLIENT_ID = "invalid_client_id"
INVALID_NAME = "invalid_name"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_email(email_norm: Column | str) -> Column:
    """True when the email matches the pattern; NULL for a NULL email, which is therefore not rejected."""
    return _c(email_norm).rlike(EMAIL_PATTERN)


def is_valid_client_id(client_id: Column | str) -> Column:
    """True when the message carried an integer client id. There is no range check."""
    return _c(client_id).isNotNull()


def is_valid_name(name_norm: Column | str) -> Column:
    """True when the normalised name is present and not empty; never NULL."""
    name = _c(name_norm)
    return name.isNotNull() & (F.length(name) > 0)


def invalid_reason(email_ok: Column, client_id_ok: Column, name_ok: Column) -> Column:
    """Name the first rule that is false (email, client id, name); NULL when none is.

    A NULL ``email_ok`` is not false, so a missing email passes its rule.
    """
    return (
        F.when(~email_ok, F.lit(INVALID_EMAIL))
        .when(~client_id_ok, F.lit(INVALID_CLIENT_ID))
        .when(~name_ok, F.lit(INVALID_NAME))
    )
