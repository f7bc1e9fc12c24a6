"""Accent folding of Python strings, shipped to Python workers by value.

Only the standard library and pandas are used here, so executors need nothing but PySpark's own
Python environment to run the folding UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd


def fold_text(value: str | None) -> str | None:
    """NFKD, then drop every character with a non-zero canonical combining class.

    NULL stays NULL and ASCII text is returned unchanged (it has nothing to fold).
    """
    if value is None:
        return None
    if value.isascii():
        return value
    return "".join(
        ch for ch in unicodedata.normalize("NFKD", value) if not unicodedata.combining(ch)
    )


def fold_series(values: pd.Series) -> pd.Series:
    """Fold an Arrow batch of strings; missing values stay missing."""
    return values.map(fold_text, na_action="ignore")


def fold_lower_text(value: str | None) -> str | None:
    """Fold, then lower-case with the full Unicode mapping (Final_Sigma included).

    ASCII values are returned unchanged: the caller lower-cases them in the JVM, where the
    ASCII mapping is the same and cheaper. Non-ASCII values are lower-cased here because the
    JVM decides a final sigma by word boundaries, which departs from the Unicode rule.
    """
    if value is None or value.isascii():
        return value
    return fold_text(value).lower()


def fold_lower_series(values: pd.Series) -> pd.Series:
    """``fold_lower_text`` over an Arrow batch of strings; missing values stay missing."""
    return values.map(fold_lower_text, na_action="ignore")
