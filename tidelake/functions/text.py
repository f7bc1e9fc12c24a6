"""Text normalisation for client names and emails.

Folding is Unicode NFKD followed by removal of every character whose canonical combining class is
not zero. Spark has no normalisation function, so folding runs as an Arrow-batched pandas UDF; the
rest (trim, case mapping) stays in JVM built-ins.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidelake.functions import folding
from tidelake.functions.folding import fold_text

# Ship the folding code with the UDF so Python workers need not import this package.
cloudpickle.register_pickle_by_value(folding)

__all__ = ["fold_accents", "fold_lower", "fold_text", "normalize_email", "normalize_name", "trim_spaces"]


# Non-deterministic only to stop the optimizer from copying the call into both a filter and a
# projection, which would fold every value twice; the function itself is pure.
_fold_udf = F.pandas_udf(folding.fold_series, StringType()).asNondeterministic()
_fold_lower_udf = F.pandas_udf(folding.fold_lower_series, StringType()).asNondeterministic()


def fold_accents(col: Column | str) -> Column:
    """Fold accents out of a text column; NULL stays NULL, ASCII is unchanged."""
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def fold_lower(col: Column | str) -> Column:
    """Fold accents, then lower-case with the full Unicode mapping.

    Non-ASCII values are folded and lower-cased in one Python pass (the Unicode Final_Sigma
    rule decides between σ and ς); ASCII values are lower-cased by the JVM built-in.
    """
    return F.lower(_fold_lower_udf(F.col(col) if isinstance(col, str) else col))


def normalize_name(col: Column | str) -> Column:
    """Trim spaces, fold accents, lower-case, then upper-case the first letter after each space."""
    return F.initcap(fold_lower(trim_spaces(col)))


def normalize_email(col: Column | str) -> Column:
    """Trim spaces, fold accents, lower-case."""
    return fold_lower(trim_spaces(col))
