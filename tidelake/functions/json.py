"""Shape checks on raw JSON message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

#: Kinds of unusable message values.
KIND_NULL = "null"
KIND_EMPTY = "empty"
KIND_MALFORMED = "malformed"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object, white space around it allowed; NULL for NULL text."""
    text = _c(text)
    # In brackets, anything after the object breaks the array or makes it longer.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(text.isNotNull(), F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False)))


#: JSON as its standard has it, without the reader's usual tolerance.
_STANDARD = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _number_text(value: Column, kind: Column) -> Column:
    """A JSON number as text: an integer as written, another as its double's shortest decimal form."""
    whole = F.try_variant_get(value, "$", "decimal(38,0)").cast("string")
    return F.when(kind.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"), whole).otherwise(plain_number(F.try_variant_get(value, "$", "double").cast("string")))


def json_event(text: Column | str, schema: StructType, strict: bool, number_text: str | None = None) -> Column:
    """The one JSON object that ``text`` is, as a struct of ``schema``; NULL for NULL text.

    A missing field or a JSON null is NULL, other fields are ignored. Fields must have their declared JSON
    types: text fields are JSON strings; ``number_text`` may also be a JSON number, kept as text. A field
    of another type is NULL, and all fields are if the text is not one JSON object. When ``strict``, both
    fail the query. The text is parsed once: text fields are read with their JSON type, then checked.
    """
    read = StructType([StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType) for f in schema])
    # A value with anything behind its object does not make an array of just two.
    wrapped = F.concat(F.lit("["), _c(text), F.lit(",{}]"))
    parsed = F.from_json(wrapped, ArrayType(read), {"mode": "FAILFAST" if strict else "PERMISSIVE", **_STANDARD})

    def typed(event: Column, field: StructField) -> Column:
        value = event[field.name]
        if not isinstance(field.dataType, StringType):
            return value.alias(field.name)
        kind = F.schema_of_variant(value)
        found = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        if field.name == number_text:
            found = found.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), _number_text(value, kind))
        if strict:
            found = found.when(kind != "VOID", F.raise_error(F.concat(F.lit(f"{field.name} is of JSON type "), kind)))
        return found.alias(field.name)

    def checked(events: Column) -> Column:
        event = F.get(events, 0)
        found = F.when((F.size(events) == 2) & event.isNotNull(), F.struct(*[typed(event, field) for field in schema]))
        if strict:
            found = found.when(events.isNotNull(), F.raise_error(F.lit("not one JSON object")))
        return found

    return F.get(F.transform(F.array(parsed), checked), 0)


def plain_number(text: Column | str) -> Column:
    """Number text without an exponent (``1.5E7`` gives ``15000000.0``); other text as it is.

    The JSON reader writes very large and very small numbers with one digit before the point and an
    exponent. The digits stay the same, only the point moves.
    """
    text = _c(text)

    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)

    digits, power = F.concat(part(2), F.regexp_replace(part(3), "0+$", "")), part(4).cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    written = F.concat(part(1), F.when(power < 0, small).otherwise(large))
    return F.when(text.contains("E") & (part(2) != ""), written).otherwise(text)


def message_kind(value: Column | str) -> Column:
    """Why a message value is unusable: 'null', 'empty' or 'malformed'; NULL for a JSON object."""
    value = _c(value)
    return (
        F.when(value.isNull(), F.lit(KIND_NULL))
        .when(F.length(value) == 0, F.lit(KIND_EMPTY))
        .when(~is_json_object(value), F.lit(KIND_MALFORMED))
    )


def json_string_member(text: Column | str, name: str) -> Column:
    """A top-level member of a JSON object when it is a JSON string, else NULL."""
    member = F.from_json(_c(text), f"`{name}` variant").getField(name)
    return F.when(
        F.schema_of_variant(member) == F.lit("STRING"),
        F.variant_get(member, "$", "string"),
    )
