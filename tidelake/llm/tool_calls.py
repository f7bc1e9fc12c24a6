"""Tool calls of conversations: linked to their results, ordered, validated and serialised."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import stored

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """What breaks ``schema`` in a JSON value, in document order.

    Known keywords: ``type``, ``enum``, ``properties``, ``required``, ``additionalProperties``
    (false), ``items``, ``minimum``, ``maximum``, ``minLength`` and ``maxLength``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    truth = isinstance(value, bool)
    if kinds and not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not truth) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    errors = [f"{at}: not one of the listed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    elif isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{i}]")]
    elif isinstance(value, (int, float)) and not truth:
        errors += [f"{at}: too small"] if value < schema.get("minimum", value) else []
        errors += [f"{at}: too large"] if value > schema.get("maximum", value) else []
    elif isinstance(value, str):
        errors += [f"{at}: too short"] if len(value) < schema.get("minLength", 0) else []
        errors += [f"{at}: too long"] if len(value) > schema.get("maxLength", len(value)) else []
    return errors


def canonical(value) -> str:
    """JSON with sorted keys, no spaces, and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def call_levels(calls: DataFrame) -> DataFrame:
    """``call`` and ``level``: how many calls of its chain must come before it; NULL in a cycle.

    ``calls`` has unique ``call`` and the ``parent`` whose result it needs, NULL or unknown for none.
    Each round every call looks twice as far up its chain, so a chain of n calls takes log2(n) joins,
    however long one conversation is.
    """
    parents = calls.select(F.col("call").alias("parent"), F.lit(True).alias("_known"))
    ahead = calls.select("call", "parent").join(parents, "parent", "left").select(
        "call", F.when(F.col("_known"), F.col("parent")).alias("up"))
    ahead = ahead.withColumn("level", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long"))
    reach, total = 1, calls.count()
    while True:
        ahead = stored(ahead, "call-levels")
        if reach > total or ahead.where("up is not null").isEmpty():
            return ahead.select("call", F.when(F.col("up").isNull(), F.col("level")).alias("level"))
        further = ahead.select(F.col("call").alias("up"), F.col("up").alias("_up"), F.col("level").alias("_level"))
        done, open_calls = ahead.where("up is null"), ahead.where("up is not null")
        moved = open_calls.join(further, "up").select("call", F.col("_up").alias("up"), (F.col("level") + F.col("_level")).alias("level"))
        ahead, reach = done.unionByName(moved), reach * 2


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call with its result, place, errors and canonical JSON.

    ``calls``: ``conv_id``, ``call_id``, ``parent_id`` (the call whose result it uses), ``name``,
    ``arguments`` (JSON text). ``results``: ``call_id``, ``content``. Identifiers hold for the whole
    table. Ordering a conversation by ``level``, then ``call_id``, puts every call after what it needs.

    ``errors`` lists what is wrong: an unknown tool, arguments that are not JSON or break the tool's
    schema, a cycle, no result. ``json`` is the call and its result; arguments that are not JSON stay
    text there. Of calls or results that share an identifier the smallest by value counts; rows with
    a NULL identifier are left out, results without a call too; extra columns are ignored.
    """
    body = F.struct("conv_id", "parent_id", "name", "arguments")
    once = calls.where("call_id is not null").groupBy("call_id").agg(F.min(body).alias("c")).select("call_id", "c.*")
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    once = stored(once, "calls")
    levels = call_levels(once.select(F.col("call_id").alias("call"), F.col("parent_id").alias("parent")))
    linked = once.join(levels.withColumnRenamed("call", "call_id"), "call_id").join(answers, "call_id", "left")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for row in rows.itertuples(index=False):
                errors, arguments = [], row.arguments
                try:
                    arguments = json.loads(row.arguments, parse_constant=_no_constant)
                except (TypeError, ValueError, RecursionError):
                    errors.append("arguments: not JSON")
                if row.name not in schemas:
                    errors.append("name: unknown tool")
                elif not errors:
                    errors += schema_errors(arguments, schemas[row.name])
                errors += ["parent: in a cycle"] if pd.isna(row.level) else []
                errors += ["result: missing"] if row.answered is not True else []
                content = row.content if isinstance(row.content, str) else None
                line = canonical({"id": row.call_id, "name": row.name, "arguments": arguments, "result": content})
                out.append((row.conv_id, row.call_id, None if pd.isna(row.level) else int(row.level), row.name, errors, line))
            yield pd.DataFrame(out, columns=["conv_id", "call_id", "level", "name", "errors", "json"]).astype({"level": "Int64", "conv_id": "Int64"})

    return linked.mapInPandas(finish, "conv_id long, call_id string, level long, name string, errors array<string>, json string")
