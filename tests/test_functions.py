"""Column functions: folding, normalisation, validation rules, epoch and date conversions."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tidelake.functions import (
    date_parts_int,
    date_parts_padded,
    epoch_to_timestamp,
    fold_accents,
    is_valid_client_id,
    is_valid_email,
    is_valid_name,
    normalize_email,
    normalize_name,
    to_utc_wall_time,
)
from tidelake.functions.folding import fold_text
from tidelake.functions.json import json_event, json_string_member, message_kind


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def _python_fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def test_fold_examples(spark):
    values = ["João", "é", "ﬁ²", "Łukasz Ø ß", None, " x", "plain ascii", "", "😀 ok", "Ελληνικά"]
    got = [r.f for r in _one_col(spark, values).select(fold_accents("v").alias("f")).collect()]
    assert got == ["Joao", "e", "fi2", "Łukasz Ø ß", None, " x", "plain ascii", "", "😀 ok", _python_fold("Ελληνικά")]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8"), max_size=30))
def test_fold_text_agrees_with_unicodedata(text):
    assert fold_text(text) == _python_fold(text)
    assert fold_text(fold_text(text)) == fold_text(text)


def test_fold_udf_agrees_on_random_batch(spark):
    import random

    rng = random.Random(7)
    pool = [chr(cp) for cp in range(0x20, 0x3000) if unicodedata.category(chr(cp)) not in ("Cs", "Co", "Cn")]
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(2000)] + [None]
    got = [r.f for r in _one_col(spark, values).select(fold_accents("v").alias("f")).collect()]
    assert got == [_python_fold(v) for v in values]


def test_normalize_examples(spark):
    names = [" JOÃO  dias ", "o'neil mary-jane", "\t", " ", "   ", "ßeta", "  JOÃO da silva ", None, "ǆemal"]
    got = [r.n for r in _one_col(spark, names).select(normalize_name("v").alias("n")).collect()]
    assert got == ["Joao  Dias", "O'neil Mary-jane", "\t", " ", "", "ßeta", "Joao Da Silva", None, "Dzemal"]
    emails = [" Á@B.co ", "  USÉR7@Example.COM ", None, "a@b.c\n"]
    got = [r.n for r in _one_col(spark, emails).select(normalize_email("v").alias("n")).collect()]
    assert got == ["a@b.co", "user7@example.com", None, "a@b.c\n"]


def test_email_rule(spark):
    cases = {
        "a@b.c\n": True,
        "a@b..c": True,
        "a@b.co": True,
        "": False,
        "a@b": False,
        "a@b@c.d": False,
        "a b@c.d": False,
        "a@b.c\n\n": False,
        "ü@ß.x": True,
        "a b@c.d": True,
        None: None,
    }
    df = spark.createDataFrame(list(cases.items()), "e string, want boolean")
    for row in df.select("want", is_valid_email("e").alias("got")).collect():
        assert row.got == row.want


def test_client_id_and_name_rules(spark):
    df = spark.createDataFrame([(1, "Ana"), (None, "x"), (-5, ""), (3, None)], "id int, name string")
    rows = df.select(is_valid_client_id("id").alias("i"), is_valid_name("name").alias("n")).collect()
    assert [(r.i, r.n) for r in rows] == [(True, True), (False, True), (True, False), (True, False)]


def test_epoch_truncates_to_milliseconds(spark):
    df = _one_col(spark, [1700000000.1239, 1704067199.9999, 1709164800.5, 1.001, None], "double")
    out = df.select(
        to_utc_wall_time(epoch_to_timestamp("v")).alias("t"),
        *[c.alias(n) for n, c in date_parts_int(epoch_to_timestamp("v")).items()],
    )
    rows = out.collect()
    assert [r.t for r in rows] == [
        datetime(2023, 11, 14, 22, 13, 20, 123000),
        datetime(2023, 12, 31, 23, 59, 59, 999000),
        datetime(2024, 2, 29, 0, 0, 0, 500000),
        datetime(1970, 1, 1, 0, 0, 1),
        None,
    ]
    assert (rows[1].year, rows[1].month, rows[1].day) == (2023, 12, 31)
    assert (rows[4].year, rows[4].month, rows[4].day) == (None, None, None)


def test_date_parts_padded(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 5, 23, 59, 59),), (None,)], "t timestamp")
    rows = df.select(*[c.alias(n) for n, c in date_parts_padded("t").items()]).collect()
    assert (rows[0].year, rows[0].month, rows[0].day) == ("2024", "03", "05")
    assert (rows[1].year, rows[1].month, rows[1].day) == (None, None, None)


def test_message_kind_and_event_id(spark):
    values = [None, "", "{bad", "ping", '{"a": 1', '  {"event_id": "x"}  ', '{"event_id": 7}', "[1]", '{"a":1} tail']
    rows = _one_col(spark, values).select(
        message_kind("v").alias("k"), json_string_member("v", "event_id").alias("e")
    ).collect()
    assert [r.k for r in rows] == ["null", "empty", "malformed", "malformed", "malformed", None, None, "malformed", "malformed"]
    assert rows[5].e == "x" and rows[6].e is None


def test_normalisation_agrees_with_python_rules_on_random_names(spark):
    import random

    from tests import rules

    rng = random.Random(11)
    pool = (
        list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'-.@")
        + list("ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöøùúûüýÿßŁłŒœĞğİıŞş")
        + list("ﬁﬂ²³ªº") + list("ΑΒΓΔΕΖΗΘΣσςάέήίόύώΆΈΉΊΌΎΏ") + list("АБВГДЕЁЖЗИЙабвгдеёжзий")
        + list("अआइईउऊकखगघ") + list("日本語漢字") + ["😀", "\t", " ", " ", " ", "́", "̈"]
    )
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 16))) for _ in range(3000)] + [None]
    df = _one_col(spark, values).select(
        "v", normalize_name("v").alias("n"), normalize_email("v").alias("e"), is_valid_email(normalize_email("v")).alias("ok")
    )
    for row in df.collect():
        assert row.n == rules.normalize_name(row.v), repr(row.v)
        assert row.e == rules.normalize_email(row.v), repr(row.v)
        assert row.ok == rules.email_ok(row.e), repr(row.v)


TYPED = "event_id string, sale_id int, price double, new_value string"


@pytest.mark.parametrize("text, event", [
    ('{"event_id": "a", "sale_id": 1, "price": 2.5, "new_value": 12.50}', ("a", 1, 2.5, "12.5")),
    ('{"new_value": 4000.0, "event_id": null, "other": [1]}', (None, None, None, "4000.0")),
    (' {"new_value": 15000000.0} ', (None, None, None, "15000000.0")),
    ('{"new_value": -7}', (None, None, None, "-7")),
    ('{"new_value": "blue"}', (None, None, None, "blue")),
    ('{"new_value": 0.0000125}', (None, None, None, "0.0000125")),
    ('{"new_value": 12345678901234567890}', (None, None, None, "12345678901234567890")),
    ("{}", (None,) * 4),
])
def test_events_with_declared_types(spark, text, event):
    rows = spark.createDataFrame([(text,), (None,)], "value string")
    for strict in (True, False):
        found = rows.select(json_event("value", StructType.fromDDL(TYPED), strict, "new_value").alias("e")).collect()
        assert tuple(found[0].e) == event and found[1].e is None


@pytest.mark.parametrize("text", [
    '{"event_id": 5}', '{"event_id": {"x": 1}}', '{"event_id": true}', '{"price": "NaN"}', '{"price": "1.5"}', '{"sale_id": "1"}',
    '{"sale_id": 1.5}', '{"new_value": true}', '{"new_value": [5]}', '{"new_value": {}}', '{"sale_id": 3000000000}',
    "", " ", "null", "5", "ping", "[{}]", "{bad", '{"sale_id": 1', "{} {}", "{},{}", "{} tail", "{}]", "{}] {}", "{'sale_id': 1}", '{"price": NaN}',
])
def test_other_types_fail_or_give_null(spark, text):
    rows, schema = spark.createDataFrame([(text,)], "value string"), StructType.fromDDL(TYPED)
    event = rows.select(json_event("value", schema, False, "new_value").alias("e")).first().e
    assert event is None or set(event) == {None}
    with pytest.raises(Exception):
        rows.select(json_event("value", schema, True, "new_value").alias("e")).collect()
