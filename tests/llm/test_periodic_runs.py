"""Periodic runs against a brute-force search. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from tidelake.llm import periodic_runs


def brute_runs(words):
    """Every run as (start, length, period), by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.mark.parametrize("tile", [20, 1 << 14])
def test_runs_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    draw, texts = random.Random(tile), [None, "", " \t\n", "a b a b a b a b", "no " * 5, "yes " * 6, "same " * 3000, "a b a b a b a b"]
    for _ in range(150):
        n = draw.randint(1, 250)
        words = [str(draw.randrange(draw.choice([2, 3, 60]))) for _ in range(n)]
        start = draw.randrange(n)
        period = draw.randint(1, (n - start) // 3 + 1)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        if draw.random() < 0.5:
            words[draw.randrange(n)] = "other"
        texts.append("\n ".join(words))
    rows = [(None if i == 7 else i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = ("a b a b a b a b" if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = [tuple(run) for run in row.runs]
        assert runs == brute_runs(words) and row.n_words == len(words)
        assert row.text == collapsed(words, runs)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [1, 2, 5])
def test_parts_of_tiles_are_stitched(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    words = [str(i % 7) for i in range(400)] + [str(i) for i in range(50)] + ["z"] * 40
    parts = [(1, *map(int, part)) for found in periodic_runs._parts([" ".join(words)]) for part in zip(*found[1:])]
    assert len(parts) > 10
    runs = periodic_runs.stitch(spark.createDataFrame(parts, "row long, period long, a long, b long")).first().runs
    assert [tuple(run) for run in runs] == brute_runs(words)
