"""Periodic runs of words in documents, and their removal.

A run is a stretch of words that repeats with some period. Periods are looked for by octave: those from B
to 2B in tiles whose boundaries lie B words apart. At each boundary the Z-values of all the octave's
periods tell how far the words ahead equal those one period further on. A run of four periods holds at
least two whole steps between boundaries, so only periods that match over one whole step need exact
values, ahead and back. Tiles are solved on their own; what they find in a document of several tiles,
never its words, is shuffled by document and period, where the parts of a run are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.common import mix64, stored

#: A run has at least this many words, and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Boundaries of a tile, words that a task looks at together, and comparisons made at once.
TILE, BATCH_WORDS, BLOCK = 1 << 14, 500_000, 1 << 20

_RUNS = "array<struct<start: long, length: long, period: long>>"


def _numbered(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as numbers, equal for equal words, and where each text begins and how many it has.

    A number of its own stands before and after each text, so nothing matches across.
    """
    known: dict[bytes, int] = {}
    numbers, sizes = [-1], []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        numbers += [known.setdefault(word, len(known)) for word in words]
        numbers.append(-i - 2)
        sizes.append(len(words))
    sizes = np.array(sizes, np.int64)
    return np.array(numbers, np.int64), np.cumsum(sizes + 1) - sizes, sizes


def _equal(level: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the stretch at ``at`` equals the one a period later; none does beyond the last word."""
    inside = (at >= 0) & (at + period < len(level))
    at = np.where(inside, at, 0)
    return inside & (level[at] == level[np.where(inside, at + period, 0)])


def _octave(levels: list[np.ndarray], begin: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts of runs with periods from B to 2B: text, period, and the places whose word recurs a period later.

    ``levels[j]`` holds a hash of the ``2**j`` words from each place on; B is the length of the last ones.
    """
    step, hashes = 1 << (len(levels) - 1), levels[-1]
    steps = size // step - 1
    text = np.repeat(np.arange(len(begin)), steps)
    number = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    bound = begin[text] + number * step
    periods, found = np.arange(step, 2 * step), []
    for a in range(0, len(bound), max(BLOCK // step, 1)):
        near = bound[a:a + max(BLOCK // step, 1)]
        ahead = np.minimum(near[:, None] + periods, len(hashes) - 1)
        row, column = np.nonzero(hashes[ahead] == hashes[near][:, None])
        found.append((row + a, periods[column]))
    row, period = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    if not len(row):
        return
    # Neighbouring boundaries of a tile that match with the same period belong together.
    order = np.lexsort((row, period))
    row, period = row[order], period[order]
    joined = (np.diff(row) == 1) & (np.diff(period) == 0) & (number[row[1:]] % TILE > 0)
    first, last = np.concatenate([[True], ~joined]), np.concatenate([~joined, [True]])
    text, period = text[row[first]], period[first]
    start, end = bound[row[first]], bound[row[last]] + step
    for j in reversed(range(len(levels))):
        end = end + np.where(_equal(levels[j], end, period), 1 << j, 0)
        start = start - np.where(_equal(levels[j], start - (1 << j), period), 1 << j, 0)
    # Parts inside a tile are whole: short ones go. Others may go on in the next tile.
    head, tail = number[row[first]], number[row[last]]
    edge = (head > 0) & (head % TILE == 0) | (tail % TILE == TILE - 1)
    keep = edge | (end - start >= np.maximum(MIN_WORDS - period, (MIN_PERIODS - 1) * period))
    yield text[keep], period[keep], (start - begin[text])[keep], (end - begin[text])[keep]


def _parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    numbers, begin, size = _numbered(texts)
    levels = [mix64(numbers.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))]
    while True:
        long = np.flatnonzero(size >= max(MIN_PERIODS << (len(levels) - 1), MIN_WORDS))
        if not len(long):
            return
        for text, *rest in _octave(levels, begin[long], size[long]):
            yield long[text], *rest
        half, step = levels[-1], 1 << (len(levels) - 1)
        levels.append(mix64(half[:-step] * np.uint64(0x9E3779B97F4A7C15) + mix64(half[step:])))


def _by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Keys and texts of about ``BATCH_WORDS`` words at a time."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys.append(key)
            texts.append(text)
            held += len(text or "") // 6 + 1
            if held >= BATCH_WORDS:
                yield keys, texts
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of runs, by tile."""
    for rows, texts in _by_words(batches):
        for text, *columns in _parts(texts):
            yield pa.RecordBatch.from_arrays([pa.array(np.array(rows)[text]), *map(pa.array, columns)], names=["row", "period", "a", "b"])


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> tuple[str, int]:
    """The words that are not repetitions, joined by a space, and the number of words before."""
    words = (text or "").encode().split()
    kept = words
    if runs:
        stay = np.ones(len(words), bool)
        for start, length, period in runs:
            stay[start + period:start + length] = False
        kept = [words[i] for i in np.flatnonzero(stay)]
    return b" ".join(kept).decode(), len(words)


def _result(names: list[str], keys: list, texts: list, runs: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
    done = [_collapsed(text, own) for text, own in zip(texts, runs)]
    ends = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
    flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
    items = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array([text for text, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64()),
         pa.ListArray.from_arrays(ends, items)], names=names)


def _solve(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Documents of one tile: what is found in them are whole runs."""
    for keys, texts in _by_words(batches):
        runs, found = [[] for _ in texts], [part for part in _parts(texts) if len(part[0])]
        if found:
            text, period, start, end = (np.concatenate([f[i] for f in found]) for i in range(4))
            length = end + period - start
            order = np.lexsort((period, length, start, text))
            text, start, length, period = text[order], start[order], length[order], period[order]
            # A multiple of the smallest period spans the very same words.
            smallest = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)])
            for own, *run in sorted(zip(*(c[smallest].tolist() for c in (text, start, period, length)))):
                runs[own].append((run[0], run[2], run[1]))
        yield _result(names, keys, texts, runs)


def _collapse(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [[(r["start"], r["length"], r["period"]) for r in own or []] for own in batch.column(2).to_pylist()]
        yield _result(names, batch.column(0).to_pylist(), batch.column(1).to_pylist(), runs)


def stitch(parts: DataFrame) -> DataFrame:
    """Whole runs from their overlapping or touching parts: ``row`` and its ``runs``, by start and period.

    Parts are ``row``, ``period``, ``a``, ``b``: the words from ``a`` up to ``b`` recur a period later.
    """
    order = Window.partitionBy("row", "period").orderBy("a", "b")
    before = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = parts.withColumn("island", F.when(before >= F.col("a"), 0).otherwise(1))
    islands = islands.withColumn("island", F.sum("island").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = islands.groupBy("row", "period", "island").agg(F.min("a").alias("start"), F.max("b").alias("b"))
    whole = whole.withColumn("length", F.col("b") + F.col("period") - F.col("start"))
    whole = whole.where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_PERIODS * F.col("period")))
    # A multiple of the smallest period spans the very same words.
    smallest = whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    return smallest.groupBy("row").agg(F.transform(runs, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every periodic run of words down to its first period.

    A run is a stretch of words with smallest period q (words q apart are equal), of at least 6 words and
    4 periods, that no neighbouring word extends. One row per row of ``docs``: ``key``; ``text``, the words
    left, joined by one space; ``n_words`` before; ``runs``, each with ``start`` (its first word's number, from
    0), ``length`` and ``period``, by start and period. A word goes if any run holds it after its first
    period. A NULL text is empty; keys may be NULL or repeated; other columns are left out. Stretches of
    words are compared by 64-bit hashes.
    """
    names, schema = [key, "text", "n_words", "runs"], f"`{key}` long, text string, n_words long, runs {_RUNS}"
    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"))
    # So short a text has one tile in every octave, and nothing to stitch.
    several = F.coalesce(F.length("text") > 2 * TILE, F.lit(False))
    short = rows.where(~several).mapInArrow(lambda batches: _solve(batches, names), schema)
    long = rows.where(several).withColumn("row", F.xxhash64(key, "text"))
    parts = long.select("row", "text").mapInArrow(_find, "row long, period long, a long, b long")
    runs = stored(stitch(parts.distinct()), "runs")
    joined = long.join(runs, "row", "left").select(key, "text", "runs")
    return short.union(joined.mapInArrow(lambda batches: _collapse(batches, names), schema))
