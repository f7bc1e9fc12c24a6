"""Set-similarity join of texts on word shingles, by chosen paths.

A text is the set of its 5-word shingles, and two texts are linked if the Jaccard similarity of
their sets reaches a threshold. Texts are embedded as 64 tokens (position, smallest hash); equal
tokens are as frequent as the sets are similar. A path is a run of tokens: at each step every text on
it takes the same randomly chosen positions, and follows its own tokens there. Similar texts share
paths, others part. Texts on a path no longer than a bucket are compared one by one; longer ones are
split by another step. Independent runs are repeated until the target recall.

The comparison of buckets only finds groups that may hold links. Each group's full shingle sets are
then brought together, in blocks, and every link is decided exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import discard, marked, mix64, stored, table, whole_groups, whole_row

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Tokens a text is embedded in; the steps of a path, and positions taken at each.
TOKENS, STEPS, WIDTH = 64, 2, 2
TARGET_RECALL = 0.999
#: Texts compared one by one on a path, and in one block of a group.
BUCKET, BLOCK = 500, 400
#: Texts whose share of equal tokens is at most this much below the similarity may belong together.
MARGIN = 0.2
#: Share of equal tokens from which one text stands for the other.
SAME = 0.9

_ODD = np.uint64(0x9E3779B97F4A7C15)


def runs_needed(similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """Runs after which two texts of this similarity share a path with the target probability."""
    meet = 1.0
    for _ in range(STEPS):
        meet = 1 - (1 - similarity * meet) ** WIDTH
    return int(np.ceil(np.log(1 - recall) / np.log(1 - meet)))


def shingle_sets(texts: list[str | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; a shorter text is one shingle.

    Words are hashed all at once: running sums of byte times power give every word's polynomial.
    """
    data = b"\n".join((t or "").encode() for t in texts) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    with np.errstate(over="ignore"):
        powers = np.full(len(raw) + 1, _ODD, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        backs = np.full(len(raw) + 1, inverse, np.uint64)
        backs[0] = 1
        np.multiply.accumulate(backs, out=backs)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        begin, end = edge[0::2], edge[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
        word = mix64((sums[end] - sums[begin]) * backs[begin])
        lengths = np.array([len((t or "").encode()) + 1 for t in texts])
        first = np.searchsorted(begin, np.concatenate([[0], np.cumsum(lengths)]))
        run = np.zeros(max(len(word) - width + 1, 0), np.uint64)
        for i in range(width):
            run = run * _ODD + word[i:i + len(run)]
        run = mix64(run)
        sets = []
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                sets.append(np.unique(run[a:b - width + 1]))
            else:
                sets.append(mix64(np.array([sum(int(w) * 31**i for i, w in enumerate(word[a:b])) % 2**64], np.uint64)) if b > a else word[:0])
    return sets


def _embed(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each set (none is empty) under ``TOKENS`` hash functions."""
    flat, at = np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = mix64(np.arange(1, 2 * TOKENS + 1))
    return np.stack([np.minimum.reduceat((flat ^ seeds[i]) * (seeds[i + TOKENS] | np.uint64(1)), at) for i in range(TOKENS)], 1)


def _step(paths: np.ndarray, tokens: np.ndarray, branch: int) -> np.ndarray:
    """Follow each text's own token at the position that its path chooses for this branch."""
    place = mix64(paths + np.uint64(branch + 1)) % np.uint64(TOKENS)
    own = np.take_along_axis(tokens, place[:, None].astype(np.int64), 1)[:, 0].astype(np.uint64)
    return mix64(paths * _ODD + own * np.uint64(TOKENS) + place)


def _sketch(batches: Iterator[pa.RecordBatch], runs: int, width: int) -> Iterator[pa.RecordBatch]:
    """Per text: a hash of its whole set, its tokens in one byte each, and its paths."""
    for batch in batches:
        for part in (batch.slice(i, 250) for i in range(0, batch.num_rows, 250)):
            sets = shingle_sets(part.column("text").to_pylist(), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            whole, marks, paths = [0] * len(sets), [b""] * len(sets), [[]] * len(sets)
            if full:
                tokens = _embed([sets[i] for i in full])
                found = []
                for run in range(runs):
                    level = [np.full(len(full), mix64(np.array([run + 1]))[0], np.uint64)]
                    for _ in range(STEPS):
                        level = [_step(p, tokens, branch) for p in level for branch in range(WIDTH)]
                    found += level
                found, short = np.stack(found, 1).view(np.int64), (mix64(tokens) >> np.uint64(56)).astype(np.uint8)
                for row, i in enumerate(full):
                    whole[i] = int(mix64(np.array([np.bitwise_xor.reduce(mix64(sets[i] + np.uint64(len(sets[i]))))])).view(np.int64)[0])
                    marks[i], paths[i] = short[row].tobytes(), found[row]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(whole, pa.int64()), pa.array(marks, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                names=["doc", "row", "whole", "marks", "paths"])


def _marks(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


def _trees(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric matrix is connected to."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(batches: Iterator[pa.RecordBatch], near: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each path; emit edges that connect those with enough equal tokens."""
    for rows in whole_groups(batches, "path"):
        path, text = rows.column("path").to_numpy(), rows.column("text").to_numpy()
        cuts = np.flatnonzero(np.diff(path)) + 1
        begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(path)]])
        marks, out = _marks(rows.column("marks")), []
        pairs = begin[end - begin == 2]
        close = pairs[(marks[pairs] == marks[pairs + 1]).mean(1) >= near]
        out.append((text[close], text[close + 1]))
        for a, b in zip(begin[end - begin > 2], end[end - begin > 2]):
            own = marks[a:b]
            equal = np.zeros((b - a, b - a), np.int16)
            for i in range(TOKENS):
                equal += own[:, i, None] == own[None, :, i]
            root = _trees(equal >= near * TOKENS)
            moved = root != np.arange(b - a)
            out.append((text[a:b][root[moved]], text[a:b][moved]))
        ends = [np.concatenate([o[i] for o in out]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], names=["a", "b"])


def _split(batches: Iterator[pa.RecordBatch], near: float) -> Iterator[pa.RecordBatch]:
    """One more step for texts on crowded paths.

    Each is first compared with one text of its path, the pivot. Texts nearly equal to the pivot are
    linked to it and stand back: whatever resembles them resembles the pivot.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        marks, pivot = _marks(batch.column("marks")), _marks(batch.column("pivot_marks"))
        text, other = batch.column("text").to_numpy(), batch.column("pivot").to_numpy()
        equal = (marks == pivot).mean(1)
        linked, on = (equal >= near) & (text != other), np.flatnonzero(equal < SAME)
        path = _step(batch.column("path").to_numpy().view(np.uint64), marks, 0).view(np.int64)
        none = [None] * int(linked.sum())
        yield pa.RecordBatch.from_arrays([
            pa.array([*none, *path[on]], pa.int64()), pa.array(np.concatenate([text[linked], text[on]])),
            pa.array([*none, *batch.column("marks").take(pa.array(on)).to_pylist()], pa.binary()),
            pa.array([*other[linked], *[None] * len(on)], pa.int64())], names=["path", "text", "marks", "pivot"])


def candidate_edges(texts: DataFrame, near: float) -> DataFrame:
    """Edges ``a < b`` that connect all texts (``text``, ``marks``, ``paths``) that may be similar."""
    rows = stored(texts.select(F.explode("paths").alias("path"), "text", "marks"), "paths")
    found, used = [], []
    while True:
        pivot = F.min(F.struct("text", "marks")).alias("p")
        crowded = rows.groupBy("path").agg(F.count("*").alias("n"), pivot).where(F.col("n") > BUCKET)
        crowded = stored(crowded.select("path", F.col("p.text").alias("pivot"), F.col("p.marks").alias("pivot_marks")), "crowded")
        small = rows.join(crowded, "path", "left_anti")
        small = small.repartition("path").sortWithinPartitions("path").select("path", "text", "marks")
        found.append(stored(small.mapInArrow(lambda batches: _compare(batches, near), "a long, b long").distinct(), "edges"))
        last = crowded.isEmpty()
        if not last:
            split = rows.join(crowded, "path").select("path", "text", "marks", "pivot", "pivot_marks")
            schema = "path long, text long, marks binary, pivot long"
            split = stored(split.mapInArrow(lambda batches: _split(batches, near), schema), "split")
            found.append(split.where("path is null").select(F.least("text", "pivot").alias("a"), F.greatest("text", "pivot").alias("b")))
            used.append(split)
        discard(rows, crowded)
        if last:
            break
        rows = split.where("path is not null").select("path", "text", "marks")
    edges = stored(reduce(DataFrame.union, found).distinct(), "all-edges")
    discard(*found, *used)
    return edges


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a < b``): each ``text`` with its smallest member, ``root``.

    ``edges`` is a table written by ``stored``, which is used up. They are moved towards the smallest
    neighbour, first those to larger texts and then those to smaller ones, until every text hangs on its
    root; only minima are grouped, never neighbour lists.
    """
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.col("m").alias("x"), F.explode(F.array("a", "b")).alias("b"))
        shorter = stored(small.where("x < b").select(F.col("x").alias("a"), "b").distinct(), "small-star")
        discard(edges, large)
        edges = shorter
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("text"), F.col("a").alias("root")).union(
                edges.select(F.col("a").alias("text"), F.col("a").alias("root")).distinct())
        before = state


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 250) for i in range(0, batch.num_rows, 250)):
            sets = [s.tobytes() for s in shingle_sets(part.column("body").to_pylist(), width)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sets, pa.binary())], names=[*part.schema.names[:-1], "shingles"])


def _verify(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Exact links inside a block, or between two: copies linked to each text, and a tree of links."""
    rows = rows.drop_duplicates("text").sort_values("text")
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes, n = np.array([len(s) for s in sets]), len(sets)
    kinds, inverse, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), sizes), often[inverse] > 1
    column = (np.cumsum(often > 1) - 1)[inverse[shared]]
    owner, order = owner[shared], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((n, 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    block, first, second = rows["block"].to_numpy(), rows["i"].iloc[0], rows["j"].iloc[0]
    if first != second:
        linked &= block[:, None] != block[None, :]
    texts = rows["text"].to_numpy()
    return pd.DataFrame({"text": texts, "links": linked @ rows["copies"].to_numpy(), "root": texts[_trees(linked)]})


def similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Link texts of this similarity or more: ``key``, ``class_id``, ``n_links``, one row per row of ``docs``.

    ``n_links`` counts the other rows whose text is similar, copies included. ``class_id`` is the
    smallest key among all rows connected by links. Rows with equal shingle sets are copies of each
    other; so are texts without words (NULL, empty or blank). A shorter text is one shingle. NULL
    keys are allowed, and a class of them only has the ``class_id`` NULL. Other columns are left out.
    """
    runs, near = runs_needed(similarity), similarity - MARGIN
    keyed = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    sketches = stored(keyed.mapInArrow(
        lambda batches: _sketch(batches, runs, shingle_words), "doc long, row long, whole long, marks binary, paths array<long>"), "sketches")
    texts = sketches.groupBy("whole").agg(
        F.min(F.struct("row", "marks", "paths")).alias("one"), F.count("*").alias("copies"), F.min("doc").alias("least"))
    texts = stored(texts.select(F.col("one.row").alias("text"), "one.marks", "one.paths", "whole", "copies", "least"), "texts")
    groups = components(candidate_edges(texts.where(F.size("paths") > 0), near))
    members = stored(groups.join(texts.select("text", "copies"), "text"), "groups")
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocked = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("text"), "blocks").cast("int"))
    bodies = keyed.select(F.col("row").alias("text"), F.col("text").alias("body"))
    bodies = marked(bodies, "text", members).where("marked")
    held = blocked.join(bodies, "text").select("text", "root", "copies", "blocks", "block", "body")
    held = held.mapInArrow(lambda batches: _sets(batches, shingle_words), "text long, root long, copies long, blocks int, block int, shingles binary")
    paired = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "text", "root", "copies", "block", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    checked = stored(paired.groupBy("root", "i", "j").applyInPandas(
        lambda rows: _verify(rows, similarity), "text long, links long, root long"), "links")
    discard(members)
    links = checked.groupBy("text").agg(F.sum("links").alias("links"))
    trees = components(stored(checked.where("root < text").select(F.col("root").alias("a"), F.col("text").alias("b")), "links-by-root"))
    unlinked = texts
    texts = texts.join(links, "text", "left").join(trees, "text", "left").withColumn("root", F.coalesce("root", "text"))
    linked = stored(texts.select("whole", "root", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked")
    discard(unlinked, checked)
    classes = linked.groupBy("root").agg(F.min("least").alias("class_id"))
    decided = linked.join(classes, "root").select("whole", "class_id", "n_links")
    return sketches.select("doc", "whole").join(decided, "whole").select(F.col("doc").alias(key), "class_id", "n_links")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest key; a NULL key comes last.

    Rows are told apart by a hash of all their columns, so keys may be NULL or repeated. Of rows that
    are equal in every column one is kept.
    """
    row = F.xxhash64(*docs.columns, *[F.col(name).isNull() for name in docs.columns])
    rows = docs.select(whole_row(docs).alias("doc"), row.alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    classes = similar_texts(rows, "row", "text").select("row", "class_id").distinct()
    order = F.struct(F.col("key").isNull().alias("none"), "key", "row")
    one = rows.groupBy("row").agg(F.min(order).alias("order"), F.count("*").alias("n")).join(classes, "row")
    first = one.groupBy("class_id").agg(F.min("order").alias("order")).select(F.col("order.row").alias("row"))
    # Most rows are the only one of their class. The others, and repeated ones, are listed and looked up.
    listed = one.select("row", "n").join(first.withColumn("first", F.lit(True)), "row", "left")
    listed = stored(listed.where("n > 1 or first is null").select("row", F.col("first").isNull().alias("goes")), "not-alone")
    told = marked(rows.select("doc", "row"), "row", listed)
    asked = told.where("marked").join(listed, "row", "left").where("goes is null or not goes").dropDuplicates(["row"])
    return told.where("not marked").select("doc.*").union(asked.select("doc.*"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies, and how many documents it is linked to."""
    return similar_texts(table(spark, tables_dir, "documents"))
