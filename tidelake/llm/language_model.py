"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the two words before, times that of the word
in its class. Frequent words have a class of their own; the others share classes by their ending.
The class given its context is a maximum-entropy model of three kinds of features: the class before
(bigram), the one before that (skip), and both together, hashed into a bounded number of weights.

Its gradient needs only counts of (class two before, class before, class), which one pass over the
corpus gathers from all training documents. Each training step then runs over blocks of these
counts in parallel. Words in a class are as frequent as in training, with one count added for each
and one for all unseen ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import mix64, stored, table

#: Classes of single frequent words, and classes shared by ending; one more is the text's border.
SINGLE, SHARED = 63, 64
CLASSES = SINGLE + SHARED + 1
BORDER = CLASSES - 1
#: Hashed weights for pairs of classes, per class before.
PAIR_WEIGHTS = 32
STEPS = 12
#: Most words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 200_000
#: Words a task counts before it hands the counts on.
COUNTED_WORDS = 400_000
#: What ends a text, counted as a token. No word holds a space.
END = b" "


def _tokens(text: bytes | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case; bytes are split at ASCII white space only."""
    return (text or b"").lower().split()


def _ending(word: bytes) -> int:
    return SINGLE + (word[-1] * 31 + (word[-2] if len(word) > 1 else 0) * 7 + len(word) // 6) % SHARED


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column(0):
            counts.update(_tokens(text.as_py()))
            counts[END] += 1
        if len(counts) > COUNTED_WORDS:
            yield flush()
    if counts:
        yield flush()


class Classes:
    """Class and held count of words; ``held`` has the frequent ones, most frequent first."""

    def __init__(self, held: list[tuple[bytes, int]]):
        singles = [word for word, _ in held if word != END][:SINGLE]
        own = {word: i for i, word in enumerate(singles)} | {END: BORDER}
        self.codes = {word: own.get(word, -1) if word in own else _ending(word) for word, _ in held}
        self.counts = dict(held)

    def of(self, words: list[bytes]) -> np.ndarray:
        codes = self.codes
        return np.fromiter((codes[w] if w in codes else _ending(w) for w in words), np.int64, len(words))


def _contexts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes one and two before each word of a text; the border stands before the first."""
    padded = np.concatenate([[BORDER, BORDER], codes])
    return padded[1:-1], padded[:-2]


def _pair(before: np.ndarray | int, skip: np.ndarray) -> np.ndarray:
    return (mix64(np.asarray(before * CLASSES + skip)) % np.uint64(PAIR_WEIGHTS)).astype(np.int64)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def _logits(before: int, near: np.ndarray, pairs: np.ndarray, skips: np.ndarray) -> np.ndarray:
    """Class scores for every class two before, given the class before."""
    return near + skips + pairs[_pair(before, np.arange(CLASSES))]


def _scaled_step(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """A gradient step (seen minus expected counts), scaled by the weight's own curvature."""
    return (seen - expected) / (np.maximum(seen, expected) + 1.0) / 2


def train_classes(transitions: DataFrame) -> np.ndarray:
    """Log probability of each class, by class before and class two before.

    ``transitions`` has one row per class before: ``before`` and ``counts``, the summed matrix of
    (class two before, class). In each step its rows' gradients are taken in parallel; weights for a
    class before are stepped where its counts are, those of the skip feature on their sum.
    """
    near = np.zeros((CLASSES, CLASSES))
    pairs = np.zeros((CLASSES, PAIR_WEIGHTS, CLASSES))
    skips = np.zeros((CLASSES, CLASSES))

    for step in range(STEPS):
        weights = near, pairs, skips

        def gradient(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            near, pairs, skips = weights
            totals, moves = np.zeros((2, CLASSES, CLASSES)), []
            for batch in batches:
                for before, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    seen = np.frombuffer(counts, np.int64).reshape(CLASSES, CLASSES).astype(float)
                    chance = np.exp(_log_softmax(_logits(before, near[before], pairs[before], skips)))
                    expected = chance * seen.sum(1, keepdims=True)
                    hashed, both = _pair(before, np.arange(CLASSES)), np.zeros((2, PAIR_WEIGHTS, CLASSES))
                    np.add.at(both[0], hashed, seen)
                    np.add.at(both[1], hashed, expected)
                    totals += seen, expected
                    moves.append((before, np.vstack([_scaled_step(seen.sum(0), expected.sum(0)), _scaled_step(*both)])))
            moves.append((-1, totals))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in moves]), pa.array([m.astype(np.float32).tobytes() for _, m in moves])], names=["before", "move"])

        near, pairs, totals = near.copy(), pairs.copy(), np.zeros((2, CLASSES, CLASSES))
        for before, move in transitions.mapInArrow(gradient, "before long, move binary").collect():
            values = np.frombuffer(move, np.float32).reshape(-1, CLASSES)
            if before < 0:
                totals += values.reshape(totals.shape)
            else:
                near[before] += values[0]
                pairs[before] += values[1:]
        skips = skips + _scaled_step(*totals)
    return np.stack([_log_softmax(_logits(b, near[b], pairs[b], skips)) for b in range(CLASSES)]).astype(np.float32)


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows that meet the SQL condition ``training``, and score every row.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (this model), both log10
    probabilities of the whole text. A NULL text is empty: it has only its end. Repeated rows are
    scored one by one, also under equal or NULL keys; with nothing to train on, all words are unseen.
    """
    body = F.col(text).cast("binary").alias("text")
    learned = docs.where(training).select(body)
    counted = learned.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counted, "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sizes = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).toLocalIterator()
    least, room = 100_001, HELD_WORDS
    for size in sizes:
        room -= size["count"]
        if room < 0:
            break
        least = size["n"]
    held = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(END)))
    context = docs.sparkSession.sparkContext
    known = context.broadcast([(bytes(w), n) for w, n in sorted(held.collect(), key=lambda row: (-row[1], row[0]))])

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, found = Classes(known.value), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            where = []
            for value in batch.column(0):
                codes = classes.of([*_tokens(value.as_py()), END])
                near, skip = _contexts(codes)
                where.append((near * CLASSES + skip) * CLASSES + codes)
            if where:
                at, n = np.unique(np.concatenate(where), return_counts=True)
                found[at] += n
        blocks = found.reshape(CLASSES, -1)
        for before in np.flatnonzero(blocks.any(1)):
            yield pa.RecordBatch.from_arrays([pa.array([before], pa.int64()), pa.array([blocks[before].tobytes()], pa.binary())], names=["before", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for before, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[before] = sums.get(before, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for before, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([before], pa.int64()), pa.array([counts.tobytes()], pa.binary())], names=["before", "counts"])

    shape = "before long, counts binary"
    parts = learned.mapInArrow(transitions, shape).repartition(8, "before")
    chances = context.broadcast(train_classes(stored(parts.mapInArrow(add_up, shape), "transitions")) / np.log(10))

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, sums = Classes(known.value), np.zeros(CLASSES, np.int64)
        for batch in batches:
            np.add.at(sums, classes.of(batch.column(0).to_pylist()), batch.column(1).to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sums)], names=["class", "n"])

    per_class = counts.mapInArrow(class_sizes, "class long, n long").groupBy("class").agg(F.sum("n")).collect()
    in_class = np.zeros(CLASSES)
    for code, n in per_class:
        in_class[code] = n
    in_class = np.log10(in_class + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, chance = Classes(known.value), chances.value
        logs = {word: np.log10(n + 1) for word, n in classes.counts.items()}
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                words = [*_tokens(value.as_py()), END]
                codes = classes.of(words)
                near, skip = _contexts(codes)
                seen = [logs[w] for w in words if w in logs]
                rare = [w for w in words if w not in logs] if len(seen) < len(words) else []
                rows.append((len(words), len(seen), float(np.sum(seen)), float(chance[near, skip, codes].sum() - in_class[codes].sum()), rare))
            columns = [batch.column(0), batch.column(1)] + [
                pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", key, "n_tokens", "n_held", "held", "context", "rare"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias(key), body)
    scored = stored(numbered.mapInArrow(
        score, f"row long, {key} long, n_tokens long, n_held long, held double, context double, rare array<binary>"), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    logs = F.col("held") + F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        key, "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        (logs + F.col("context")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score by a model of six sevenths of them; the others are held out."""
    fold = "crc32(cast(cast(doc_id as string) as binary)) % 7"
    scores = score_texts(table(spark, tables_dir, "documents"), f"not coalesce({fold} = 2, false)")
    return scores.withColumn("held_out", F.expr(f"coalesce({fold} = 2, false)")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
