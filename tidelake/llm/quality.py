"""Document quality rules, run as a short-circuit cascade ordered by what each rule earns.

Every rule is a built-in Spark expression. On a sample of the documents the cascade measures what
each rule costs and how many documents it rejects, and evaluates the rule with the most rejections
per second first: a document rejected by one rule never pays for the next. The order changes the
cost only, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import let, stored, table, whole_row

#: Fewest words of a document, and the largest percentage of them in repeated 5-word windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Documents on which the rules' costs and rejections are estimated.
SAMPLE_ROWS = 2000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(tokens: Column) -> Column:
    """How many words lie inside 5-word windows that occur twice or more."""
    hashes = F.transform(
        F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 4, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(tokens, i + k) for k in range(1, 5)]),
    )

    def covered(windows: Column) -> Column:
        # Sorted by hash, windows that are not unique have an equal neighbour.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda found: let(F.sort_array(F.transform(
            F.filter(found, lambda w, k: F.coalesce(F.get(found, k - 1)["h"] == w["h"], F.lit(False))
                     | F.coalesce(F.get(found, k + 1)["h"] == w["h"], F.lit(False))),
            lambda w: w["i"],
        )), spread))

    def spread(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(5), F.coalesce(F.get(starts, k + 1) - at, F.lit(5))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(hashes, lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules need; a NULL text counts as empty.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words inside
    5-word windows that occur twice or more in the text. Columns of these names are replaced.
    Windows are compared by a 64-bit hash. All work stays inside the row, so nothing is shuffled.

    The counts come out of a generator, which the optimizer never evaluates again for a later filter.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = F.split(F.regexp_replace(body, "^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$", ""), "[\\x20\\x09-\\x0D]+")
    counts = let(F.filter(split, lambda word: word != ""), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).cast("long").alias("n_repeat_words"),
    ))
    own = [c for c in docs.columns if c not in MEASURES]
    return docs.select(*own, F.inline(F.array(counts)))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rules(text: str = "text") -> dict[str, Column]:
    """The cascade's rules by name; each is true for a document to reject.

    They aim at pages that are no prose: symbol noise and tables, shouting, numbers without words,
    words of impossible length, and the same lines again and again.
    """
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": ~(F.col("word_chars") / F.col("n_words")).between(2, 15),
        "repeated_lines": 5 * F.col("n_dup_lines") > F.col("n_words"),
        "capitals": 10 * F.regexp_count(text, F.lit("\\p{Lu}")) > 4 * F.col("word_chars"),
        "digits": 2 * F.regexp_count(text, F.lit("\\p{N}")) > F.col("word_chars"),
    }


def cascade_order(measured: DataFrame, tests: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on ``measured`` (a small sample), best first.

    An empty sample keeps the given order.
    """
    def timed(column: Column) -> tuple[float, int]:
        best, hits = float("inf"), 0
        for _ in range(2):
            start = time.perf_counter()
            hits = measured.agg(F.count_if(column)).first()[0]
            best = min(best, time.perf_counter() - start)
        return best, hits

    idle, _ = timed(F.lit(True))
    gain = {}
    for name, column in tests.items():
        seconds, hits = timed(column)
        gain[name] = hits / max(seconds - idle, 1e-3)
    return sorted(tests, key=lambda name: -gain[name])


def apply_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every document and decide on it: adds the counts, ``base_failed`` and ``kept``.

    Rows are never removed here. A NULL or empty text fails the base rule; repeated rows are judged
    alike; other columns pass through.
    """
    tests = rules(text)
    sample = measure(docs.select(text).limit(SAMPLE_ROWS), text).where(~base_failed())
    verdict = F.lit(True)
    for name in reversed(cascade_order(stored(sample, "rule-sample"), tests)):
        verdict = F.when(F.coalesce(tests[name], F.lit(False)), F.lit(False)).otherwise(verdict)
    measured = measure(docs, text).withColumn("base_failed", base_failed())
    return measured.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(verdict))


def keep_good(docs: DataFrame) -> DataFrame:
    """Only the documents that pass every rule, with their own columns."""
    return apply_rules(docs.select(whole_row(docs).alias("doc"), "text")).where("kept").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    judged = apply_rules(table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
