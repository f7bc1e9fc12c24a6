"""Mixing sources to target weights: capped water-filling, then whole and fractional repetitions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.common import stored, table, whole_row, words

#: Weights of the sources in code point order, repeating, and the most often a source may be taken.
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
#: Rows of a source that are dealt with together where its last, partial repetition ends.
CUT_ROWS = 1000


def fill_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``), one row per source.

    The targets share the sum of all sizes by weight. A source whose share passes ``max_epochs``
    times its size stops there, and the rest is shared again by weight until no source is above.
    That end state has one water level: the target is ``min(cap, level * weight)``. With sources
    ordered by the level at which they fill up, running sums give the level without a loop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sources.withColumn("_weight", weight).withColumn("_cap", max_epochs * F.col("source_size"))
    ranked = ranked.withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(after)
    ranked = ranked.withColumn("_level", level)
    reached = F.when(F.col("_level") <= F.col("_full_at") * (1 + 1e-12), F.struct("_full_at", "_level"))
    return ranked.withColumn(
        "target", F.least("_cap", F.min(reached).over(everything)["_level"] * F.col("_weight"))
    ).drop("_weight", "_cap", "_full_at", "_level")


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Take rows in drawn order if they fit into the words still to take; at the end one row more
    if it leaves the source nearer to its target."""
    rows = rows.sort_values("_draw")
    left, taken = float(rows["_left"].iloc[0]), []
    for size in rows["_size"]:
        taken.append(size <= left)
        left -= size if taken[-1] else 0
    spare = rows.loc[[not t for t in taken], "_size"]
    if len(spare) and spare.min() < 2 * left:
        taken[rows.index.get_loc(spare.idxmin())] = True
    return rows.loc[taken, ["_key", "_draw"]]


def mix(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    seed: int = 7,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Decide how often the mix takes each document; adds ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` is the number of words (0 for NULL) and ``taken`` the words the mix takes, a whole
    multiple of it. Every document of a source is taken as many whole times as fit its target; the
    fraction left over goes to documents in an order drawn from ``seed``, ``key`` and the text, so
    reruns agree. A source ends at most one short document away from its target. Rows equal in key
    and text are drawn alike. NULL is a source of its own; other columns pass through.

    A source of any size is cut into slices of about ``CUT_ROWS`` rows by draw. Sums over slices
    show in which slice the fraction ends, and only that slice is looked at row by row.
    """
    size = F.size(words(F.col(text))).cast("long")
    draw = F.xxhash64(F.lit(seed), key, text)
    own: dict[str, Column] = {"_key": F.xxhash64(F.lit("source"), source), "_size": size, "_draw": draw}
    sizes = stored(docs.select(F.col(source).alias("source"), *[c.alias(n) for n, c in own.items()]), "sizes")
    totals = sizes.groupBy("source", "_key").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_rows"))
    plan = fill_targets(totals, weights, max_epochs)
    times = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("long")
    plan = plan.withColumn("_times", times).withColumns({
        "_need": F.greatest(F.col("target") - F.col("_times") * F.col("source_size"), F.lit(0.0)),
        "_slices": F.ceil(F.col("_rows") / CUT_ROWS),
    })
    plan = stored(plan.drop("source", "_rows"), "mix-plan")
    # The draw's place in its range, in slices.
    slice_of = F.floor((F.col("_draw") / F.lit(2.0**64) + 0.5) * F.col("_slices")).cast("long")
    sliced = sizes.drop("source").join(plan, "_key").withColumn("_slice", slice_of)
    sums = sliced.groupBy("_key", "_slice", "_need").agg(F.sum("_size").alias("_sum"))
    upto = F.sum("_sum").over(Window.partitionBy("_key").orderBy("_slice"))
    cuts = (
        sums.withColumn("_upto", upto).where("_upto > _need")
        .groupBy("_key").agg(F.min_by(F.struct("_slice", (F.col("_need") - F.col("_upto") + F.col("_sum")).alias("_left")), "_slice").alias("_cut"))
        .select("_key", F.col("_cut._slice").alias("_cut"), "_cut._left")
    )
    plan = stored(plan.join(cuts, "_key", "left"), "mix-cuts")
    last = sizes.drop("source").join(plan, "_key").where(slice_of == F.col("_cut"))
    fitted = (
        last.groupBy("_key", "_draw", "_left").agg(F.sum("_size").alias("_size"))
        .groupBy("_key").applyInPandas(_fit, "_key long, _draw long")
    )
    fitted = stored(fitted.withColumn("_fits", F.lit(True)), "mix-fits")
    out = docs.withColumns(own).join(plan, "_key", "left").join(fitted, ["_key", "_draw"], "left")
    once_more = F.coalesce((slice_of < F.col("_cut")) | F.col("_fits"), F.lit(False)).cast("long")
    return out.withColumns({
        "size": F.col("_size"),
        "taken": F.col("_size") * (F.col("_times") + once_more),
        "_repeats": F.col("_times") + once_more,
    }).select(*[c for c in docs.columns if c not in ("size", "source_size", "target", "taken")],
              "size", "source_size", "target", "taken", "_repeats")


def repeat_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    rows = docs.select(whole_row(docs).alias("doc"), "doc_id", "source", "text")
    taken = mix(rows).withColumn("_each", F.explode(F.expr("array_repeat(0, cast(_repeats as int))")))
    return taken.select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    return mix(table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
