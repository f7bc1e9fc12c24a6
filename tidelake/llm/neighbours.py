"""Approximate nearest neighbours by shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.common import mix64, stored, table

#: Curves, projected dimensions of each, and bits per dimension.
CURVES, DIMS, BITS = 8, 8, 6
#: Share of a curve, on both sides together, that a query is compared with. Vectors without any
#: low-dimensional structure need this much for 9 of 10 true neighbours; clustered ones far less.
WINDOW = 0.25
#: Rows from which the projections' ranges and the cells' borders are fitted, and rows of a cell.
FIT_ROWS, CELL_ROWS = 20_000, 2_000
#: A query meets at least this many times the points it needs on each side, or all there are.
SPARE = 4


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (one per row), each below ``2**bits``.

    Works down the bits from the top: the sub-cube a point lies in tells how the curve is turned
    inside it (exchange of axes, or inversion); the turned coordinates' Gray code is the position.
    """
    axes = [cells[:, i].astype(np.uint64) for i in range(cells.shape[1])]
    one, zero = np.uint64(1), np.uint64(0)
    for bit in range(bits - 1, 0, -1):
        low = (one << np.uint64(bit)) - one
        for i, axis in enumerate(axes):
            inside = (axis >> np.uint64(bit)) & one == one
            swap = np.where(inside, zero, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(inside, low, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, (one << np.uint64(bit)) - one, zero)
    keys = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << one) | (((axis ^ flip) >> np.uint64(bit)) & one)
    return keys


class Curves:
    """Random projections with shifted grids, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, n_cells: int, seed: int = 5):
        random = np.random.default_rng(seed)
        dims = min(DIMS, sample.shape[1])
        self.turns = [np.linalg.qr(random.standard_normal((sample.shape[1], dims)))[0] for _ in range(CURVES)]
        spans = [(sample @ turn).min(0) for turn in self.turns], [(sample @ turn).max(0) for turn in self.turns]
        self.low, self.width = spans[0], [np.maximum(b - a, 1e-12) for a, b in zip(*spans)]
        self.shifts = random.random((CURVES, dims)) * 0.25
        ties, cuts = mix64(np.arange(len(sample))), np.arange(1, n_cells) * len(sample) // n_cells
        self.borders = [np.sort(self.keys(sample, ties, c))[cuts] for c in range(CURVES)]

    def keys(self, vectors: np.ndarray, ties: np.ndarray, curve: int) -> np.ndarray:
        """Curve positions; equal positions are spread by ``ties``, so no cell overflows with them."""
        unit = (vectors @ self.turns[curve] - self.low[curve]) / self.width[curve] * 0.75 + self.shifts[curve]
        grid = np.clip(unit * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint64)
        return (hilbert_keys(grid) << np.uint64(10)) | (ties >> np.uint64(54))

    def cells(self, vectors: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.borders[curve], self.keys(vectors, mix64(ids), curve))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, best first, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def nearest(
    vectors: DataFrame, is_query: str, k: int = 20, key: str = "vec_id", vector: str = "embedding", window: float = WINDOW
) -> DataFrame:
    """The ``k`` nearest found for each query row: ``query_id``, ``rank``, the neighbour's ``key``, ``score``.

    Nearness is the inner product in double precision, ties go to the smaller key. ``is_query`` is
    an SQL condition on the rows; candidates are all other rows. Vectors that are NULL, zero, of
    another length than most, or hold a NULL or non-finite component take no part; nor do rows with
    a NULL key. Repeated rows count once. With fewer than ``k`` candidates all are returned.

    Equal vectors are one point with its ``k + 1`` smallest keys: no query can need more of them, and a
    vector that a third of all rows share is searched once. Each point lies in one cell of every curve,
    and an asking point visits the cells around its own. Each visit gives the cell's best; a point's
    visits are merged, and every query takes them without itself.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(F.col(key).isNotNull() & fine & F.exists(numbers, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("_id"), F.expr(is_query).alias("_asks"), numbers.alias("_v")
    ).dropDuplicates(["_id"])
    clean = stored(clean, "vectors")
    found = clean.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = f"query_id long, rank int, {key} long, score double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    clean = clean.where(F.size("_v") == found["n"])
    queries = clean.where("_asks").select("_v", F.col("_id").alias("query_id"))
    first = F.row_number().over(Window.partitionBy("_v").orderBy("_id"))
    points = clean.withColumn("_n", first).where(F.col("_n") <= k + 1).groupBy("_v").agg(F.sort_array(F.collect_list("_id")).alias("_ids"))
    asking = queries.select("_v", F.lit(True).alias("_asks")).distinct()
    points = stored(points.join(asking, "_v", "left").withColumn("_id", F.col("_ids")[0]), "points")
    sample = np.array([r[0] for r in points.orderBy(F.xxhash64("_id")).select("_v").limit(FIT_ROWS).collect()])
    n_points = max(points.count(), 1)
    n_cells = max(16, -(-n_points // CELL_ROWS))
    share = max(window / 2, SPARE * (k + 1) / n_points)
    curves, reach = Curves(sample, n_cells), min(int(np.ceil(share * n_cells)), n_cells - 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            points, ids = np.stack(rows["_v"]), rows["_id"].to_numpy()
            packed = pd.Series([v.tobytes() for v in points])
            asks = rows["_asks"].notna().to_numpy()
            for curve in range(CURVES):
                cells = curves.cells(points, ids, curve)
                yield pd.DataFrame({"_cell": curve * n_cells + cells, "_id": ids, "_ids": rows["_ids"], "_v": packed})
                for step in range(-reach, reach + 1):
                    near = asks & (cells + step >= 0) & (cells + step < n_cells)
                    yield pd.DataFrame({"_cell": curve * n_cells + cells[near] + step, "_id": ids[near],
                                        "_ids": None, "_v": packed[near].to_numpy()})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["_ids"].isna().to_numpy()
        points, ids = np.stack([np.frombuffer(v) for v in rows["_v"]]), rows["_id"].to_numpy()
        queries, there, theirs = points[asks], points[~asks], rows["_ids"][~asks].to_list()
        if not len(there):
            return pd.DataFrame([], columns=["_id", "ids", "scores"])
        out, longest = [], np.linalg.norm(there, axis=1).max()
        for at in range(0, len(queries), 256):
            block = queries[at:at + 256]
            scores = block @ there.T
            last = np.partition(scores, max(len(there) - k - 1, 0), axis=1)[:, max(len(there) - k - 1, 0)]
            # A product of matrices rounds by place. What it finds is scored again, row by row.
            least = last - 1e-12 * longest * np.linalg.norm(block, axis=1)
            for query, own, row, limit in zip(ids[asks][at:at + 256], block, scores, least):
                near = np.flatnonzero(row >= limit)
                exact = np.repeat((there[near] * own).sum(1), [len(theirs[i]) for i in near])
                copies = np.concatenate([theirs[i] for i in near])
                best = _best(exact, copies, k + 1)
                out.append((query, copies[best], exact[best]))
        return pd.DataFrame(out, columns=["_id", "ids", "scores"])

    visits = points.mapInPandas(place, "_cell long, _id long, _ids array<long>, _v binary")
    tops = visits.groupBy("_cell").applyInPandas(search, "_id long, ids array<long>, scores array<double>")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(np.concatenate(rows["ids"].to_list()), return_index=True)
        scores = np.concatenate(rows["scores"].to_list())[at]
        best = _best(scores, ids, k + 1)
        return pd.DataFrame({"_id": rows["_id"].iloc[0], "ids": [ids[best]], "scores": [scores[best]]})

    merged = tops.groupBy("_id").applyInPandas(merge, "_id long, ids array<long>, scores array<double>")
    own = queries.join(points.where("_asks").select("_v", "_id"), "_v").select("query_id", "_id").join(merged, "_id")
    others = F.filter(F.arrays_zip("ids", "scores"), lambda near: near["ids"] != F.col("query_id"))
    return own.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.ids").alias(key), F.col("near.scores").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest(table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
