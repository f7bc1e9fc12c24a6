"""Whitening of embeddings: principal components of all vectors, each scaled to variance one.

The covariance is summed up by all tasks from centred vectors. Only it, a matrix of the vectors' dimensions,
reaches the driver, which finds the leading components: Householder reflections make the matrix
tridiagonal, Sturm counts bisect its largest eigenvalues, and inverse iteration finds their vectors, with
those of close eigenvalues kept orthogonal. The components are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import stored, table

#: Components kept, and the integer grid that vectors are put on.
COMPONENTS, SCALE, OFFSET = 8, 1024, 100_000
#: Eigenvalues closer than this share of the largest have their vectors made orthogonal to each other.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, and the unit vectors reflected along."""
    rest, mirrors = np.array(matrix, float), []
    side = np.zeros(max(len(rest) - 1, 0))
    for i in range(len(rest) - 2):
        mirror = rest[i + 1:, i].copy()
        side[i] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= side[i]
        mirror /= np.linalg.norm(mirror) or 1.0
        block = rest[i + 1:, i + 1:]
        image = block @ mirror
        image -= (mirror @ image) * mirror
        block -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        mirrors.append(mirror)
    if len(side):
        side[-1] = rest[-1, -2]
    return np.diag(rest).copy(), side, mirrors


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each bisected by Sturm counts."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    size = float((np.abs(diagonal) + reach).max()) or 1.0
    low, high = np.full(count, (diagonal - reach).min() - 1e-15 * size), np.full(count, (diagonal + reach).max() + 1e-15 * size)
    # This many eigenvalues are smaller than the one looked for.
    below, squares, tiny = len(diagonal) - 1 - np.arange(count), np.append(0, side) ** 2, 1e-300 + 1e-30 * size
    while True:
        middle = (low + high) / 2
        open_ = (high - low > 2e-16 * np.abs(middle) + 1e-18 * size) & (middle > low) & (middle < high)
        if not open_.any():
            return middle
        pivot, smaller = np.ones(count), np.zeros(count, int)
        for value, square in zip(diagonal, squares):
            pivot = value - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            smaller += pivot < 0
        low, high = np.where(smaller <= below, middle, low), np.where(smaller > below, middle, high)


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a shifted tridiagonal system by elimination, exchanging rows where that is steadier."""
    main, x = (diagonal - shift).tolist(), right.tolist()
    upper, far, n = [*side.tolist(), 0.0], [0.0] * len(x), len(x)
    for i, under in enumerate(side.tolist()):
        if abs(main[i]) < abs(under):
            share = main[i] / under
            main[i], main[i + 1], upper[i] = under, upper[i] - share * main[i + 1], main[i + 1]
            far[i], upper[i + 1] = upper[i + 1], -share * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - share * x[i + 1]
        else:
            main[i] = main[i] or tiny
            share = under / main[i]
            main[i + 1] -= share * upper[i]
            x[i + 1] -= share * x[i]
    for i in reversed(range(n)):
        if i + 1 < n:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= far[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > tiny else tiny
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, side, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, min(count, len(diagonal)))
    size, random = max(np.abs(diagonal).max(), np.abs(side).max(initial=0)) or 1.0, np.random.default_rng(7)
    vectors, group = np.zeros((len(diagonal), len(values))), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * size:
            group = i
        close, vector = vectors[:, group:i], random.standard_normal(len(diagonal))
        for _ in range(5):
            vector = _solve(diagonal, side, value, vector, 1e-16 * size)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    for i, mirror in reversed(list(enumerate(mirrors))):
        vectors[i + 1:] -= 2 * np.outer(mirror, mirror @ vectors[i + 1:])
    return values, vectors


def on_grid(vector: Column | str, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """A vector as whole numbers, ``floor(scale * entry) + offset``; NULL if an entry is NULL or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale) + offset))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _covariance(grid: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors ``x`` around ``mean``: each task adds up its products, Spark the tasks'."""
    upper = np.triu_indices(len(mean))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _rows(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "v"])

    sums = grid.select("x").mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros((len(mean), len(mean)))
    out[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["v"].to_numpy() / n
    return out + np.triu(out, 1).T


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding",
    scale: int = SCALE, offset: int = OFFSET,
) -> DataFrame:
    """Each vector's leading principal components, scaled to variance one.

    Vectors are put on an integer grid first (``on_grid``), so sums and means are exact whatever the order of
    the rows. NULL and empty vectors, those with a NULL or non-finite entry, and those of another length than
    most take no part; all others do, repeated rows included. One row per vector: ``key``, ``n`` (vectors that
    take part), ``deviation`` (exact sum of ``(n * x - sums) ** 2`` over dimensions), ``whitened`` (one number
    per component), and the same in every row: ``explained`` (each component's share of all variance) and
    ``identity_error`` (largest difference of the covariance of ``whitened`` from the identity). Components
    are ordered by falling variance; those without any are left out. Without variance there are no rows.
    """
    grid = vectors.select(F.col(key).cast("long").alias(key), on_grid(vector, scale, offset).alias("x")).where("size(x) > 0")
    sums = grid.select(F.size("x").alias("d"), F.posexplode("x")).groupBy("d", "pos").agg(
        F.count("*").alias("n"), F.sum("col").alias("s")).collect()
    schema = (f"`{key}` long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
              "identity_error double")
    empty = vectors.sparkSession.createDataFrame([], schema)
    if not sums:
        return empty
    n, dims = max((row.n, -row.d) for row in sums)
    exact = [row.s for row in sorted(sums, key=lambda row: row.pos) if row.d == -dims]
    grid, mean = grid.where(F.size("x") == -dims), np.array([s / n for s in exact])
    covariance = _covariance(grid, mean, n)
    values, axes = leading_components(covariance, components)
    spread = np.trace(covariance)
    seen = (values > 1e-13 * spread) & (spread > 0)
    if not seen.any():
        return empty
    model = vectors.sparkSession.sparkContext.broadcast((exact, mean, axes[:, seen] / np.sqrt(values[seen])))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, centre, turn = model.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            # Python's integers where the squares may pass 64 bits.
            wide = len(centre) * (n * int(np.abs(x).max()) + max(map(abs, totals))) ** 2 >= 2**63
            apart = x.astype(object if wide else np.int64) * n - np.array(totals, object if wide else np.int64)
            white = (x - centre) @ turn
            ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(d) for d in (apart * apart).sum(1)], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, white.ravel())], names=[key, "deviation", "whitened"])

    white = stored(grid.mapInArrow(project, f"`{key}` long, deviation decimal(38,0), whitened array<double>"), "whitened")
    kept = range(int(seen.sum()))
    errors = [F.abs(F.covar_pop(F.get("whitened", i), F.get("whitened", j)) - int(i == j)) for i in kept for j in kept[i:]]
    error = max(white.agg(*errors).first())
    explained = F.array(*[F.lit(float(value)) for value in values[seen] / spread])
    return white.select(key, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight whitened components of every embedding, one row each."""
    white = whiten(table(spark, tables_dir, "embeddings"))
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", both).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
