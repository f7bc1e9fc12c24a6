"""Small helpers the corpus operators share."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import new_work_root
from tidelake.sources.fs import remove_tree

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed or return.
WORD = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    It cuts the lineage at files every executor can read, so a lost executor costs no rework, and
    gives the optimizer the table's true size, by which it decides on broadcast joins.
    """
    path = f"{new_work_root(df.sparkSession, label)}/table"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored_at[table] = path
    return table


#: Where the tables written by ``stored`` lie, while they are in use.
_stored_at: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, once nothing will read them again; others are left alone."""
    for table in tables:
        path = _stored_at.pop(table, None)
        if path:
            remove_tree(table.sparkSession, path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, out of the way of columns that are added beside them."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns])


#: Bits, as a power of two, of the largest bitmap that ``marked`` sends to all tasks (16 MB).
MAX_BITS = 27


def marked(rows: DataFrame, key: str, members: DataFrame, name: str = "marked") -> DataFrame:
    """Add ``name``: false for rows whose 64-bit hash ``key`` is surely none of ``members``' (a stored table).

    It tells by a bitmap, so that a join with a list of any length need only shuffle the rows it may
    concern. Of the others one in 32 is marked too, or more where the members outgrow the bitmap: only the
    join itself decides.
    """
    size = min(max((32 * members.count()).bit_length(), 15), MAX_BITS)
    place = F.pmod(F.col(key), F.lit(1 << size))
    bucket, at = F.shiftright(place, 15).alias("_bucket"), place.bitwiseAND(F.lit((1 << 15) - 1))
    bits = members.select(bucket, at.alias("_at")).groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("_bucket", bucket).join(F.broadcast(bits), "_bucket", "left")
    return held.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias(name))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit integers evenly over their range (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key's rows are split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        cut = int(np.searchsorted(keys.to_numpy(zero_copy_only=False), keys[-1].as_py()))
        if held and (cut or held[-1].column(key)[-1] != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def piece_checksums(rows: DataFrame, length: str) -> DataFrame:
    """``rows`` with their last column ``ids`` replaced by its ``length`` and ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    names = rows.columns[:-1]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(names))
            flat, sizes = ids.flatten().to_numpy().astype("<u4"), ids.value_lengths().to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                names=[*names, length, "ids_crc32"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(check, f"{kept}, {length} long, ids_crc32 long")
