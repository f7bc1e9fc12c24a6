"""Token ids in ORC files: range-partitioned by document id, with row indexes and Bloom filters."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.common import piece_checksums, stored, table
from tidelake.llm.word_ids import word_encoder
from tidelake.session import new_work_root

#: Rows of one output file.
FILE_ROWS = 8_000


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids per document in ascending ``key`` order: ``shard``, ``key``, ``at``, ``ids``.

    ``ids`` are the text's ids and ``end_id``; ``at`` counts the ids before it in its shard. Shards
    are ranges of the key, in order. A NULL text is empty, a NULL key comes first, rows with equal
    keys stay in one shard in text order; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, at = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.int32).tobytes()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = encoder([t or "" for t in part.column(1).to_pylist()])
                sizes = np.fromiter((len(ids) // 4 + 1 for ids in found), np.int64, len(found))
                ends = np.cumsum(sizes)
                flat = np.frombuffer(b"".join(ids + end for ids in found), np.int32)
                ids = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), flat)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), shard, np.int32)), part.column(0), pa.array(at + ends - sizes), ids],
                    names=["shard", key, "at", "ids"])
                at += int(ends[-1])

    rows = docs.select(F.col(key).cast("long").alias(key), text)
    files = max(1, -(-rows.select(key).count() // FILE_ROWS))
    ranged = rows.repartitionByRange(files, F.col(key).asc_nulls_first())
    ordered = ranged.sortWithinPartitions(F.col(key).asc_nulls_first(), text)
    return ordered.mapInArrow(encode, f"shard int, {key} long, at long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Write the encoded documents as ORC under ``path``, which must not exist.

    ORC run-length encodes the integer columns and keeps a row index; with ascending keys its
    ranges prune stripes, and a Bloom filter on ``key`` skips row groups in a lookup. Stripes are
    read in parallel.
    """
    encoded = encode_documents(docs, tokenizer, end_id, key)
    options = {"orc.bloom.filter.columns": key, "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000"}
    encoded.write.options(**options).option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of token files: ``key``, ``start`` (ids of all documents before it), ``ids``."""
    files = spark.read.schema(f"shard int, {key} long, at long, ids array<int>").orc(path)
    sizes = files.groupBy("shard").agg(F.max(F.col("at") + F.size("ids")).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(sizes.select("shard", F.coalesce(before, F.lit(0)).alias("_before")), "token-shards")
    return files.join(starts, "shard").select(key, (F.col("_before") + F.col("at")).alias("start"), "ids")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids, read the files back, and digest what they hold."""
    path = f"{new_work_root(spark, 'tokens')}/orc"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer, end_id=1)
    return piece_checksums(read_token_files(spark, path), "n_tokens")
