"""Packing of tokenized documents into training sequences, by harmonic classes.

A document of more than 1/(k+1) and at most 1/k of a sequence belongs to class k, and k documents of a
class share one sequence. Tasks pack what they read on their own; nothing is shuffled. What k such
documents leave free is filled with documents cut to fit: those of the worst filled sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import piece_checksums, table
from tidelake.llm.word_ids import word_encoder

#: Tokens of a sequence, and sequences that a task lays out at a time.
CAPACITY, BLOCK_SEQUENCES = 4096, 1024
#: Sequences are numbered within a task, in the bits below its own number.
TASK_BITS = 33


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def lay_out(sizes: np.ndarray, capacity: int, last: bool) -> tuple[dict[str, np.ndarray], int]:
    """Where each part of documents of these sizes goes, and how many sequences that takes.

    The pieces have ``doc`` (place in ``sizes``), ``start`` in it, ``length``, ``sequence`` and ``offset``.
    All sequences are full. Tokens left over make up less than one: they are returned as pieces with
    sequence -1 or, when ``last``, fill sequences whose lengths are powers of two, which need no padding.
    """
    doc = np.arange(len(sizes))
    whole = sizes // capacity
    alone = np.repeat(doc, whole)
    out = [(alone, (np.arange(len(alone)) - np.repeat(_starts(whole), whole)) * capacity,
            np.full(len(alone), capacity), np.arange(len(alone)), np.zeros(len(alone), np.int64))]
    used, start = len(alone), whole * capacity
    rest = sizes - start
    doc = doc[rest > 0]

    # Classes: k documents each, as far as they go round.
    kind = capacity // rest[doc]
    doc = doc[np.argsort(kind, kind="stable")]
    kinds, counts = np.unique(kind, return_counts=True)
    place = np.arange(len(doc)) - np.repeat(_starts(counts), counts)
    per, groups = np.repeat(kinds, counts), counts // kinds
    group = np.repeat(_starts(groups), counts) + place // per
    grouped = place // per < np.repeat(groups, counts)
    fill = np.bincount(group[grouped], rest[doc[grouped]], int(groups.sum())).astype(np.int64)

    # The best filled groups stay; the others' documents fill their gaps.
    order = np.argsort(-fill, kind="stable")
    keep = np.cumsum(capacity - fill[order]) <= rest[doc].sum() - np.cumsum(fill[order])
    number = np.full(len(fill), -1)
    number[order[keep]] = used + np.arange(keep.sum())
    kept = grouped.copy()
    kept[grouped] = number[group[grouped]] >= 0
    stay, of = doc[kept], group[kept]
    if len(stay):
        first = np.concatenate([[True], of[1:] != of[:-1]])
        run = _starts(rest[stay])
        offset = run - np.repeat(run[first], np.diff(np.append(np.flatnonzero(first), len(stay))))
        out.append((stay, start[stay], rest[stay], number[of], offset))
    fill, used = fill[order[keep]], used + int(keep.sum())

    # Fillers end to end, cut where a gap or a sequence ends.
    filler = np.sort(doc[~kept])
    total, gaps = int(rest[filler].sum()), capacity - fill
    fresh, left = divmod(total - int(gaps.sum()), capacity)
    bits = [1 << b for b in range(left.bit_length()) if left >> b & 1] if last else [left][:left]
    room = np.concatenate([gaps, np.full(fresh, capacity), bits]).astype(np.int64)
    n_new = fresh + len(bits)
    target = np.concatenate([np.arange(used - len(gaps), used), used + np.arange(n_new)])
    if bits and not last:
        target[-1] = -1
    begin, ends = np.concatenate([fill, np.zeros(n_new, np.int64)]), np.cumsum(rest[filler])
    cuts = np.union1d(np.cumsum(room), ends).astype(np.int64)
    cuts = cuts[cuts > 0]
    at = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[:len(cuts)]
    who, where = np.searchsorted(ends, at, "right"), np.searchsorted(np.cumsum(room), at, "right")
    out.append((filler[who], start[filler[who]] + at - _starts(rest[filler])[who], cuts - at,
                target[where], begin[where] + at - _starts(room)[where]))
    names = ("doc", "start", "length", "sequence", "offset")
    pieces = {name: np.concatenate([part[i] for part in out]).astype(np.int64) for i, name in enumerate(names)}
    return pieces, used + fresh + (len(bits) if last else 0)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents' token ids, each with ``end_id`` behind it, into sequences of ``capacity``.

    One row per piece: ``key``, ``start`` (the document's ids before it), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids``. Pieces of a sequence follow each other without a gap, and a
    document longer than a sequence is cut. Sequences are full, except that what a task has left at its end
    fills a few whose lengths are powers of two. A NULL text is empty, keys may be NULL or repeated, and
    other columns are left out. A task holds about ``BLOCK_SEQUENCES`` sequences at a time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer), np.array([end_id], np.int32).tobytes()
        sequence = TaskContext.get().partitionId() << TASK_BITS
        # Held parts of documents: key, ids before the part, ids of the document, and the part's ids.
        held: list[tuple[int | None, int, int, bytes]] = []
        n_held = 0

        def lay(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held, n_held
            keys, before, totals, ids = zip(*held)
            flat = np.frombuffer(b"".join(ids), np.int32)
            sizes = np.array([len(i) // 4 for i in ids])
            pieces, n_sequences = lay_out(sizes, capacity, last)
            before, totals = np.array(before), np.array(totals)
            doc, start, length = pieces["doc"], pieces["start"], pieces["length"]
            keep = pieces["sequence"] < 0
            held = [(keys[d], int(before[d] + s), int(totals[d]), ids[d][4 * s:4 * (s + n)])
                    for d, s, n in zip(doc[keep].tolist(), start[keep].tolist(), length[keep].tolist())]
            n_held = int(length[keep].sum())
            order = np.lexsort((pieces["offset"], pieces["sequence"]))[int(keep.sum()):]
            doc, start, length = doc[order], start[order], length[order]
            source = np.repeat(_starts(sizes)[doc] + start - _starts(length), length)
            laid = flat[source + np.arange(len(source))]
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()).take(pa.array(doc)), pa.array(before[doc] + start), pa.array(totals[doc]),
                 pa.array(sequence + pieces["sequence"][order]), pa.array(pieces["offset"][order]),
                 pa.ListArray.from_arrays(ends, laid)],
                names=[key, "start", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += n_sequences

        for batch in batches:
            for part in (batch.slice(i, 250) for i in range(0, batch.num_rows, 250)):
                found = encode([t or "" for t in part.column(1).to_pylist()])
                held += [(k, 0, len(ids) // 4 + 1, ids + end) for k, ids in zip(part.column(0).to_pylist(), found)]
                n_held += sum(map(len, found)) // 4 + len(found)
                if n_held >= BLOCK_SEQUENCES * capacity:
                    yield from lay(last=False)
        if held:
            yield from lay(last=True)

    schema = f"`{key}` long, start long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(pack, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the parts of all documents lie in packed sequences, with a checksum of each part's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_checksums(pack_documents(table(spark, tables_dir, "documents"), tokenizer, end_id=2), "length")
