"""Packed sequences hold every token once. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from tidelake.llm.packing import lay_out, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(40))
def test_layout_is_full_and_whole(seed):
    random = np.random.default_rng(seed)
    capacity = int(random.choice([8, 100, 4096]))
    sizes = random.integers(1, [capacity // 3 + 2, capacity + 1, 4 * capacity][seed % 3], 50)
    pieces, n_sequences = lay_out(sizes, capacity, last=True)
    seen, sequences = np.zeros(sizes.sum(), int), defaultdict(list)
    for doc, start, length, sequence, offset in zip(*(pieces[k].tolist() for k in ("doc", "start", "length", "sequence", "offset"))):
        first = sizes[:doc].sum() + start
        seen[first:first + length] += 1
        sequences[sequence].append((offset, length))
    assert (seen == 1).all() and set(sequences) == set(range(n_sequences))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0


def test_most_documents_stay_whole():
    sizes = np.random.default_rng(1).lognormal(6, 1, 9000).astype(int) + 1
    pieces, _ = lay_out(sizes, 4096, last=True)
    cut = (np.bincount(pieces["doc"])[sizes <= 4096] > 1).mean()
    assert cut < 0.1


def test_sequences_give_back_all_documents(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " \n", "it's one, TWO & three...", "wörd Ünd ß 12 x'y", "mot " * 9000, *[f"text {i} of a few words" * (i % 7) for i in range(300)]]
    rows = [(None if i == 3 else i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = pack_documents(docs, TOKENIZER, end_id=2, capacity=512).collect()
    tokenizer, parts = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for piece in found:
        parts[piece.doc_id].append((piece.start, piece.ids, piece.doc_tokens))
    for key, text, _ in rows:
        ids = [i for _, part, _ in sorted(parts[key]) for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {total for *_, total in parts[key]} == {len(ids)}
    assert len({(p.sequence_id, p.offset) for p in found}) == len(found)
    assert pack_documents(docs.limit(0), TOKENIZER, end_id=2).count() == 0
