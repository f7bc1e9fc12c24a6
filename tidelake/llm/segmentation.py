"""SentencePiece encoding with distinct sampled segmentations, and decoding.

The lattice of a text holds every way to write its words in pieces of the vocabulary: an arc for each
piece that matches at a character. Characters outside the vocabulary stay bytes. A path's weight is the product of its pieces' weights, which fall
with their rank. Each text gets ``k`` different paths, drawn without replacement by Gumbel top-k:
paths rank by log probability plus Gumbel noise. The noise is never drawn for all paths. An A* search
over sets of paths (all that agree with a found path up to some piece and differ there) gives each
set the noise of its best member, and opens only the best set.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import mix64, table

#: Arcs of known words that a worker keeps (28 bytes each) before it starts afresh.
KNOWN_ARCS = 6_000_000
#: Bytes of text that are sampled together; arrays of this length stay in a processor's cache.
TOGETHER = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Symbols are characters, and from here on the pieces that stand for a byte.
_BYTES, _SPACE = 0x110000, ord("\u2581")

_models: dict[tuple[str, float], Lattice] = {}


class Arcs:
    """Pieces between the characters of words. A state, which is a character, goes by its first arc's number.

    Arcs that leave one state lie together, the longest piece first, since it is most often the likeliest.
    """

    #: First arc of the same state; state after the piece, or -1 at the end of a word; the piece; log
    #: chance given that a path reaches the state; chance of this arc and those before it, 2 for the last one.
    KINDS = {"starts": np.int32, "ends": np.int32, "pieces": np.int32, "logs": float, "upto": float}

    def __init__(self):
        self.size = 0
        for name, kind in self.KINDS.items():
            setattr(self, name, np.empty(0, kind))

    def add(self, **columns: np.ndarray) -> None:
        size = self.size + len(columns["starts"])
        for name, column in columns.items():
            held = getattr(self, name)
            if size > len(held):
                held = np.concatenate([held[:self.size], np.empty(size, held.dtype)])
                setattr(self, name, held)
            held[self.size:size] = column
        self.size = size

    def walk(self, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random arcs from each state to the end of its word, one word after the other, and each word's number of arcs."""
        owner, steps, sizes = np.arange(len(states)), [], np.zeros(len(states), np.int64)
        while len(owner):
            seeds = seeds + _ODD
            chance = (mix64(seeds) >> np.uint64(11)) * 2.0**-53
            arc = states.copy()
            late = np.flatnonzero(chance >= self.upto[arc])
            while len(late):
                arc[late] += 1
                late = late[chance[late] >= self.upto[arc[late]]]
            steps.append((owner, arc))
            sizes[owner] += 1
            states = self.ends[arc]
            more = np.flatnonzero(states >= 0)
            owner, states, seeds = owner[more], states[more], seeds[more]
        place, found = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.int64)
        for i, (owner, arc) in enumerate(steps):
            found[place[owner] + i] = arc
        return found, sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and sizes, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _chunks(text: str) -> list[str]:
    """The text cut before spaces and line ends, where no piece reaches across; whole if spaces lie at its ends or together."""
    cut = text.replace("\n", " \n")
    return [text] if not text or "  " in cut or cut[0] == " " or cut[-1] == " " else cut.split(" ")


class Lattice:
    """A SentencePiece model's pieces, and the lattices of the words met so far over them."""

    def __init__(self, model: str, sharpness: float):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        size = self.model.get_piece_size()
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        symbols = [[_BYTES + i] if special[i] else [ord(c) for c in self.model.id_to_piece(i)] for i in range(size)]
        self.weights = np.array([0.0 if special[i] else -sharpness * np.log(2.0 - self.model.get_score(i)) for i in range(size)])
        self.longest = max(map(len, symbols))
        #: Whether a character is a piece by itself.
        self.single = np.zeros(_BYTES, bool)
        self.single[[own[0] for own in symbols if len(own) == 1 and own[0] < _BYTES]] = True
        #: First states of the words in each chunk met so far.
        self.known: dict[str, bytes] = {}
        self.arcs = Arcs()
        # Every beginning of a piece by its hash, with the piece that ends there or -1.
        begun: dict[int, int] = {}
        for piece, own in enumerate(symbols):
            code = 0
            for symbol in own:
                code = (code * int(_ODD) + symbol + 1) % 2**64
                begun.setdefault(code, -1)
            begun[code] = piece
        self.codes = np.array(sorted(begun), np.uint64)
        self.ending = np.array([begun[code] for code in sorted(begun)])

    def words_of(self, texts: list[str]) -> list[np.ndarray]:
        """The first states of each text's words. They hold until the next call."""
        chunks = [_chunks(text) for text in texts]
        new = set().union(*chunks).difference(self.known)
        if new and self.arcs.size > KNOWN_ARCS:
            self.known, self.arcs.size = {}, 0
            new = set().union(*chunks)
        if new:
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in chunks]

    def _spelt(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of some characters, and their number for each: those without a piece become their UTF-8 bytes."""
        sizes = np.where(self.single[letters], 1, 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000))
        symbols = np.repeat(letters, sizes)
        odd = np.flatnonzero(~self.single[symbols])
        code, size, place = symbols[odd], np.repeat(sizes, sizes)[odd], _ranges(np.zeros(len(sizes), np.int64), sizes)[odd]
        part = code >> 6 * (size - 1 - place)
        byte = np.where(size == 1, code, np.where(place == 0, 0xF00 >> size & 0xFF | part, 0x80 | part & 0x3F))
        symbols[odd] = _BYTES + self.model.piece_to_id("<0x00>") + byte
        return symbols, sizes

    def _learn(self, chunks: list[str]) -> None:
        """Add the lattices of all words in some chunks."""
        written = self.model.normalize(chunks)
        letters = np.frombuffer("".join(written).encode("utf-32-le"), np.uint32).astype(np.int64)
        cuts = np.cumsum([0, *map(len, written)])
        # The model puts a space before each chunk; before a line end there is none in the text.
        kept = np.ones(len(letters), bool)
        kept[[start for start, chunk in zip(cuts.tolist(), chunks) if chunk[:1] == "\n" and " " not in chunk]] = False
        letters, cuts = letters[kept], np.concatenate([[0], np.cumsum(kept)])[cuts]
        symbols, sizes = self._spelt(letters)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[cuts]
        if not len(symbols):
            self.known.update((chunk, b"") for chunk in chunks)
            return
        before = np.concatenate([[0], symbols[:-1]])
        border = (symbols == _SPACE) & (before != _SPACE) | (symbols >= _BYTES) | (before >= _BYTES)
        border[cuts[cuts < len(symbols)]] = True
        begin = np.flatnonzero(border)
        length = np.diff(np.append(begin, len(symbols)))
        # Characters are numbered by those left in their word, so that sums run from its end.
        left = np.repeat(np.cumsum(length), length) - np.arange(len(symbols))
        order = np.argsort(left, kind="stable")
        state = np.empty(len(symbols), np.int64)
        state[order] = np.arange(len(symbols))
        at, code, found = np.arange(len(symbols)), np.zeros(len(symbols), np.uint64), []
        for size in range(1, self.longest + 1):
            inside = left[at] >= size
            at = at[inside]
            code = code[inside] * _ODD + (symbols[at + size - 1] + 1).astype(np.uint64)
            near = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            same = self.codes[near] == code
            at, code, piece = at[same], code[same], self.ending[near[same]]
            whole = piece >= 0
            start = at[whole]
            end = np.where(left[start] == size, -1, state[np.minimum(start + size, len(symbols) - 1)])
            found.append((state[start], end, piece[whole]))
        starts, ends, pieces = (np.concatenate(part) for part in zip(*found[::-1]))
        sort = np.argsort(starts, kind="stable")
        starts, ends, pieces = starts[sort], ends[sort], pieces[sort]
        sums, tail = self.weights[pieces], np.full(len(symbols) + 1, -np.inf)
        tail[-1] = 0.0
        levels = np.searchsorted(left[order][starts], np.arange(1, int(left.max()) + 2))
        for a, b in zip(levels[:-1], levels[1:]):
            if a < b:
                sums[a:b] += tail[ends[a:b]]
                heads = np.flatnonzero(np.diff(starts[a:b], prepend=-1))
                tail[starts[a:b][heads]] = np.logaddexp.reduceat(sums[a:b], heads)
        alive = np.flatnonzero(sums > -np.inf)
        starts, ends, pieces, logs = starts[alive], ends[alive], pieces[alive], sums[alive] - tail[starts[alive]]
        heads = np.flatnonzero(np.diff(starts, prepend=-1))
        counts, chances = np.diff(np.append(heads, len(starts))), np.exp(logs)
        sums = np.cumsum(chances)
        sums -= np.repeat(sums[heads] - chances[heads], counts)
        sums[heads + counts - 1] = 2.0
        number = np.full(len(symbols) + 1, -1)
        number[starts[heads]] = heads + self.arcs.size
        words = number[state[begin]].astype(np.int32)
        self.arcs.add(starts=number[starts], ends=number[ends], pieces=pieces, logs=np.minimum(logs, 0.0), upto=sums)
        cuts = np.searchsorted(begin, cuts) * words.itemsize
        held = words.tobytes()
        self.known.update((chunk, held[a:b]) for chunk, a, b in zip(chunks, cuts[:-1].tolist(), cuts[1:].tolist()))

    def sample(self, texts: list[str], k: int, randoms: list[np.random.Generator]) -> list[list[tuple[np.ndarray, float, float, float]]]:
        """Up to ``k`` distinct paths of each text, best perturbed value first: ids, log chance, value, log inclusion chance.

        The texts take their steps side by side, each with its own random numbers.
        """
        words = self.words_of(texts)
        searches = [Search(self.arcs, own, k, random) for own, random in zip(words, randoms)]
        while active := [search for search in searches if search.sets and len(search.found) < k]:
            states = [search.open() for search in active]
            seeds = [search.random.integers(0, 2**64, len(own), np.uint64) for search, own in zip(active, states)]
            arcs, sizes = self.arcs.walk(np.concatenate(states), np.concatenate(seeds))
            cuts = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, states)])].tolist()
            for search, a, b in zip(active, cuts[:-1], cuts[1:]):
                search.close(arcs[a:b])
        return [search.result() for search in searches]


class Search:
    """The A* search for one text's paths."""

    def __init__(self, arcs: Arcs, words: np.ndarray, k: int, random: np.random.Generator):
        self.arcs, self.words, self.k, self.random = arcs, words, k, random
        # A set: minus its value, a tie-breaker, the arcs its paths share, their words and log chance,
        # the state where its paths leave those found before, and the arcs taken there.
        self.sets = [(-random.gumbel(), 0, np.empty(0, np.int64), 0, 0.0, -1, ())]
        self.serial, self.found = 1, []

    def open(self) -> np.ndarray:
        """Take the best set; the states from which a path of it goes on at random."""
        value, _, self.kept, done, self.before, state, self.taken = heapq.heappop(self.sets)
        self.value, self.turn = -value, []
        if state < 0:
            return self.words
        stop = state + 1
        while stop < self.arcs.size and self.arcs.starts[stop] == state:
            stop += 1
        free = np.setdiff1d(np.arange(state, stop), self.taken)
        chances = np.exp(self.arcs.logs[free])
        pick = self.random.choice(len(free), p=chances / chances.sum())
        self.turn, self.taken = [int(free[pick])], (*self.taken, int(free[pick]))
        with np.errstate(divide="ignore"):
            self.left = np.log(np.delete(chances, pick).sum())
        end = self.arcs.ends[free[pick]]
        return np.concatenate([[end], self.words[done + 1:]]).astype(np.int32) if end >= 0 else self.words[done + 1:]

    def close(self, walked: np.ndarray) -> None:
        """Note the path, and split the rest of its set by where paths leave it."""
        arcs, new = self.arcs, np.concatenate([self.turn, walked]).astype(np.int64)
        path = np.concatenate([self.kept, new])
        logs = arcs.logs[new]
        upto = np.cumsum(np.concatenate([[self.before], logs]))
        self.found.append((arcs.pieces[path], float(upto[-1]), self.value))
        with np.errstate(divide="ignore"):
            mass = upto[:-1] + np.log(-np.expm1(logs))
        if self.turn:
            mass[0] = self.before + self.left
        values = _bounded_noise(mass, self.value, self.random)
        room = self.k + 1 - len(self.found)
        for i in _greatest(values, room):
            if mass[i] == -np.inf:
                continue
            at = len(self.kept) + i
            gone = self.taken if i == 0 and self.turn else (int(path[at]),)
            full = int(np.count_nonzero(arcs.ends[path[:at]] < 0))
            state = int(arcs.starts[path[at]])
            heapq.heappush(self.sets, (-float(values[i]), self.serial, path[:at], full, float(upto[i]), state, gone))
            self.serial += 1

    def result(self) -> list[tuple[np.ndarray, float, float, float]]:
        bound = -self.sets[0][0] if self.sets else -np.inf
        return [(ids, log, value, _log_inclusion(log - bound)) for ids, log, value in self.found]


def _greatest(values: np.ndarray, room: int) -> list[int]:
    """Places of the ``room`` greatest values."""
    if len(values) <= room:
        return list(range(len(values)))
    return [int(values.argmax())] if room == 1 else np.argpartition(-values, room)[:room].tolist()


def _bounded_noise(mass: np.ndarray, bound: float, random: np.random.Generator) -> np.ndarray:
    """Largest Gumbel-perturbed value in sets of log ``mass``, given that it lies under ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return mass - np.log(random.standard_exponential(len(mass)) + np.exp(mass - bound))


def _log_inclusion(above: float) -> float:
    """Log chance that noise lifts a path over the bound it lies ``above``; long texts have tiny ones."""
    return float(np.log(-np.expm1(-np.exp(min(above, 50.0))))) if above > -30 else above


def encode_samples(
    docs: DataFrame, model: str, k: int = 2, sharpness: float = 1.0, seed: int = 11, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``k`` distinct segmentations of each text: ``key``, ``sample`` (from 1), ``ids``, ``log_prob``,
    ``value`` (the perturbed log probability they rank by) and ``log_inclusion``.

    ``log_inclusion`` is the log chance that a path of this probability is among the ``k``, given the best
    value left out; ``exp(log_prob - log_inclusion)`` weighs samples without bias. The random numbers are
    seeded by the row's key, so reruns agree. A NULL or empty text has one segmentation, without ids;
    texts with fewer than ``k`` have all of theirs. Repeated rows repeat their samples; rows with a
    NULL key share a seed; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _models.get((model, sharpness)) or _models.setdefault((model, sharpness), Lattice(model, sharpness))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TOGETHER, prepend=-1)).tolist()
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], batch.num_rows])):
                keys = part.column(0).to_pylist()
                randoms = [np.random.Generator(np.random.PCG64([seed, (own or 0) % 2**64])) for own in keys]
                samples = lattice.sample([body or "" for body in part.column(1).to_pylist()], k, randoms)
                rows = [(own, i, *path) for own, paths in zip(keys, samples) for i, path in enumerate(paths, 1)]
                keys, numbers, ids, logs, values, chances = zip(*rows)
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)),
                     pa.array(logs, pa.float64()), pa.array(values, pa.float64()), pa.array(chances, pa.float64())],
                    names=[key, "sample", "ids", "log_prob", "value", "log_inclusion"])

    rows = docs.select(F.col(key).cast("long").alias(key), text)
    return rows.mapInArrow(encode, f"{key} long, sample int, ids array<int>, log_prob double, value double, log_inclusion double")


def decode(samples: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``text``, decoded from ``ids``; NULL ids give a NULL text."""
    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        lattice = _models.get((model, 1.0)) or _models.setdefault((model, 1.0), Lattice(model, 1.0))
        return column.map(lambda row: None if row is None else lattice.model.decode([int(i) for i in row]))

    return samples.withColumn("text", text_of(ids))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_samples(table(spark, tables_dir, "documents"), model)
