"""Sampled subword segmentations without replacement, and their decoding.

A text has many segmentations into the pieces of a vocabulary.  Training on
several of them makes a model robust to the split.  Here the ``samples``
segmentations of a text are the leaves with the largest Gumbel-perturbed
log-probabilities of the segmentation lattice, which is the same as drawing
them one after another without replacement (Kool, van Hoof and Welling,
"Stochastic Beams and Where to Find Them", 2019).

The search is best-first.  A node is a prefix of pieces together with all ways
to go on; its perturbed value is the largest of its leaves, so the node with the
largest value is always split next.  A split follows one drawn segmentation to its
end and puts, for every step of it, the node of all other choices back into the
queue.  Its value is a Gumbel variable below that of the node it came from.

The lattice is built once for each distinct word of a block of texts, because no
piece reaches from one word into the next.  All words of the block then draw their
pieces side by side in numpy.  Random numbers depend on the row's key, the word and
the step alone, so a row gets the same samples wherever it is processed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.llm.word_hashes import TextBlock, mix, power_table, ranges, text_blocks

SPACE = "▁"
_BASE = 0xD6E8FEB86659FD93
_SLOTS = 20


@dataclass
class Vocabulary:
    """Pieces as bytes, by id; ``byte_ids`` are the ids that stand for single bytes."""

    pieces: list[bytes]
    log_probs: np.ndarray
    normal: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_model(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model that has byte pieces.

        A BPE model ranks its pieces by merge order and has no probabilities; they
        follow Zipf's law over that rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        byte_ids = np.zeros(256, np.int32)
        pieces, normal = [], np.zeros(len(ids), bool)
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                pieces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[pieces[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                pieces.append(b"")
            else:
                pieces.append(piece.replace(SPACE, " ").encode())
                normal[i] = True
        rank = np.cumsum(normal)
        weights = 1.0 / (rank + 2.7)
        return cls(pieces, np.log(weights / weights[normal].sum()), normal, byte_ids)


class _PieceTable:
    """Look up substrings by hash: a large table, and a second one for its collisions."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = np.flatnonzero(vocabulary.normal)
        self.lengths = sorted({len(vocabulary.pieces[i]) for i in self.ids})
        self.keys = np.zeros(len(vocabulary.pieces) + 1, np.uint64)
        for i in self.ids:
            self.keys[i] = _bytes_hash(vocabulary.pieces[i])
        self.first = np.full(1 << _SLOTS, len(self.keys) - 1, np.int32)
        slots = (self.keys[self.ids] >> np.uint64(64 - _SLOTS)).astype(np.int64)
        self.first[slots[::-1]] = self.ids[::-1]
        rest = self.ids[self.first[slots] != self.ids]
        self.rest = {int(self.keys[i]): int(i) for i in rest}
        self.rest_keys = np.array(sorted(self.rest), np.uint64)
        self.crowded = np.zeros(1 << _SLOTS, bool)
        self.crowded[(self.rest_keys >> np.uint64(64 - _SLOTS)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece id of every hash, or -1."""
        slots = (hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)
        found = self.first[slots]
        found = np.where(self.keys[found] == hashes, found, -1)
        for i in np.flatnonzero((found < 0) & self.crowded[slots]):
            found[i] = self.rest.get(int(hashes[i]), -1)
        return found


def _bytes_hash(piece: bytes) -> np.uint64:
    total = 0
    for i, b in enumerate(piece):
        total += (b + 1) * pow(_BASE, i, 1 << 64)
    return mix(np.array([total % (1 << 64)], np.uint64))[0]


class _Lattice:
    """All ways to cut the distinct words of a block, as a list of edges.

    Edge ``e`` is piece ``ids[e]``, which ends at byte ``to[e]`` and is the next one with
    probability ``chance[e]``.  The edges that leave byte ``i`` start at ``first[i]``,
    longest first, and ``reach`` adds their probabilities up for drawing.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary, table: _PieceTable):
        n = len(data)
        position = np.arange(n)
        end = np.repeat(ends, ends - starts)
        left = end - position
        letters = (data.astype(np.uint64) + np.uint64(1)) * power_table(_BASE, n)[:n]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(letters, out=total[1:])
        inverse = power_table(pow(_BASE, -1, 1 << 64), n)[:n]

        lead = (data & 0xC0) != 0x80
        width = np.where(data >= 0xF0, 4, np.where(data >= 0xE0, 3, np.where(data >= 0xC0, 2, 1)))
        found, alone, at = [], np.zeros(n, bool), position[lead]
        for length in table.lengths:
            at = at[left[at] >= length]
            ids = table.find(mix((total[at + length] - total[at]) * inverse[at]))
            hit = ids >= 0
            found.append((at[hit], ids[hit], length))
            alone[at[hit & (width[at] == length)]] = True
        # A character without a piece of its own is spelt out in bytes.
        spelt = np.flatnonzero(~alone[np.maximum.accumulate(np.where(lead, position, 0))])
        found.append((spelt, vocabulary.byte_ids[data[spelt]], 1))

        # Edges lie in the order of their start's distance from the end of its word.
        count = sum(np.bincount(at, minlength=n) for at, _, _ in found)
        order = np.argsort(np.minimum(left, 65535).astype(np.uint16), kind="stable")
        if left.max() > 65535:
            order = np.argsort(left, kind="stable")
        order = order[count[order] > 0]
        self.first = np.zeros(n, np.int64)
        offsets = np.concatenate([[0], np.cumsum(count[order])])
        self.first[order] = offsets[:-1]
        size = int(offsets[-1])
        self.to, self.ids, value = np.empty(size, np.int64), np.empty(size, np.int32), np.empty(size)
        free = self.first.copy()
        for at, ids, length in reversed(found):
            edge = free[at]
            self.to[edge], self.ids[edge], value[edge] = at + length, ids, vocabulary.log_probs[ids]
            free[at] += 1

        # Total log-probability from every byte to the end of its word.
        onward = np.zeros(n + 1)
        next_byte = self.to.copy()
        next_byte[self.to == np.repeat(end[order], count[order])] = n
        self.chance = np.empty(size)
        cuts = np.flatnonzero(np.diff(left[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            edges, sizes = slice(offsets[a], offsets[b]), count[order[a:b]]
            begin = offsets[a:b] - offsets[a]
            weight = value[edges] + onward[next_byte[edges]]
            top = np.maximum.reduceat(weight, begin)
            weight = np.exp(weight - np.repeat(top, sizes))
            mass = np.add.reduceat(weight, begin)
            onward[order[a:b]] = top + np.log(mass)
            self.chance[edges] = weight / np.repeat(mass, sizes)
        with np.errstate(divide="ignore"):
            self.log_chance = np.log(self.chance)
        added = np.cumsum(self.chance)
        self.reach = added - np.repeat(added[offsets[:-1]] - self.chance[offsets[:-1]], count[order])
        self.reach[offsets[1:] - 1] = 2.0
        self.last = np.zeros(n, np.int64)
        self.last[order] = offsets[1:]

    def draw(self, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The edge drawn at each byte."""
        edge = self.first[at]
        over = np.flatnonzero(self.reach[edge] <= chance)
        while len(over):
            edge[over] += 1
            over = over[self.reach[edge[over]] <= chance[over]]
        return edge


def uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from 64-bit seeds."""
    return ((mix(seed) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


# With such numbers no Gumbel variable exceeds its location by more than this.
LARGEST_NOISE = 37.0
STEPS_AT_ONCE = 256


def _next_seed(seed: int, step: int) -> int:
    """A seed for each step, from plain integers."""
    seed = (seed + step * 0x9E3779B97F4A7C15) % 2**64
    seed = (seed ^ (seed >> 30)) * 0xBF58476D1CE4E5B9 % 2**64
    seed = (seed ^ (seed >> 27)) * 0x94D049BB133111EB % 2**64
    return seed ^ (seed >> 31)


def _chance(seed: int) -> float:
    return ((seed >> 12) + 0.5) * 2.0**-52


def _walk(lattice: _Lattice, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray):
    """Draw one segmentation of every word: the edges taken, and each word's first one."""
    word, at, steps = np.arange(len(starts)), starts, []
    while len(word):
        edge = lattice.draw(at, uniform(seeds[word] + np.uint64(len(steps) * 0x632BE59BD9B4E019 % 2**64)))
        steps.append((word, edge))
        at = lattice.to[edge]
        going = at < ends[word]
        word, at = word[going], at[going]
    count = np.zeros(len(starts) + 1, np.int64)
    for word, _ in steps:
        count[word + 1] += 1
    first = np.cumsum(count)
    edges = np.empty(first[-1], np.int64)
    for i, (word, edge) in enumerate(steps):
        edges[first[word] + i] = edge
    return edges, first


def _values_below(mass: np.ndarray, limit: float, chance: np.ndarray) -> np.ndarray:
    """Gumbel variables with location ``mass``, given that they are below ``limit``."""
    return mass - np.log(np.exp(np.minimum(mass - limit, 700.0)) - np.log(chance))


class _Path:
    """A drawn segmentation, and the perturbed values of the other choices from step ``own`` on.

    The probability of a prefix falls with every step, so beyond some step no other
    choice can exceed the largest value found; the values stop there.
    """

    def __init__(self, lattice: _Lattice, edges: np.ndarray, limit: float, seed: int, own: int):
        self.edges, self.own, self.tried = edges, own, {}
        mass, best = float(lattice.log_chance[edges[:own]].sum()), -math.inf
        self.before, self.rest = [], []
        for a in range(own, len(edges), STEPS_AT_ONCE):
            part = edges[a : a + STEPS_AT_ONCE]
            before = mass + np.cumsum(lattice.log_chance[part])
            mass, before = float(before[-1]), np.concatenate([[mass], before[:-1]])
            others = 1.0 - lattice.chance[part]
            seeds = np.uint64(seed) + np.arange(a, a + len(part), dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
            rest = _values_below(before + np.log(np.maximum(others, 1e-12)), limit, uniform(seeds))
            rest[others < 1e-12] = -np.inf
            self.before.append(before)
            self.rest.append(rest)
            best = max(best, float(rest.max()))
            if mass + LARGEST_NOISE < best:
                break
        self.before = np.concatenate(self.before or [np.empty(0)])
        self.rest = np.concatenate(self.rest or [np.empty(0)])


def _search(lattice: _Lattice, walks: list, first_word: int, last_word: int, starts: np.ndarray, ends: np.ndarray, samples: int, key: int):
    """The ``samples`` best perturbed segmentations of one text, and the value of the next one."""

    def fresh(walk: int, word: int) -> np.ndarray:
        edges, first = walks[walk]
        return edges[first[word] : first[last_word]]

    value = -math.log(-math.log(_chance(_next_seed(key, 1))))
    paths = [_Path(lattice, fresh(0, first_word), value, _next_seed(key, 2), 0)]
    words = [walks[0][1][first_word : last_word + 1] - walks[0][1][first_word]]  # step at which each word begins
    while True:
        value, best = max((float(p.rest.max(initial=-math.inf)), i) for i, p in enumerate(paths))
        if len(paths) == samples or value == -math.inf:
            return [p.edges for p in paths], value
        path, seed = paths[best], _next_seed(key, 3 + len(paths))
        node = int(path.rest.argmax())
        step = path.own + node
        edge = int(path.edges[step])
        word = int(np.searchsorted(words[best], step, "right")) - 1
        tried = path.tried.setdefault(step, [edge])
        start = int(lattice.to[path.edges[step - 1]]) if step > words[best][word] else int(starts[first_word + word])
        others = [e for e in range(lattice.first[start], lattice.last[start]) if e not in tried]
        chances = [float(lattice.chance[e]) for e in others]
        point, total = _chance(_next_seed(seed, 1)) * sum(chances), 0.0
        for edge, chance in zip(others, chances):
            total += chance
            if total > point:
                break
        tried.append(edge)
        left = sum(chances) - chance
        path.rest[node] = _values_below(path.before[node] + math.log(left), value, _chance(_next_seed(seed, 2))) if left > 1e-12 else -math.inf

        # From the new choice on, finish this word, then take the words of a fresh walk.
        own = [edge]
        while (here := int(lattice.to[own[-1]])) < ends[first_word + word]:
            own.append(int(lattice.draw(np.array([here]), np.array([_chance(_next_seed(seed, 2 + len(own)))]))[0]))
        walk = len(paths)
        onward = walks[walk][1][first_word + word + 1 : last_word + 1]
        words.append(np.concatenate([words[best][: word + 1], onward - onward[0] + step + len(own)]))
        edges = np.concatenate([path.edges[:step], np.array(own), fresh(walk, first_word + word + 1)])
        # The remaining choices at the step itself stay with the path that was left.
        paths.append(_Path(lattice, edges, value, _next_seed(seed, 0), step + 1))


def _with_leading_space(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The block's bytes with a space before every text that is not empty, and the new offsets."""
    sizes = np.diff(block.offsets)
    offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    data = np.full(offsets[-1], 32, np.uint8)
    target = np.ones(offsets[-1], bool)
    target[offsets[:-1][sizes > 0]] = False
    data[target] = block.data
    return data, offsets


def segment_block(block: TextBlock, keys: np.ndarray, vocabulary: Vocabulary, table: _PieceTable, samples: int) -> Iterator[tuple]:
    """``row, sample, ids, log_prob, inclusion`` for every sample of every text of a block."""
    data, offsets = _with_leading_space(block)
    if not len(data):
        for row in range(block.rows):
            yield row, 0, np.empty(0, np.int32), 0.0, 1.0
        return
    # Words begin at a space after something else; a line feed is a word of its own.
    before = np.concatenate([[10], data[:-1]])
    begins = ((data == 32) & (before != 32)) | (data == 10) | (before == 10)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))

    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(_BASE, n)[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * power_table(pow(_BASE, -1, 1 << 64), n)[starts])
    _, shown, which = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = (ends - starts)[shown]
    word_ends = np.cumsum(sizes)
    word_starts = word_ends - sizes
    distinct = data[np.repeat(starts[shown] - word_starts, sizes) + np.arange(word_ends[-1])]
    lattice = _Lattice(distinct, word_starts, word_ends, vocabulary, table)

    first_word = np.searchsorted(starts, offsets)
    row_of_word = np.repeat(np.arange(block.rows), np.diff(first_word))
    seeds = mix(keys.astype(np.uint64)[row_of_word] + (np.arange(len(starts)) - first_word[row_of_word]).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB))
    occurrence_starts, occurrence_ends = word_starts[which], word_ends[which]
    walks = []
    for i in range(samples):
        walks.append(_walk(lattice, occurrence_starts, occurrence_ends, seeds + np.uint64(i * 0x589965CC75374CC3 % 2**64)))
    for row in range(block.rows):
        a, b = int(first_word[row]), int(first_word[row + 1])
        if a == b:
            yield row, 0, np.empty(0, np.int32), 0.0, 1.0
            continue
        paths, following = _search(lattice, walks, a, b, occurrence_starts, occurrence_ends, samples, int(keys[row]))
        for i, edges in enumerate(paths):
            log_prob = float(lattice.log_chance[edges].sum())
            inclusion = -math.expm1(-math.exp(min(log_prob - following, 50.0))) if following > -math.inf else 1.0
            yield row, i, lattice.ids[edges], log_prob, inclusion


def sample_segmentations(
    docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, id_col: str = "doc_id", text_col: str = "text", seed: int = 0, decoded: bool = False
) -> DataFrame:
    """Distinct sampled segmentations of every whole text: ``id_col, sample, ids, log_prob, inclusion``.

    ``sample`` counts from 0 in the order of the perturbed values, ``ids`` are piece
    ids, ``log_prob`` is the segmentation's share of all segmentations of the text, and
    ``inclusion`` the chance that it is among the samples, given the value of the first
    one left out; dividing by it makes weighted sums unbiased.

    With ``decoded`` a last column ``text`` holds the text that each segmentation's ids stand for.

    A text with fewer segmentations than ``samples`` returns them all.  A null or empty
    text has one, without pieces.  Rows that repeat a key and a text repeat its samples.
    Other columns are ignored; an empty table gives an empty result.
    """
    table = _PieceTable(vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy().view(np.uint64)
            for block in text_blocks(batch.column(2)):
                own = keys[block.first_row : block.first_row + block.rows]
                rows, number, ids, log_probs, inclusion = zip(*segment_block(block, own, vocabulary, table, samples))
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(rows) + block.first_row)), pa.array(number, pa.int32()), ids,
                     pa.array(log_probs, pa.float64()), pa.array(inclusion, pa.float64()), *([decode(ids, vocabulary)] if decoded else [])],
                    [id_col, "sample", "ids", "log_prob", "inclusion", *(["text"] if decoded else [])],
                )

    keyed = docs.select(F.col(id_col), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), F.col(text_col).cast("string").alias("text"))
    return keyed.mapInArrow(segment, f"`{id_col}` {kind}, sample int, ids array<int>, log_prob double, inclusion double" + (", text string" if decoded else ""))


def decode(segmentations: pa.ListArray, vocabulary: Vocabulary, block_pieces: int = 1 << 18) -> pa.Array:
    """The texts of segmentations given as lists of piece ids; a null list gives a null text."""
    data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    lengths = np.array([len(p) for p in vocabulary.pieces])
    starts = np.cumsum(lengths) - lengths
    sizes = segmentations.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    ids, ends = segmentations.flatten().to_numpy(), np.cumsum(sizes)
    texts, first = [pa.array([], pa.string())], 0
    while first < len(sizes):
        done = ends[first] - sizes[first]
        last = max(int(np.searchsorted(ends, done + block_pieces, "right")), first + 1)
        own = ids[done : ends[last - 1]]
        start, length = starts[own], lengths[own]
        # The space that encoding puts before a text goes.
        begin = (ends[first:last] - sizes[first:last] - done)[sizes[first:last] > 0]
        start[begin] += 1
        length[begin] -= 1
        offsets = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], ends[first:last] - done])].astype(np.int32)
        texts.append(pa.StringArray.from_buffers(last - first, pa.py_buffer(offsets), pa.py_buffer(data[ranges(start, length)])))
        first = last
    texts = pa.concat_arrays(texts)
    return pc.if_else(segmentations.is_valid(), texts, None) if segmentations.null_count else texts


def decode_segmentations(segmentations: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that each row's piece ids stand for; null ids give a null text."""

    def texts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield decode(batch, vocabulary)

    return segmentations.withColumn(text_col, F.arrow_udf(texts_of, "string")(F.col(ids_col)))
