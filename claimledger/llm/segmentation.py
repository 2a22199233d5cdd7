"""Sampled SentencePiece segmentations, and their decoding.

A text has many segmentations into the pieces of a vocabulary.  Their lattice
has a node per character and an edge per piece; a segmentation's probability is
the normalised product of its pieces' probabilities.  ``sample_pieces`` draws
the ``k`` segmentations with the largest log probability plus Gumbel noise: a
sample without replacement.

The search is an A* over the lattice that never lists segmentations.  The sum
over all ways from a node to the end is its exact heuristic.  The largest
perturbed value of a set of segmentations can be drawn from the set's total
probability alone, so each expanded path leaves behind, per step, one value for
all segmentations that branch off there.  The next sample branches off where
that value is largest.

Pieces never run across the start of a word, so a text is a sequence of short
lattices, and equal words share one.  All random numbers derive from the row's
key: rows with equal keys and texts get equal samples, wherever they are
computed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from claimledger.llm.frames import append_columns
from claimledger.llm.words import mix

SAMPLES = 2
SHARPNESS = 1.0  # above 1, likely segmentations are preferred more strongly
BLOCK_CHARS = 250_000
ROWS_AT_ONCE = 250

_CHUNK = re.compile(r" *[^ \n]+|\n| +")
_BRANCHES = 1 << 34  # beyond any chunk's number
_SPACE = 0x2581  # stands for a space in pieces
_ESCAPED = 0x110000  # that character itself, when a text has it
_FIELDS = "samples array<struct<ids:array<int>,log_prob:double,inclusion:double>>"


class Vocabulary(NamedTuple):
    """Pieces as a trie: sorted keys ``state << 21 | character`` and the state each leads to."""

    keys: np.ndarray
    states: np.ndarray
    first: np.ndarray  # state after each first character, or 0
    piece: np.ndarray  # piece that ends in a state, or -1
    score: np.ndarray
    longest: int
    size: int
    byte_ids: np.ndarray
    byte_score: float


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default, the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def read_vocabulary(serialized: bytes, sharpness: float = SHARPNESS) -> Vocabulary:
    """The pieces of a SentencePiece model and their log probabilities.

    A unigram model stores log probabilities.  A BPE model stores ranks; by
    Zipf's law a piece of rank r is taken to have a probability proportional to
    1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): i for i in normal}
    if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
        raise ValueError("pieces that run across spaces or line ends are not supported")
    scores = np.array([model.get_score(i) for i in normal])
    if (scores == np.round(scores)).all():
        scores = -np.log1p(-scores)
        scores -= np.log(np.exp(scores).sum())
    by_id = dict(zip(normal, scores * sharpness))
    children: dict[tuple[int, int], int] = {}
    ends = [-1]
    for text, number in pieces.items():
        state = 0
        for char in map(ord, text):
            if (state, char) not in children:
                children[state, char] = len(ends)
                ends.append(-1)
            state = children[state, char]
        ends[state] = number
    keys = np.array([s << 21 | c for s, c in children], dtype=np.int64)
    states = np.array(list(children.values()), dtype=np.int64)
    first = np.zeros(_ESCAPED + 1, dtype=np.int64)
    for (state, char), child in children.items():
        if state == 0:
            first[char] = child
    order = np.argsort(keys)
    return Vocabulary(
        keys[order], states[order], first, np.array(ends), np.array([by_id.get(e, 0.0) for e in ends]),
        max(map(len, pieces)), size, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]),
        float(scores.min() * sharpness),
    )


class Lattice(NamedTuple):
    """For each character of some chunks: log probability, cumulative probability and piece by piece length."""

    log_prob: np.ndarray
    cumulative: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray  # per character: where its chunk ends


def build_lattice(chunks: list[str], vocabulary: Vocabulary) -> Lattice:
    lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
    chars = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    chars[chars == _SPACE] = _ESCAPED
    chars[chars == ord(" ")] = _SPACE
    n = len(chars)
    start = np.cumsum(lengths) - lengths
    end = np.repeat(start + lengths, lengths)
    weight = np.full((n, vocabulary.longest), -np.inf, dtype=np.float32)
    piece = np.full((n, vocabulary.longest), -1, dtype=np.int32)
    at = np.arange(n)
    state = vocabulary.first[chars]
    for length in range(vocabulary.longest):
        if length:
            inside = at + length < end[at]
            at, key = at[inside], state[inside] << 21 | chars[at[inside] + length]
            place = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
            known = vocabulary.keys[place] == key
            at, state = at[known], vocabulary.states[place[known]]
        else:
            at, state = at[state > 0], state[state > 0]
        whole = vocabulary.piece[state] >= 0
        weight[at[whole], length] = vocabulary.score[state[whole]]
        piece[at[whole], length] = vocabulary.piece[state[whole]]
    alone = np.flatnonzero(piece[:, 0] < 0)  # characters without a piece are spelled in bytes
    code = np.where(chars[alone] == _ESCAPED, _SPACE, chars[alone])
    weight[alone, 0] = vocabulary.byte_score * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
    piece[alone, 0] = vocabulary.size + code

    longest = int(np.flatnonzero((piece >= 0).any(axis=0)).max(initial=0)) + 1
    weight, piece = np.ascontiguousarray(weight[:, :longest]), np.ascontiguousarray(piece[:, :longest])

    # Log probability of everything from a character to its chunk's end, shortest rests first.
    total = np.zeros(n + longest + 1, dtype=np.float32)
    left = (end - np.arange(n)).astype(np.int32)
    order = np.argsort(left, kind="stable")
    bounds = np.searchsorted(left[order], np.arange(1, lengths.max(initial=0) + 2))
    after = np.arange(1, longest + 1)
    for distance in range(1, len(bounds)):
        here = order[bounds[distance - 1]:bounds[distance]]
        reach = min(distance, longest)
        ways = weight[here, :reach]
        ways += np.where(after[:reach] < distance, total[here[:, None] + after[:reach]], np.float32(0))
        top = ways.max(axis=1)
        ways -= top[:, None]
        rest = np.log(np.exp(ways).sum(axis=1))
        total[here] = top + rest
        weight[here, :reach] = np.minimum(ways - rest[:, None], 0)
    weight[(piece >= 0).sum(axis=1) == 1] = 0  # the only way on is certain, whatever the rounding
    chance = np.where(piece >= 0, np.exp(weight), np.float32(0))
    return Lattice(weight, np.cumsum(chance, axis=1), piece, start, end)


def _uniform(seed: np.ndarray, draw, chunk=0, place=0) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seed, the draw and the place in the text only."""
    counter = (np.asarray(draw) << 56) + (np.asarray(chunk) << 20) + place
    bits = (np.atleast_1d(seed) ^ counter.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xD6E8FEB86659FD93)
    return ((bits >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)


def _walk(lattice: Lattice, node: np.ndarray, chunk: np.ndarray, seed: np.ndarray, draw) -> tuple[np.ndarray, ...]:
    """Random ways from each node to its chunk's end: nodes and piece lengths in order, and their number."""
    live = np.arange(len(node))
    found, number = [], np.zeros(len(node), dtype=np.int64)
    first = node
    while len(live):
        u = _uniform(seed[live], draw[live], chunk[live], node - first[live] + 1)
        cumulative = lattice.cumulative[node]
        u *= cumulative[:, -1]
        length = np.zeros(len(live), dtype=np.int64)
        for shorter in cumulative.T[:-1]:
            length += u > shorter
        found.append((live, number[live], node, length))
        number[live] += 1
        following = node + length + 1
        open_ = following < lattice.end[node]
        live, node = live[open_], following[open_]
    nodes, lengths = np.zeros(number.sum(), dtype=np.int64), np.zeros(number.sum(), dtype=np.int64)
    base = np.cumsum(number) - number
    for who, step, at, length in found:
        nodes[base[who] + step], lengths[base[who] + step] = at, length
    return nodes, lengths, number


class _Path:
    """A sampled segmentation and, per step, the largest perturbed value that branches off there."""

    def __init__(self, lattice: Lattice, nodes, lengths, value: float, own: int, seed, draw: int) -> None:
        self.nodes, self.lengths, self.value = nodes, lengths, value
        steps = lattice.log_prob[nodes, lengths]
        sums = np.cumsum(steps, dtype=np.float64)
        self.before = sums - steps
        self.log_prob = float(sums[-1])
        self.taken: dict[int, list[int]] = {}
        with np.errstate(divide="ignore"):
            rest = self.before + np.log(-np.expm1(steps))
        self.branch = _below(rest, value, _uniform(seed, draw, _BRANCHES, np.arange(len(nodes))))
        self.branch[:own] = -np.inf


def _below(location, limit: float, u):
    """Gumbel noise around ``location``, given that it stays below ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        return location - np.log(np.exp((location - limit).astype(np.float32)) - np.log(u))


def _branch(path: _Path, step: int, lattice: Lattice, seed, draw: int) -> int | None:
    """Another piece at ``step`` of the path; what then still branches off there stays in the path."""
    node, value = path.nodes[step], path.branch[step]
    taken = path.taken.setdefault(step, [int(path.lengths[step])])
    chance = np.where(lattice.piece[node] >= 0, np.exp(lattice.log_prob[node].astype(np.float64)), 0)
    chance[taken] = 0
    if not chance.sum() > 0:
        path.branch[step] = -np.inf
        return None
    u = _uniform(seed, draw, _BRANCHES + 1, np.arange(2))
    length = int(np.searchsorted(np.cumsum(chance), u[0] * chance.sum()))
    taken.append(length)
    chance[length] = 0
    path.branch[step] = _below(path.before[step] + np.log(chance.sum()), value, u[1]) if chance.sum() > 0 else -np.inf
    return length


def sample_block(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct ``(ids, log probability, inclusion probability)`` per text."""
    index: dict[str, int] = {}
    which, ends = [], [0]
    for text in texts:
        which += [index.setdefault(c, len(index)) for c in _CHUNK.findall(f" {text}")] if text else []
        ends.append(len(which))
    if not which:
        return [[] for _ in texts]
    lattice = build_lattice(list(index), vocabulary)
    roots = lattice.start[np.array(which)]
    first = np.array(ends)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(len(which)) - first[doc]

    def walks(starts: np.ndarray, chunk: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes, lengths, number = _walk(lattice, starts, place[chunk], seeds[doc[chunk]], draw)
        return nodes, lengths, np.concatenate(([0], np.cumsum(number)))

    everything = np.arange(len(which))
    nodes, lengths, stops = walks(roots, everything, np.ones(len(which), dtype=np.int64))
    paths: list[list[_Path]] = []
    chunk_stops: list[list[np.ndarray]] = []
    for d in range(len(texts)):
        a, b = stops[first[d]], stops[first[d + 1]]
        value = float(-np.log(-np.log(_uniform(seeds[d], 0)[0])))
        paths.append([_Path(lattice, nodes[a:b], lengths[a:b], value, 0, seeds[d], 1)] if b > a else [])
        chunk_stops.append([stops[first[d]:first[d + 1] + 1] - a])
    for draw in range(2, k + 1):
        begins, chunks, plans = [], [], []
        for d, mine in enumerate(paths):
            length = None
            while mine and length is None:
                best = max(range(len(mine)), key=lambda i: mine[i].branch.max())
                step = int(mine[best].branch.argmax())
                value = float(mine[best].branch[step])
                if value == -np.inf:
                    break
                length = _branch(mine[best], step, lattice, seeds[d], draw)
            if length is None:
                continue
            chunk = int(np.searchsorted(chunk_stops[d][best], step, side="right")) - 1
            node = mine[best].nodes[step]
            following = node + length + 1
            inside = int(following < lattice.end[node])
            rest = np.arange(first[d] + chunk + 1 - inside, first[d + 1])
            start = roots[rest]
            if inside:
                start[0] = following
            plans.append((d, best, step, length, value, chunk, inside, len(rest)))
            begins.append(start)
            chunks.append(rest)
        if not plans:
            break
        chunk_ids = np.concatenate(chunks)
        nodes, lengths, stops = walks(np.concatenate(begins), chunk_ids, np.full(len(chunk_ids), draw))
        done = 0
        for d, best, step, length, value, chunk, inside, size in plans:
            old, a, b = paths[d][best], stops[done], stops[done + size]
            new = _Path(lattice, np.concatenate((old.nodes[:step + 1], nodes[a:b])),
                        np.concatenate((old.lengths[:step], [length], lengths[a:b])), value, step + 1, seeds[d], draw)
            own = stops[done + inside:done + size + 1] - a + step + 1
            chunk_stops[d].append(np.concatenate((chunk_stops[d][best][:chunk + 1], own)))
            paths[d].append(new)
            done += size
    return [[(*_ids(p, lattice, vocabulary), _inclusion(p, mine)) for p in mine] for mine in paths]


def _inclusion(path: _Path, paths: list[_Path]) -> float:
    """Chance that a segmentation of this probability beats the largest value left out."""
    bar = max(p.branch.max() for p in paths)
    return 1.0 if bar == -np.inf else float(-np.expm1(-np.exp(min(path.log_prob - bar, 50.0))))


def _ids(path: _Path, lattice: Lattice, vocabulary: Vocabulary) -> tuple[np.ndarray, float]:
    ids = lattice.piece[path.nodes, path.lengths]
    spelled = np.flatnonzero(ids >= vocabulary.size)
    if len(spelled):
        codes = [chr(c).encode() for c in ids[spelled] - vocabulary.size]
        size = np.ones(len(ids), dtype=np.int64)
        size[spelled] = [len(c) for c in codes]
        ids = np.repeat(ids, size)
        ids[ids >= vocabulary.size] = vocabulary.byte_ids[np.frombuffer(b"".join(codes), dtype=np.uint8)]
    return ids, path.log_prob


@lru_cache(maxsize=1)
def _vocabulary(serialized: bytes, sharpness: float) -> Vocabulary:
    return read_vocabulary(serialized, sharpness)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def sample_pieces(docs: DataFrame, model: bytes, key_col: str = "doc_id", text_col: str = "text", k: int = SAMPLES,
                  sharpness: float = SHARPNESS) -> DataFrame:
    """``docs`` with ``samples``, in place of a column of that name.

    Each text gets up to ``k`` distinct segmentations as ``(ids, log_prob,
    inclusion)``, by falling perturbed value: the piece ids, the log probability
    among all segmentations of the text, and the probability with which a sample
    of this size includes it.  Short texts may have fewer segmentations.  Null
    and empty texts have none.  ``model`` holds the bytes of a model file;
    ``key_col`` is any integer column, null counting as 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        vocabulary = _vocabulary(shared.value, sharpness)
        texts = [t or "" for t in batch.column(text_col).to_pylist()]
        keys = mix(batch.column(key_col).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
        counts, sizes, ids, scores = [], [], [np.zeros(0, dtype=np.int32)], []
        for a, b in _slices(texts):
            for samples in sample_block(texts[a:b], keys[a:b], vocabulary, k):
                counts.append(len(samples))
                for piece_ids, log_prob, inclusion in samples:
                    ids.append(piece_ids)
                    sizes.append(len(piece_ids))
                    scores.append((log_prob, inclusion))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        table = np.array(scores, dtype=np.float64).reshape(-1, 2)
        rows = pa.StructArray.from_arrays([lists, pa.array(table[:, 0]), pa.array(table[:, 1])], ["ids", "log_prob", "inclusion"])
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), rows)]

    return append_columns(docs, compute, _FIELDS, rows=ROWS_AT_ONCE)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text that the piece ids spell; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        return [pa.array([None if ids is None else processor.decode(ids) for ids in batch.column(ids_col).to_pylist()], pa.string())]

    return append_columns(encoded, compute, "decoded string")
