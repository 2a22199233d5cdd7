"""Product codes of embeddings, trained by k-means over two trees.

A vector is cut into ``parts`` equal pieces and each piece is stored as the
number of its nearest codebook entry.  Codebooks start as the pieces of the
vectors with the smallest ids; every round assigns all pieces and moves each
entry to the mean of its pieces.

Assignment compares trees instead of single pairs.  One tree halves a block of
pieces again and again, the other one the codebook.  Both are walked down
together: the distance between two nodes' boxes rules out entries for a whole
node, and a node left with one entry is assigned at once, by its cached sum.
Only pieces in leaves with several entries left are compared one by one.

Components are integers (``floor(scale * x)``), so distances, ties and means are
exact and do not depend on how Spark deals out the rows.  A round reads the
stored integers once and shuffles one row per task and entry; codebooks are the
only thing that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimledger.llm.frames import append_columns, releasing, stored
from claimledger.llm.vectors import finite_vectors, matrix

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LEAF = 32
BLOCK_ROWS = 8192
LARGEST = 2**27  # of an integer component; squared distances then fit 64 bits


class Tree(NamedTuple):
    """A balanced binary tree over rows; level ``k`` has ``2**k`` nodes.

    Node ``i`` of level ``k`` holds ``order[bounds[k][i]:bounds[k][i + 1]]``;
    ``low`` and ``high`` are the corners of its box.
    """

    order: np.ndarray
    bounds: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]


def build_tree(rows: np.ndarray, leaf: int) -> Tree:
    """Halve the rows along the widest side of each node's box until at most ``leaf`` are left."""
    n = len(rows)
    depth = max(0, -(-n // leaf) - 1).bit_length()
    while n >> depth == 0:
        depth -= 1
    order, bounds, low, high = np.arange(n), [], [], []
    for level in range(depth + 1):
        edges = (n * np.arange(2**level + 1)) >> level
        low.append(np.minimum.reduceat(rows[order], edges[:-1]))
        high.append(np.maximum.reduceat(rows[order], edges[:-1]))
        bounds.append(edges)
        if level < depth:
            node = np.repeat(np.arange(2**level), np.diff(edges))
            widest = (high[-1] - low[-1]).argmax(axis=1)
            order = order[np.lexsort((rows[order, widest[node]], node))]
    return Tree(order, bounds, low, high)


def _pairs_below(points: Tree, entries: Tree) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Walk down both trees; yields ``(level, node, entry node)`` pairs that are settled or reach the leaves.

    A node is settled when one codebook leaf is left for it.
    """
    node = entry = np.zeros(1, dtype=np.int64)
    p = e = 0
    while len(node):
        gap = np.maximum(points.low[p][node] - entries.high[e][entry], entries.low[e][entry] - points.high[p][node])
        reach = np.maximum(points.high[p][node] - entries.low[e][entry], entries.high[e][entry] - points.low[p][node])
        nearest = (np.maximum(gap, 0) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        surely = np.minimum.reduceat((reach**2).sum(axis=1), starts)
        left = nearest <= np.repeat(surely, np.diff(np.append(starts, len(node))))
        node, entry = node[left], entry[left]
        if e == len(entries.low) - 1:
            alone = np.bincount(node)[node] == 1
            if p == len(points.low) - 1:
                alone[:] = True
            yield p, node[alone], entry[alone]
            node, entry = node[~alone], entry[~alone]
        if p < len(points.low) - 1:
            node, entry, p = np.stack([2 * node, 2 * node + 1], axis=1).ravel(), np.repeat(entry, 2), p + 1
        if e < len(entries.low) - 1:
            node, entry, e = np.repeat(node, 2), np.stack([2 * entry, 2 * entry + 1], axis=1).ravel(), e + 1
        by_node = np.lexsort((entry, node))
        node, entry = node[by_node], entry[by_node]


def assign(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each row (ties: the lower one), and the entries' row counts and sums."""
    points, entries = build_tree(rows, LEAF), build_tree(book, 1)
    exact = np.float64 if max(np.abs(rows).max(), np.abs(book).max()) < 2**23 else np.int64  # whole numbers in either
    ordered, targets = rows[points.order], book.astype(exact)
    lengths = (targets**2).sum(axis=1)
    sums_before = np.zeros((len(rows) + 1, rows.shape[1]), dtype=np.int64)
    np.cumsum(ordered, axis=0, out=sums_before[1:])
    label = np.zeros(len(rows), dtype=np.int64)
    count, total = np.zeros(len(book), dtype=np.int64), np.zeros(book.shape, dtype=np.int64)
    held = entries.bounds[-1]
    for level, node, entry in _pairs_below(points, entries):
        edges = points.bounds[level]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else []
        for first, last in zip(starts, np.append(starts[1:], len(node)).astype(int)):
            begin, end = edges[node[first]], edges[node[first] + 1]
            near = np.sort(np.concatenate([entries.order[held[i]:held[i + 1]] for i in entry[first:last]]))
            if len(near) == 1:
                label[begin:end] = near[0]
                count[near[0]] += end - begin
                total[near[0]] += sums_before[end] - sums_before[begin]
                continue
            chosen = near[(lengths[near] - 2 * ordered[begin:end].astype(exact) @ targets[near].T).argmin(axis=1)]
            label[begin:end] = chosen
            np.add.at(count, chosen, 1)
            np.add.at(total, chosen, ordered[begin:end])
    back = np.empty_like(label)
    back[points.order] = label
    return back, count, total


def _assigned(column: pa.ListArray, books: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, tuple]]:
    """Each block and part of a batch: first row, part, its rows and what ``assign`` returns."""
    for at in range(0, len(column), BLOCK_ROWS):
        rows = matrix(column.slice(at, BLOCK_ROWS)).astype(np.int64)
        for part, piece in enumerate(np.split(rows, len(books), axis=1)):
            yield at, part, piece, assign(piece, books[part])


def _moved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each used entry becomes the mean of its pieces, rounded down."""
    width = books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(books), len(books[0])), dtype=np.int64)
        total = np.zeros((*count.shape, width), dtype=np.int64)
        for batch in batches:
            for _, part, _, (_, n, sums) in _assigned(batch.column(0), books):
                count[part] += n
                total[part] += sums
        part, entry = np.nonzero(count)
        ends = pa.array(np.arange(len(part) + 1) * width, pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(part), pa.array(entry), pa.array(count[part, entry]),
            pa.ListArray.from_arrays(ends, pa.array(total[part, entry].ravel()))], ["part", "entry", "n", "sums"])

    sums = vectors.select("vector").mapInArrow(releasing(run), "part long, entry long, n long, sums array<long>")
    sums = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    new = [book.copy() for book in books]
    for part, entry, n, *total in sums.collect():  # one row per codebook entry
        new[part][entry] = [s // n for s in total]
    return new


class Codes(NamedTuple):
    codes: DataFrame
    codebooks: list[np.ndarray]


def compress(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codes:
    """Codebooks, and ``(id, codes, error)`` with the ``keep`` columns for every usable vector.

    ``codes`` holds one entry number per part, ``error`` the squared distances
    to these entries, summed over the parts.  Rows without an id and unusable
    vectors (see ``finite_vectors``) are dropped; repeated rows are kept and
    count each.  Entries that no piece chooses stay as they are.  Components
    beyond ``LARGEST / scale`` count as that.  Without vectors there are no
    codes and no codebooks.
    """
    usable, length = finite_vectors(df, id_col, vector_col)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    whole = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.least(F.lit(2.0**40), F.greatest(F.lit(-2.0**40), x.cast("double") * scale))))).cast("int"))
    vectors = stored(usable.select(F.col(id_col).alias("id"), *keep, whole.alias("vector")), "vectors")
    first = vectors.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    out = T.StructType([f for f in vectors.schema if f.name != "vector"] + T.StructType.fromDDL("codes array<int>, error long").fields)
    if not first:
        return Codes(df.sparkSession.createDataFrame([], out), [])
    books = np.split(np.array([r.vector for r in first], dtype=np.int64), parts, axis=1)
    for _ in range(rounds):
        books = _moved(vectors, books)

    def code(batch: pa.RecordBatch) -> list[pa.Array]:
        codes = np.zeros((batch.num_rows, parts), dtype=np.int32)
        error = np.zeros(batch.num_rows, dtype=np.int64)
        for at, part, piece, (label, _, _) in _assigned(batch.column("vector"), books):
            codes[at:at + len(piece), part] = label
            error[at:at + len(piece)] += ((piece - books[part][label]) ** 2).sum(axis=1)
        ends = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)]

    coded = append_columns(vectors, code, "codes array<int>, error long", BLOCK_ROWS)
    return Codes(stored(coded.drop("vector"), "codes"), books)
