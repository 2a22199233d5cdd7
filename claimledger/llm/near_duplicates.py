"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its ``shingles``: runs of a few words.  The join finds
groups of documents that are linked, directly or through others, by a Jaccard
similarity of at least ``threshold`` percent.

1. One pass over the texts gives each document a fingerprint of its set, a
   128-bit similarity sketch, and for each of ``trees`` independent trees the
   path on which minwise tokens of the set lead down from the root.  Documents
   with equal sets are one from here on.
2. A tree's node holds the documents that share the beginning of their paths.
   Large nodes branch by the next token; in small ones all documents are
   compared by their sketches.  A node that stays large to the last level is a
   dense group of near copies: there a few pivots link most documents, and
   whatever they do not link is compared with the whole node.  Documents are
   dealt out in path order, so a hot node is spread over tasks, and the other
   trees link what a task border separates.
3. Documents that the trees bring together form clusters.  The shingle sets of
   a cluster are compared exactly; clusters too large for one task are
   compared in blocks.  Only exact links count.

Two documents exactly at the threshold meet in one tree with a probability of
at least ``0.8 ** LEVELS``; the number of trees follows from the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import releasing, stored
from claimledger.llm.words import SPACED_FOLDED, Block, blocks, mix, window_hashes
from claimledger.operators.graph import connected_components

THRESHOLD = 80  # percent
SHINGLE_WORDS = 2
LEVELS = 5
TARGET_RECALL = 0.9995
SMALL_NODE = 32
SKETCH_BITS = 128
ROWS_AT_ONCE = 1_000_000
GROUP_SHINGLES = 2_000_000

_EDGES = "src long, dst long"


def trees_for(recall: float, threshold: int = THRESHOLD) -> int:
    """Trees needed for two documents at the threshold to meet with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (threshold / 100) ** LEVELS))


def _lane_numbers(trees: int) -> tuple[np.ndarray, ...]:
    """Constants of the minwise hash functions and the functions each tree uses per level."""
    rng = np.random.default_rng(20_240)
    factors = rng.integers(0, 2**31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, SKETCH_BITS, dtype=np.uint32)
    order = np.concatenate([rng.permutation(SKETCH_BITS) for _ in range(-(-trees * LEVELS // SKETCH_BITS))])
    return factors, shifts, order[:trees * LEVELS].reshape(LEVELS, trees)


def shingle_sets(block: Block, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each document's distinct shingles, sorted; all words of a shorter text form one shingle."""
    runs = window_hashes(block.hashes, shingle_words)
    for begin, end in zip(block.first[:-1], block.first[1:]):
        words = block.hashes[begin:end]
        if len(words) >= shingle_words:
            yield np.unique(runs[begin:end - shingle_words + 1])
        else:
            yield window_hashes(words, len(words)) if len(words) else words


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [
        ((low[i:i + 2048][None, :] ^ shifts[:, None]) * factors[:, None]).min(axis=1) for i in range(0, len(low), 2048)
    ]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def _profiles(docs: DataFrame, trees: int, shingle_words: int) -> DataFrame:
    """Set size, fingerprint, sketch and tree paths of each document."""
    factors, shifts, lanes = _lane_numbers(trees)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, marks, minima = [], [], []
            for block in blocks(batch.column(1), SPACED_FOLDED):
                for s in shingle_sets(block, shingle_words):
                    size.append(len(s))
                    if len(s):
                        marks.append((s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))))
                        minima.append(_minima(s, factors, shifts))
                    else:
                        marks.append((0, 0))
                        minima.append(np.zeros(SKETCH_BITS, dtype=np.uint32))
            if not size:
                continue
            low = mix(np.array(minima)) if minima else None
            marks = np.array(marks, dtype=np.uint64).view(np.int64)
            bits = (low & np.uint64(1)).reshape(len(size), 2, 64)
            sketch = (bits * weights).sum(axis=2, dtype=np.uint64).view(np.int64)
            t = [low[:, lanes[level]] >> np.uint64(1) for level in range(LEVELS)]
            tree = np.arange(trees, dtype=np.uint64)
            upper = (tree << np.uint64(56)) | ((t[0] & np.uint64(2**28 - 1)) << np.uint64(28)) | (t[1] & np.uint64(2**28 - 1))
            lower = np.zeros_like(upper)
            for tokens in t[2:]:
                lower = (lower << np.uint64(21)) | (tokens & np.uint64(2**21 - 1))
            ends = pa.array(np.arange(len(size) + 1) * trees, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(size, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                pa.ListArray.from_arrays(ends, pa.array(upper.view(np.int64).ravel())),
                pa.ListArray.from_arrays(ends, pa.array(lower.view(np.int64).ravel())),
            ], ["doc_id", "n_shingles", "mark1", "mark2", "sketch1", "sketch2", "upper", "lower"])

    return docs.mapInArrow(releasing(run), "doc_id long, n_shingles long, mark1 long, mark2 long, sketch1 long, sketch2 long, "
                                "upper array<long>, lower array<long>")


def _join_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index connected with each of ``n`` rows through the given pairs."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        np.minimum.at(label, before, label)
        label = label[label]
        if (label == before).all():
            break
    return label


def _meetings(upper: np.ndarray, lower: np.ndarray, sketch: np.ndarray, most_apart: int) -> np.ndarray:
    """Labels that join the rows (sorted by path) whose sketches agree within a node."""
    n = len(upper)
    keys = [upper >> 28, upper, lower >> 42, lower >> 21, lower]
    fresh = np.zeros(n, dtype=bool)
    fresh[0] = True
    begin, end = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    placed = np.zeros(n, dtype=bool)
    for level, key in enumerate(keys):
        fresh[1:] |= key[1:] != key[:-1]
        starts = np.append(np.flatnonzero(fresh), n)
        size = np.diff(starts)
        here = ~placed & np.repeat((size <= SMALL_NODE) | (level == len(keys) - 1), size)
        begin[here], end[here] = np.repeat(starts[:-1], size)[here], np.repeat(starts[1:], size)[here]
        placed |= here

    def apart(i, j) -> np.ndarray:
        return np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=-1, dtype=np.int64)

    left, right = [], []
    small = end - begin <= SMALL_NODE
    for step in range(1, SMALL_NODE):
        i = np.flatnonzero(small & (np.arange(n) + step < end))
        if not len(i):
            break
        i = i[apart(i, i + step) <= most_apart]
        left.append(i)
        right.append(i + step)
    for first in np.flatnonzero(~small & (begin == np.arange(n))):
        node = np.arange(first, end[first])
        near = apart(node, first) <= most_apart
        left.append(node[near])
        right.append(np.full(near.sum(), first))
        for row in node[~near]:
            near = node[apart(node, row) <= most_apart]
            left.append(near)
            right.append(np.full(len(near), row))
    return _join_labels(n, np.concatenate(left or [begin[:0]]), np.concatenate(right or [begin[:0]]))


def _candidates(sets: DataFrame, threshold: int) -> DataFrame:
    """Edges between documents that may be similar: they share a node and have close sketches."""
    apart = (1 - threshold / 100) / 2  # expected share of differing bits at the threshold
    most_apart = int(SKETCH_BITS * apart + 4 * math.sqrt(SKETCH_BITS * apart * (1 - apart)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def meet() -> pa.RecordBatch:
            cols = [np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(5)]
            label = _meetings(cols[0], cols[1], np.stack(cols[3:], axis=1).view(np.uint64), most_apart)
            moved = np.flatnonzero(label != np.arange(len(label)))
            pairs = np.unique(np.stack([cols[2][moved], cols[2][label[moved]]], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
                yield meet()
                waiting = []
        if waiting:
            yield meet()

    rows = sets.select(F.inline(F.arrays_zip("upper", "lower")), "doc_id", "sketch1", "sketch2")
    return rows.repartitionByRange("upper", "lower", "doc_id").sortWithinPartitions("upper", "lower").mapInArrow(releasing(run), _EDGES)


def exact_links(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray | None, threshold: int) -> list[tuple[int, int]]:
    """Links that connect everything the exact similarity connects among the given sets.

    With ``asked`` only these positions are compared with all others.  Otherwise
    all are, but for those linked to one hub: they are connected already.
    """
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(size)[:-1]))
    mark = np.zeros(len(codes) + 1, dtype=np.int32)

    def linked(i: int) -> np.ndarray:
        own = codes[starts[i]:starts[i] + size[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        near = 100 * common >= threshold * (size + size[i] - common)
        near[i] = False
        return np.flatnonzero(near)

    links = []
    if asked is None:
        hubs = {int(i): linked(int(i)) for i in np.linspace(0, len(sets) - 1, min(len(sets), 5)).astype(int)}
        hub = max(hubs, key=lambda i: len(hubs[i]))
        links += [(int(ids[hub]), int(ids[j])) for j in hubs[hub]]
        asked = np.setdiff1d(np.arange(len(sets)), np.append(hubs[hub], hub))
    for i in asked:
        links += [(int(ids[i]), int(ids[j])) for j in linked(int(i))]
    return links


def _confirm(texts: DataFrame, threshold: int, shingle_words: int) -> DataFrame:
    """Exact links among the rows ``(doc_id, text, part, asked)`` of each part."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sets = table["doc_id"].to_numpy(), []
        for chunk in table["text"].chunks:
            for block in blocks(chunk, SPACED_FOLDED):
                sets += list(shingle_sets(block, shingle_words))
        full = np.flatnonzero([len(s) > 0 for s in sets])
        asked = table["asked"].to_numpy()[full]
        asked = None if asked.all() else np.flatnonzero(asked)
        links = exact_links(ids[full], [sets[i] for i in full], asked, threshold) if len(full) > 1 else []
        src, dst = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return texts.groupBy("part").applyInArrow(run, _EDGES)


def _confirmed(docs: DataFrame, clusters: DataFrame, threshold: int, group_shingles: int, shingle_words: int) -> DataFrame:
    """Exact links inside ``clusters(doc_id, cluster, n_shingles)``.

    A cluster of more than ``group_shingles`` shingles is dealt to several
    parts, each with the cluster's first document beside its own.  What these
    parts leave unconnected to the cluster's largest group is then compared
    with all of the cluster, block by block.
    """
    sizes = clusters.groupBy("cluster").agg(
        F.count("*").alias("docs"), F.ceil(F.sum("n_shingles") / group_shingles).alias("parts")
    ).filter("docs > 1")
    placed = clusters.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), "parts"))
    texts = stored(
        docs.join(placed, "doc_id").select("doc_id", "text", "cluster", "parts", "own"), "clustered-texts"
    )
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    first = texts.withColumn("own", F.explode(F.when(F.col("doc_id") == F.col("cluster"), every).otherwise(F.array("own"))))
    links = stored(_confirm(first.select(
        "doc_id", "text", F.struct("cluster", "own").alias("part"), F.lit(True).alias("asked")), threshold, shingle_words), "links")
    large = texts.filter("parts > 1")
    if large.select("cluster").isEmpty():
        return links
    groups = connected_components(large.select(F.col("doc_id").alias("node")), links)
    large = large.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id")
    counts = large.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    large = stored(large.join(largest, "cluster"), "large-clusters")
    open_ = large.filter("component != largest").withColumn("asks", F.col("own"))
    asking = open_.select("doc_id", "text", "cluster", "asks", F.explode(every).alias("own"), F.lit(True).alias("asked"))
    asks = open_.select("cluster", "asks").distinct()
    answering = large.join(asks, "cluster").select("doc_id", "text", "cluster", "asks", "own", F.lit(False).alias("asked"))
    both = asking.unionByName(answering).select("doc_id", "text", F.struct("cluster", "asks", "own").alias("part"), "asked")
    return links.unionByName(_confirm(both, threshold, shingle_words))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD,
                    recall: float = TARGET_RECALL, group_shingles: int = GROUP_SHINGLES,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per row of ``docs``.

    Words stand between white space, with A-Z in lower case; a shingle is a run
    of ``shingle_words`` of them.  ``component_id``
    is the smallest id that a document is linked with through any number of
    links, itself included; ``kept`` marks that document.  Texts without words
    are linked with nothing and kept.  Rows that share an id count as one
    document.  A row without an id takes the component of a document with the
    same set of shingles, and is kept only if there is none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(docs, trees_for(recall, threshold), shingle_words), "profiles")
    marks = ["mark1", "mark2", "n_shingles"]
    full = profiles.filter("n_shingles > 0")
    first = full.groupBy(marks).agg(F.min("doc_id").alias("first_id"))
    leaders = full.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
    meetings = _candidates(leaders, threshold)
    ids = leaders.select(F.col("doc_id").alias("node"))
    clusters = connected_components(ids, meetings).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    clusters = clusters.join(leaders.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")), "doc_id")
    groups = connected_components(ids, _confirmed(docs, clusters, threshold, group_shingles, shingle_words))
    located = first.join(groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left")
    out = profiles.select("doc_id", *marks).join(located.drop("first_id"), marks, "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates."""
    copies = near_duplicates(docs, id_col, text_col, shingle_words=shingle_words).filter(~F.col("kept"))
    copies = copies.select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[id_col].cast("long") == copies["_copy"], "left_anti")
