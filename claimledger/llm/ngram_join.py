"""Groups of documents that share most of their word n-grams, by T-occurrence search.

Two documents are linked when their sets of ``words``-word shingles have a Jaccard
similarity of ``threshold`` percent or more.  A partner of a document then occurs
on at least ``T`` of the inverted lists of its shingles.  *DivideSkip* finds it:
the short lists are merged with a heap that skips ahead, the long ones are only
probed, by binary search, for what the merge has found.

To search in tasks of bounded size, documents that may be linked have to meet.
Any two that are share a shingle among the few rarest of each, whatever the order
of the shingles is, as long as it is the same for all.  So:

1. One pass over the texts stores a fingerprint of each set and its lowest
   shingle hashes.  Documents with equal sets are one from here on.
2. These hashes are counted and ordered from rare to common.  Most documents have
   enough shingles of their own and need no search.  The others are joined to
   clusters by the rare shingles that they share.  Chance meetings would chain
   unrelated documents to clusters that grow with the corpus, so two documents on
   a short list are joined only if the parities of their sets allow a link.
3. Each cluster is searched as described.  Large ones are searched in parts: every
   part with the cluster's first document, then whatever that left unconnected
   against all parts.

The order decides only which documents meet, never which are linked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimledger.llm.frames import releasing, stored
from claimledger.llm.words import SPACED_FOLDED, Block, blocks, mix, window_hashes
from claimledger.operators.graph import connected_components
from claimledger.session import broadcast_if_small

WORDS = 3
THRESHOLD = 90  # percent
COUNTED = 0.3  # share of all shingles that is counted; the rarest are chosen among these
PART_SHINGLES = 500_000
PROBE_COST = 0.01  # of a binary search against a step of the merge; sets how many lists count as long

PAIRED = 100  # documents with a shingle, up to which they are compared in pairs

DENSE = 2_000  # numbers on the lists to merge, from which on sorting them beats the heap

_LIMIT = int(COUNTED * 2**64) - 2**63
_MARKS = ["n_shingles", "mark1", "mark2"]
_PARITY = ["parity0", "parity1", "parity2", "parity3"]
_EDGES = "src long, dst long"


def shingle_sets(block: Block, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted signed hashes; all words of a shorter text form one shingle."""
    runs = window_hashes(block.hashes, words)
    for begin, end in zip(block.first[:-1], block.first[1:]):
        size = end - begin
        found = runs[begin:end - words + 1] if size >= words else window_hashes(block.hashes[begin:end], size)[:size]
        yield np.unique((found ^ np.uint64(2**63)).view(np.int64))


def parities(mixed: np.ndarray) -> list[int]:
    """256 bits: whether an odd number of the set's shingles falls on each.

    Every shingle that only one of two sets has changes one bit, so the sets
    differ in at least as many shingles as their parities do in bits.
    """
    odd = np.bincount((mixed & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).tolist()


def rarest(size: int, threshold: int) -> int:
    """How many of its rarest shingles a set of ``size`` must show to meet every partner."""
    return size + threshold * -size // 100 + 1


def _profiles(docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Size, fingerprint and lowest shingles of each text; ``n_counted`` of these are below the limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3), SPACED_FOLDED):
                marks, lowest, ends = [], [], [0]
                for s in shingle_sets(block, words):
                    counted = int(np.searchsorted(s, _LIMIT))
                    raw = s.view(np.uint64)
                    mixed = mix(raw)
                    marks.append((len(s), counted, int(s.sum()), int(np.bitwise_xor.reduce(mixed).astype(np.int64)), *parities(mixed)))
                    lowest.append(s[:max(counted, rarest(len(s), threshold))] if len(s) else s)
                    ends.append(ends[-1] + len(lowest[-1]))
                same = [batch.column(i).slice(block.row, block.rows) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    same + [pa.array(c, pa.int64()) for c in zip(*marks)]
                    + [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lowest)))],
                    ["row", "doc_id", "text_key", "n_shingles", "n_counted", "mark1", "mark2", *_PARITY, "lowest"])

    return docs.select("row", "doc_id", "text_key", "text").mapInArrow(
        releasing(run), "row long, doc_id long, text_key long, n_shingles long, n_counted long, mark1 long, mark2 long, "
        + "".join(f"{c} long, " for c in _PARITY) + "lowest array<long>")


def _shared(postings: DataFrame, sets: int) -> DataFrame:
    """``postings(row, shingle, ...)`` of shingles on more than one row, with their number ``df``.

    Shingles on more than a thousandth of all sets are few, so they are sent to
    the postings; no task gathers the postings of a common shingle.
    """
    counts = stored(postings.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1"), "shingle-counts")
    common = broadcast_if_small(counts.filter(F.col("df") > max(sets // 1000, 100)))
    others = postings.join(common, "shingle", "left_anti").join(counts, "shingle")
    return postings.join(common, "shingle").unionByName(others)


def _possible_links(met: DataFrame, leaders: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``(src, dst)`` of rows that share a shingle of ``met`` and differ little enough to be linked."""
    sides = met.join(leaders.select("row", F.struct("n_shingles", *_PARITY).alias("set")), "row")
    a, b = (sides.select("shingle", F.col("row").alias(row), F.col("set").alias(one)) for row, one in (("src", "a"), ("dst", "b")))
    bits = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _PARITY), F.lit(0))
    differ = F.greatest(bits, F.abs(F.col("a.n_shingles") - F.col("b.n_shingles")))
    # Of a link's union, at most 100 - threshold percent are in one set only.
    allowed = differ * (100 + threshold) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - threshold)
    return a.join(b, "shingle").filter((F.col("src") < F.col("dst")) & allowed).select("src", "dst").distinct()


def _clusters(leaders: DataFrame, threshold: int) -> DataFrame:
    """``(row, cluster)`` of the sets that share one of their rarest shingles with another set."""
    postings = leaders.select("row", "n_shingles", "n_counted", F.explode("lowest").alias("shingle"))
    shared = _shared(postings, leaders.count())
    counted, one_set = F.col("shingle") < _LIMIT, Window.partitionBy("row")
    by_rarity = F.row_number().over(one_set.orderBy(~counted, "df", "shingle"))
    alone = F.col("n_counted") - F.sum(counted.cast("long")).over(one_set)
    needed = F.expr(f"n_shingles + floor(-n_shingles * {threshold} / 100) + 1")
    met = shared.withColumn("place", by_rarity + alone).filter(~counted | (F.col("place") <= needed))
    # Shingles become nodes below zero; rows are numbered from zero.
    met = stored(met.select("row", "shingle", "df"), "rare-shingles")
    common = met.filter(F.col("df") > PAIRED).select(F.col("row").alias("src"), F.col("shingle").bitwiseOR(F.lit(-2**63)).alias("dst"))
    edges = stored(_possible_links(met.filter(F.col("df") <= PAIRED), leaders, threshold).unionByName(common), "possible-links")
    rows = edges.select(F.explode(F.array("src", "dst")).alias("node")).filter("node >= 0")
    groups = connected_components(rows, edges)
    return groups.select(F.col("node").alias("row"), F.col("component").alias("cluster"))


def merge_skip(lists: list[np.ndarray], least: int) -> dict[int, int]:
    """Numbers on at least ``least`` of the sorted lists, with how many lists hold them."""
    found, at, lists = {}, [0] * len(lists), [numbers.tolist() for numbers in lists]
    heap = [(numbers[0], i) for i, numbers in enumerate(lists)]
    heapify(heap)
    while len(heap) >= least:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heappop(heap)[1])
        if len(popped) >= least:
            found[top] = len(popped)
            for i in popped:
                at[i] += 1
        else:  # nothing before the least-th list's number can be on enough lists
            while len(popped) < least - 1:
                popped.append(heappop(heap)[1])
            for i in popped:
                at[i] = bisect_left(lists[i], heap[0][0], at[i])
        for i in popped:
            if at[i] < len(lists[i]):
                heappush(heap, (lists[i][at[i]], i))
    return found


def divide_skip(lists: list[np.ndarray], least: int) -> dict[int, int]:
    """As ``merge_skip``, but the longest lists are only probed for what the others bring up."""
    if len(lists) < least:
        return {}
    lists = sorted(lists, key=len)
    n_long = min(least - 1, int(least / (PROBE_COST * math.log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    if sum(map(len, short)) < DENSE:
        merged = merge_skip(short, least - n_long)
        numbers, times = np.array(list(merged), dtype=np.int64), np.array(list(merged.values()), dtype=np.int64)
    else:  # lists of a dense group: hardly anything could be skipped
        numbers, times = np.unique(np.concatenate(short), return_counts=True)
    for left, other in zip(range(n_long, 0, -1), long):
        open_ = times + left >= least
        numbers, times = numbers[open_], times[open_]
        if not len(numbers):
            break
        times += other[np.minimum(np.searchsorted(other, numbers), len(other) - 1)] == numbers
    return {n: t for n, t in zip(numbers.tolist(), times.tolist()) if t >= least}


class Index:
    """Inverted lists over the shingle sets of one task, which are numbered by rising size."""

    def __init__(self, sets: list[np.ndarray], threshold: int):
        self.size = np.array([len(s) for s in sets])
        self.threshold = threshold
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.numbers = np.repeat(np.arange(len(sets)), self.size)[np.argsort(codes, kind="stable")]
        self.ends = np.append(0, np.cumsum(np.bincount(codes)))
        self.codes = np.split(codes, np.cumsum(self.size)[:-1])

    def partners(self, i: int, wanted: np.ndarray) -> list[int]:
        """The sets linked with set ``i`` among those marked in ``wanted``."""
        own, t = int(self.size[i]), self.threshold
        wanted = wanted & (100 * self.size >= t * own) & (t * self.size <= 100 * own)
        begin, end = self.ends[self.codes[i]], self.ends[self.codes[i] + 1]
        begin, end = begin[end > begin + 1], end[end > begin + 1]  # on the others, set i is alone
        starts = np.append(0, np.cumsum(end - begin))
        numbers = self.numbers[np.arange(starts[-1]) + np.repeat(begin - starts[:-1], end - begin)]
        left = wanted[numbers]
        ends = np.append(0, np.cumsum(left))[starts]
        numbers = numbers[left]
        lists = [numbers[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()) if b > a]
        found = divide_skip(lists, -(-t * own // 100))
        return [j for j, both in found.items() if 100 * both >= t * (own + int(self.size[j]) - both)]


def connecting_links(index: Index, asking: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect what all links of the ``asking`` sets connect.

    A set asks only for sets that it is not connected with yet, so a group of
    near copies is found by few searches.
    """
    group = np.arange(len(index.size))
    for i in asking:
        for j in index.partners(i, group != group[i]):
            yield i, j
            group[group == group[j]] = group[i]


def _search(texts: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links within each cell of ``texts(row, text, cell, asks)``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for chunk in table["text"].chunks for block in blocks(chunk, SPACED_FOLDED) for s in shingle_sets(block, words)]
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        rows, asks = table["row"].to_numpy()[order], table["asks"].to_numpy(zero_copy_only=False)[order]
        links = connecting_links(Index([sets[i] for i in order], threshold), np.flatnonzero(asks).tolist())
        ends = np.array(list(links), dtype=np.int64).reshape(-1, 2)
        return pa.table({"src": rows[ends[:, 0]], "dst": rows[ends[:, 1]]})

    return texts.groupBy("cell").applyInArrow(run, _EDGES)


def _links(docs: DataFrame, members: DataFrame, words: int, threshold: int, part_shingles: int) -> DataFrame:
    """Links that connect all linked sets of ``members(row, doc_id, text_key, n_shingles, cluster)``."""
    sizes = members.groupBy("cluster").agg(
        F.count("*").alias("sets"), F.min("row").alias("first"), F.ceil(F.sum("n_shingles") / part_shingles).alias("parts"))
    members = members.join(sizes.filter("sets > 1"), "cluster").drop("sets", "n_shingles")
    same = docs["doc_id"].eqNullSafe(members["doc_id"]) & (docs["text_key"] == members["text_key"])
    texts = docs.join(members, same).select("row", "text", "cluster", "first", "parts").dropDuplicates(["row"])
    texts = stored(texts.withColumn("part", F.pmod(F.xxhash64("row"), "parts")), "cluster-texts")
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = texts.withColumn("part", F.explode(F.when(F.col("row") == F.col("first"), every).otherwise(F.array("part"))))
    links = stored(_search(dealt.select(
        "row", "text", F.struct("cluster", "part").alias("cell"), F.lit(True).alias("asks")), words, threshold), "links")
    large = texts.filter("parts > 1")
    if large.isEmpty():
        return links
    groups = connected_components(large.select(F.col("row").alias("node")), links).withColumnRenamed("node", "row")
    large = large.join(groups, "row")
    counts = large.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    large = stored(large.join(largest, "cluster"), "large-clusters")
    open_ = large.filter("component != largest")
    asking = open_.select("row", "text", "cluster", F.col("part").alias("from"), F.explode(every).alias("part"), F.lit(True).alias("asks"))
    asked = large.join(open_.select("cluster", F.col("part").alias("from")).distinct(), "cluster")
    # A set that asks its own part is there already.
    asked = asked.filter((F.col("component") == F.col("largest")) | (F.col("part") != F.col("from")))
    both = asking.unionByName(asked.select("row", "text", "cluster", "from", "part", F.lit(False).alias("asks")))
    cells = both.select("row", "text", F.struct("cluster", "from", "part").alias("cell"), "asks")
    return links.unionByName(_search(cells, words, threshold))


def join_by_ngrams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   threshold: int = THRESHOLD, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Words stand between white space, with A-Z in lower case.  ``component_id`` is
    the smallest id that a document reaches through any number of links, its own
    included.  Null texts and texts without words have no shingles and no links.
    Rows are told apart by their text, not by their id: repeated rows get equal
    results, and a row without an id takes the smallest one of its group, if any.
    """
    text = F.col(text_col)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    profiles = stored(_profiles(docs.withColumn("row", F.monotonically_increasing_id()), words, threshold), "shingles")
    full = profiles.filter("n_shingles > 0")
    sets = stored(full.groupBy(_MARKS).agg(F.min("row").alias("row"), F.min("doc_id").alias("least"), F.count("*").alias("copies")), "sets")
    leaders = full.join(sets.select("row"), "row", "left_semi")
    leaders = stored(leaders.select("row", "doc_id", "text_key", "n_shingles", "n_counted", *_PARITY, "lowest"), "leaders")
    clusters = _clusters(leaders, threshold)
    members = leaders.select("row", "doc_id", "text_key", "n_shingles").join(clusters, "row")
    links = _links(docs, members, words, threshold, part_shingles)
    groups = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    grouped = sets.join(groups.withColumnRenamed("node", "row"), "row", "left").filter("copies > 1 or component is not null")
    grouped = grouped.withColumn("component", F.coalesce("component", "row"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = broadcast_if_small(grouped.join(least, "component").select(*_MARKS, "component_id"))
    return profiles.select("doc_id", *_MARKS).join(placed, _MARKS, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
