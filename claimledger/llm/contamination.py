"""Benchmark passages in training documents, found with suffix arrays.

Each task sorts the word positions of its documents by the words that follow
them: a suffix array per block of text.  Every suffix of every benchmark item
is then located by narrowing its range of the array word by word with binary
searches, which yields all its occurrences at once.  From each occurrence on, a
binary search in the suffix array of the benchmark finds the item that agrees
with the document for longest.  A document word is *hit*
when it lies in an occurrence of ``window`` consecutive item words; an item of
fewer words counts as one window.

The documents are read once and never shuffled.  The benchmark is sent to the
tasks in parts of at most about ``PART_BYTES`` of text; a larger benchmark
takes one pass over the documents per part.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import append_columns, stored, without
from claimledger.llm.words import ALPHANUMERIC_FOLDED, Block, Spans, blocks, mix, word_hashes

WINDOW = 13
PART_BYTES = 8_000_000

_FIELDS = (
    "n_words long, hit_runs array<struct<first:int,n_words:int>>, item_ids array<long>, "
    "passages array<struct<doc_word:int,item_id:long,item_word:int,n_words:int>>"
)


class TestSuffixes(NamedTuple):
    """The distinct windows of a part of the benchmark, and its suffix array.

    ``text`` holds the words of all items; a number that is no word ends each item.
    """

    words: np.ndarray  # uint64[windows, WINDOW], zero beyond a window's length
    length: np.ndarray
    place: np.ndarray  # first position of the window in ``text``
    owners: np.ndarray  # item numbers, window after window
    first_owner: np.ndarray  # where each window's items begin in ``owners``
    text: np.ndarray
    order: np.ndarray  # positions in ``text``, sorted by the words from there on
    item_of_word: np.ndarray
    item_start: np.ndarray
    item_ids: list


def benchmark_suffixes(items: list[tuple[int | None, str | None]], window: int) -> TestSuffixes:
    """Every suffix of the items' words, cut to ``window`` words."""
    texts = [(text or "").encode() for _, text in items]
    offsets = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    hashes, _, _, first = word_hashes(data, offsets, ALPHANUMERIC_FOLDED)
    number = np.arange(len(items))
    text = np.insert(hashes, first[1:], number.astype(np.uint64))
    start, end = first[:-1] + number, first[1:] + number
    item_of_word = np.repeat(number, end - start + 1)
    place = np.arange(len(text))
    left = end[item_of_word] - place  # words from here to the item's end
    whole = (left >= window) | (left > 0) & (place == start[item_of_word])
    place, length = place[whole], np.minimum(left[whole], window)
    words = np.zeros((len(place), window), dtype=np.uint64)
    for j in range(window):
        inside = length > j
        words[inside, j] = text[place[inside] + j]
    key = length.astype(np.uint64)
    for j in range(window):
        key = mix(key ^ words[:, j])
    _, kept, group = np.unique(key, return_index=True, return_inverse=True)
    owners = np.unique(np.stack([group, item_of_word[place]], axis=1), axis=0) if len(place) else np.zeros((0, 2), int)
    return TestSuffixes(
        words[kept], length[kept], place[kept], owners[:, 1], np.searchsorted(owners[:, 0], np.arange(len(kept) + 1)),
        text, suffix_array(text, int((end - start).max(initial=0)) + 1), item_of_word, start, [i for i, _ in items],
    )


def suffix_array(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` (or more) words from there on, by prefix doubling."""
    n = len(hashes)
    key, reach = hashes, 1
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        ordered = key[order]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.concatenate(([True], ordered[1:] != ordered[:-1])), dtype=np.uint64)
        if rank[order[-1]] == n:
            return order
        key = rank << np.uint64(32)
        key[:-reach] |= rank[reach:]
        reach *= 2


def _narrow(hashes, order, low, high, word, value):
    """Ranges of the suffix array in which word number ``word`` equals ``value``."""
    n = len(hashes)

    def bound(inclusive: bool) -> np.ndarray:
        lo, hi = low.copy(), high.copy()
        while (open_ := lo < hi).any():
            mid = (lo + hi) >> 1
            at = order[np.minimum(mid, n - 1)] + word
            here = hashes[np.minimum(at, n - 1)]
            before = (at >= n) | ((here <= value) if inclusive else (here < value))
            lo = np.where(open_ & before, mid + 1, lo)
            hi = np.where(open_ & ~before, mid, hi)
        return lo

    return bound(False), bound(True)


def occurrences(block: Block, tests: TestSuffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Position in the block and window number of every occurrence inside one document."""
    hashes = block.hashes
    none = np.zeros(0, dtype=np.int64)
    if not len(hashes) or not len(tests.length):
        return none, none
    order = suffix_array(hashes, window)
    head = hashes[order]
    low = np.searchsorted(head, tests.words[:, 0], side="left")
    high = np.searchsorted(head, tests.words[:, 0], side="right")
    for word in range(1, window):
        left = np.flatnonzero((low < high) & (tests.length > word))
        if not len(left):
            break
        low[left], high[left] = _narrow(hashes, order, low[left], high[left], word, tests.words[left, word])
    number = high - low
    which = np.repeat(np.arange(len(number)), number)
    at = order[np.arange(len(which)) + np.repeat(low - np.cumsum(number) + number, number)]
    ends = block.first[np.searchsorted(block.first, at, side="right")]
    inside = at + tests.length[which] <= ends
    return at[inside], which[inside]


def longest_matches(block: Block, at: np.ndarray, tests: TestSuffixes, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Place in the benchmark, and length, of the longest match from each position of the block on.

    The suffixes that agree with a document for longest are next to where it
    would stand in the sorted suffixes.  ``spans`` hashes the benchmark's words.
    """
    here = Spans(block.hashes)
    end = block.first[np.searchsorted(block.first, at, side="right")]
    item_end = np.append(tests.item_start[1:], len(tests.text)) - 1

    def common(place: np.ndarray) -> np.ndarray:
        low = np.zeros(len(at), dtype=np.int64)
        high = np.minimum(end - at, item_end[tests.item_of_word[place]] - place)
        while (low < high).any():
            mid = (low + high + 1) >> 1
            same = here(at, mid) == spans(place, mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    low, high = np.zeros(len(at), dtype=np.int64), np.full(len(at), len(tests.order))
    while (open_ := low < high).any():
        mid = (low + high) >> 1
        place = tests.order[np.minimum(mid, len(tests.order) - 1)]
        same = common(place)
        next_word = block.hashes[np.minimum(at + same, len(block.hashes) - 1)]
        before = (at + same < end) & (tests.text[place + same] < next_word)
        low, high = np.where(open_ & before, mid + 1, low), np.where(open_ & ~before, mid, high)
    left, right = (tests.order[np.clip(i, 0, len(tests.order) - 1)] for i in (low - 1, low))
    n_left, n_right = common(left), common(right)
    return np.where(n_left >= n_right, left, right), np.maximum(n_left, n_right)


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)


def _search(block: Block, tests: TestSuffixes, spans: Spans, window: int) -> list[pa.Array]:
    at, which = occurrences(block, tests, window)
    n, rows = len(block.hashes), block.rows
    doc = np.searchsorted(block.first, at, side="right") - 1

    depth = np.bincount(at, minlength=n + 1) - np.bincount(at + tests.length[which], minlength=n + 1)
    hit = np.zeros(n + 2, dtype=bool)
    hit[1:-1] = np.cumsum(depth)[:n] > 0
    begins = np.flatnonzero(hit[1:-1] & (~hit[:-2] | np.isin(np.arange(n), block.first)))
    stops = np.flatnonzero(hit[1:-1] & (~hit[2:] | np.isin(np.arange(1, n + 1), block.first))) + 1
    run_doc = np.searchsorted(block.first, begins, side="right") - 1

    seen = np.unique(np.stack([doc, which], axis=1), axis=0) if len(at) else np.zeros((0, 2), int)
    number = tests.first_owner[seen[:, 1] + 1] - tests.first_owner[seen[:, 1]]
    owner = np.arange(number.sum()) + np.repeat(tests.first_owner[seen[:, 1]] - np.cumsum(number) + number, number)
    pairs = np.unique(np.stack([np.repeat(seen[:, 0], number), tests.owners[owner]], axis=1), axis=0)
    pairs = pairs[[tests.item_ids[i] is not None for i in pairs[:, 1]]] if len(pairs) else pairs

    turn = np.lexsort((-tests.length[which], at))
    at, which, doc = at[turn], which[turn], doc[turn]
    only = np.concatenate(([True], at[1:] != at[:-1])) if len(at) else np.zeros(0, dtype=bool)
    at, which, doc = at[only], which[only], doc[only]
    place, length = tests.place[which], tests.length[which]
    long = np.flatnonzero(length == window)
    if len(long):
        place[long], length[long] = longest_matches(block, at[long], tests, spans)
    reach = np.maximum.accumulate(at + length)
    head = np.flatnonzero(np.diff(reach, prepend=0) > 0)  # the others lie within an earlier match
    item = tests.item_of_word[place[head]]
    passages = pa.StructArray.from_arrays([
        pa.array(at[head] - block.first[doc[head]], pa.int32()),
        pa.array([tests.item_ids[i] for i in item], pa.int64()),
        pa.array(place[head] - tests.item_start[item], pa.int32()),
        pa.array(length[head], pa.int32()),
    ], ["doc_word", "item_id", "item_word", "n_words"])
    runs = pa.StructArray.from_arrays(
        [pa.array(begins - block.first[run_doc], pa.int32()), pa.array(stops - begins, pa.int32())], ["first", "n_words"]
    )
    return [
        pa.array(np.diff(block.first), pa.int64()),
        _lists(np.bincount(run_doc, minlength=rows), runs),
        _lists(np.bincount(pairs[:, 0], minlength=rows), pa.array([tests.item_ids[i] for i in pairs[:, 1]], pa.int64())),
        _lists(np.bincount(doc[head], minlength=rows), passages),
    ]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with what each text shares with the benchmark.

    Adds, in place of input columns of the same names:

    * ``n_words``: words of the whole text (runs of letters, digits and
      characters beyond ASCII, A-Z in lower case);
    * ``n_hit``: words inside any occurrence of a window;
    * ``item_ids``: the items with an occurring window, ascending and distinct;
    * ``passages``: verbatim matches, each with the item that agrees for longest,
      and their first word in the document and in that item.  Matches within
      a longer one are left out.

    Null and empty texts have no words and no hits; null and empty items match
    nothing; an item without an id counts for the hits but is not listed.
    Repeated rows each get their own result.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    keep = without(docs, ["n_words", "n_hit", "item_ids", "passages"])
    found = docs.select(keep)
    lists = ["hit_runs", "item_ids", "passages"]
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("id", "t"), F.lit(parts)) == part).collect()
        suffixes = benchmark_suffixes(sorted(((r.id, r.t) for r in rows), key=str), window)
        tests = docs.sparkSession.sparkContext.broadcast(tuple(suffixes))  # workers may not have this package

        def compute(batch: pa.RecordBatch, tests=tests) -> list[pa.Array]:
            suffixes = TestSuffixes(*tests.value)
            spans = Spans(suffixes.text)
            made = [_search(b, suffixes, spans, window) for b in blocks(batch.column(text_col), ALPHANUMERIC_FOLDED)]
            return [pa.concat_arrays(a) for a in zip(*made)]

        if part:  # earlier parts' lists wait beside the text while the next part is searched
            found = stored(found.withColumnsRenamed({c: f"{c}_before" for c in lists}), "passages")
        found = append_columns(found, compute, _FIELDS)
        if part:
            found = found.withColumns({c: F.array_union(f"{c}_before", c) if c == "item_ids" else F.concat(f"{c}_before", c)
                                       for c in lists}).drop(*(f"{c}_before" for c in lists))
    # The runs of several parts may overlap: a word counts once.
    covered = F.aggregate(
        F.array_sort("hit_runs"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, r: F.struct(
            (a.n + F.greatest(F.lit(0), r["first"] + r.n_words - F.greatest(a.end, r["first"]))).alias("n"),
            F.greatest(a.end, r["first"] + r.n_words).alias("end"),
        ),
        lambda a: a.n.cast("long"),
    )
    return found.select(*keep, "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "passages")


def is_contaminated(n_hit: F.Column, n_words: F.Column, percent: int = 5) -> F.Column:
    """Whether at least ``percent`` percent of a document's words are hit, and at least one."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    marked = find_passages(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")), benchmark)
    return marked.filter(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")
