"""Remove passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window that also stands in a document with a smaller id is removed.

1. *Confirm.*  Each window is represented by the phrase of ``PHRASE`` words in
   it with the smallest hash.  Equal windows choose equal phrases, so a phrase
   that only one document chose cannot be part of a repeated window.  About one
   phrase in eighteen words is exchanged, combined before the shuffle.
2. *Locate.*  Each document keeps one place of every recurring phrase that it
   chose.  Documents are split into blocks; the phrases at these places are
   compiled into an Aho-Corasick automaton, and the block's documents are
   streamed through it to find all their other places.  An automaton holds only
   the phrases of its own block, so its size is bounded however many phrases
   recur in the corpus, and each text passes one automaton.
3. *Decide.*  The windows around the occurrences are hashed, and the smallest
   document of each window is found by an aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import releasing, stored
from claimledger.llm.words import SPACED, Block, blocks, window_hashes

WINDOW = 50
PHRASE = 16


def _places(block: Block, size: int) -> np.ndarray:
    """Whether ``size`` words from each position on lie in one document."""
    ends = np.repeat(block.first[1:], np.diff(block.first))
    return np.arange(len(ends)) + size <= ends


def chosen_phrases(block: Block, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, phrase hash), with the first such word of the row: the smallest phrase hash of every window."""
    inside = np.flatnonzero(_places(block, window))
    if not len(inside):
        return inside, inside.astype(np.int64), inside
    phrases = least = window_hashes(block.hashes, phrase)
    span, reach = window - phrase + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[:reach - span], least[span - reach:])
    row = np.searchsorted(block.first, inside, side="right") - 1
    value = least[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    row, value, inside = row[new], value[new], inside[new]
    _, kept = np.unique(np.rec.fromarrays([row, value]), return_index=True)
    row, value, inside = row[kept], value[kept], inside[kept]
    near = phrases[inside[:, None] + np.arange(span)] == value[:, None]
    return row, value.view(np.int64), inside + near.argmax(axis=1) - block.first[row]


def _phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), SPACED):
                rows, hashes, places = chosen_phrases(block, window, phrase)
                ids = batch.column(0).take(pa.array(rows + block.row))
                keys = batch.column(2).take(pa.array(rows + block.row))
                yield pa.RecordBatch.from_arrays([ids, keys, pa.array(hashes), pa.array(places, pa.int64())],
                                                 ["doc_id", "text_key", "phrase", "place"])

    return docs.mapInArrow(releasing(run), "doc_id long, text_key long, phrase long, place long")


def locate(block: Block, known: np.ndarray, phrase: int) -> np.ndarray:
    """First words of every occurrence, in the block's documents, of the phrases at the ``known`` words."""
    codes = np.unique(block.hashes, return_inverse=True)[1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for at in known.tolist():
        automaton.add_word(tuple(codes[at:at + phrase]), 1)
    automaton.make_automaton()
    places = []
    for first, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        places += [first + last - phrase + 1 for last, _ in automaton.iter(tuple(codes[first:end]))]
    return np.array(places, dtype=np.int64)


def _windows(suspects: DataFrame, window: int, phrase: int) -> DataFrame:
    """Distinct (doc_id, window hash) of the windows around recurring phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for block in blocks(batch.column(1), SPACED):
                known = lists.slice(block.row, block.rows)
                first = np.repeat(block.first[:-1], known.value_lengths().to_numpy(zero_copy_only=False))
                at = locate(block, first + known.flatten().to_numpy(zero_copy_only=False), phrase)
                n = len(block.hashes)
                depth = np.zeros(n + 1, dtype=np.int64)
                np.add.at(depth, np.maximum(at - (window - phrase), 0), 1)
                np.add.at(depth, at + 1, -1)
                near = np.flatnonzero((np.cumsum(depth)[:n] > 0) & _places(block, window))
                rows = np.searchsorted(block.first, near, side="right") - 1
                hashes = window_hashes(block.hashes, window)[near].view(np.int64)
                pairs = np.unique(np.rec.fromarrays([rows, hashes]))
                ids = batch.column(0).take(pa.array(pairs["f0"] + block.row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.ascontiguousarray(pairs["f1"]))], ["doc_id", "window"])

    return suspects.mapInArrow(releasing(run), "doc_id long, window long")


def _repeats(rows: DataFrame, key: str) -> DataFrame:
    """Keys that more than one document holds, with the smallest of their ids."""
    both = rows.groupBy(key).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    return both.filter("owner < last").select(key, "owner")


def _cut(suspects: DataFrame, window: int) -> DataFrame:
    """Texts without the words that their repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for block in blocks(batch.column(1), SPACED):
                hashes = window_hashes(block.hashes, window).view(np.int64)
                for i in range(block.rows):
                    first, end = block.first[i], block.first[i + 1]
                    again = np.isin(hashes[first:max(first, end - window + 1)], batch.column(2)[block.row + i].values)
                    depth = np.zeros(end - first + 1, dtype=np.int64)
                    depth[:len(again)] += again
                    depth[window:window + len(again)] -= again
                    keep = np.cumsum(depth)[:-1] == 0
                    words = (batch.column(1)[block.row + i].as_py() or "").encode().split()
                    removed.append(len(keep) - int(keep.sum()))
                    kept.append(b" ".join(compress(words, keep.tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "text_key", "n_removed", "kept_text"],
            )

    return suspects.mapInArrow(releasing(run), "doc_id long, text_key long, n_removed long, kept_text string")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                      phrase: int = PHRASE) -> DataFrame:
    """The texts that lose words: ``(doc_id, text_key, n_removed, kept_text)``.

    ``text_key`` is ``xxhash64`` of the text before the cut; ``kept_text`` holds
    the remaining words, joined by one space.  Words stand between ASCII white
    space and are compared as written.  Windows are judged on the input, not on
    what is left of it.  Rows that share an id count as one document; rows
    without an id, null texts and texts shorter than a window stay as they are.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.filter("doc_id is not null").withColumn("text_key", F.xxhash64("text"))
    phrases = stored(_phrases(docs, window, phrase), "phrases")
    recurring = phrases.join(_repeats(phrases, "phrase"), "phrase").groupBy("doc_id", "text_key").agg(
        F.collect_set("place").alias("places"))
    suspects = stored(docs.join(recurring, ["doc_id", "text_key"]).select("doc_id", "text", "places"), "recurring-phrases")
    windows = stored(_windows(suspects, window, phrase), "windows")
    repeated = windows.join(_repeats(windows, "window"), "window").filter("owner < doc_id")
    repeated = repeated.groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    return _cut(suspects.join(repeated, "doc_id").select("doc_id", "text", "windows", F.xxhash64("text")), window)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **sizes: int) -> DataFrame:
    """``docs`` with ``n_removed``, and with ``text_col`` cut where a passage repeats.

    A text that loses nothing is returned unchanged, white space included.
    """
    cut = repeated_passages(docs, id_col, text_col, **sizes).dropDuplicates(["doc_id", "text_key"])
    cut = cut.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("n_removed").alias("_n"), "kept_text")
    rest = [c for c in docs.columns if c.lower() not in ("n_removed", text_col.lower())]
    same = (docs[id_col].cast("long") == cut["_id"]) & (F.xxhash64(docs[text_col]) == cut["_key"])
    return docs.join(cut, same, "left").select(
        *[docs[c] for c in rest], F.coalesce(cut["kept_text"], docs[text_col]).alias(text_col),
        F.coalesce(cut["_n"], F.lit(0)).alias("n_removed"),
    )
