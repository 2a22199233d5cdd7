"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form.  Other words of the
same text may reveal whose it is: a name that stands with one address in several
texts, and hardly anywhere else, gives the address away even after it is removed.
Document counts measure this: the probability of the value, given the word.
Words above ``DISCLOSURE`` are removed from the texts with the value, or
generalised if they are numbers.

The texts are read twice: for the values with the words beside them, and for
the number of texts with each word.  Only counts and short rows are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import append_columns, releasing, stored, without
from claimledger.llm.words import ALPHANUMERIC_FOLDED, blocks, word_hashes

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
DISCLOSURE = 0.8
ROWS_AT_ONCE = 500

_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[^0-9]")
_WORD = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: a name, ``@`` and a domain with a dot.  Linear, also in runs without ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _NAME:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def private_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each value, sorted; kinds as numbers of ``KINDS``, characters as code points."""
    if not text or not _HINT.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and not p[:-9].strip("0") for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def _value(text: str, start: int, kind: int, end: int) -> str:
    """The value in one form, however it is written."""
    found = text[start:end]
    return f"{kind}:{found.lower() if kind == 0 else _DIGITS.sub('.' if kind == 1 else '', found)}"


def _other_words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The words of more than two characters that belong to no value."""
    at, covered = 0, 0
    for m in _WORD.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        if m.start() >= covered and m.end() - m.start() > 2:
            yield m


_SPANS = "spans array<struct<start:int,kind:int,end:int>>"
_WORDS = "vals array<string>, starts array<int>, ends array<int>, words array<long>"


def _found(docs: DataFrame) -> DataFrame:
    """Values of ``docs(doc_id, text)`` and the other words beside them, with the text's hash to tell rows apart."""
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            spans, values, size, starts, ends, words = [], [], [0], [], [], []
            for text in batch.column(1).to_pylist():
                spans.append(private_spans(text))
                values.append(sorted({_value(text, *s) for s in spans[-1]}))
                for m in _other_words(text, spans[-1]) if spans[-1] else ():
                    starts.append(m.start())
                    ends.append(m.end())
                    words.append(m[0].encode())
                size.append(len(words))
            offsets = np.cumsum([0, *map(len, words)], dtype=np.int64)
            hashes = word_hashes(np.frombuffer(b"".join(words), dtype=np.uint8), offsets, ALPHANUMERIC_FOLDED)[0].view(np.int64)
            rows = pa.array(size, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2),
                pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in spans], pa.list_(kind)),
                pa.array(values, pa.list_(pa.string())), pa.ListArray.from_arrays(rows, pa.array(starts, pa.int32())),
                pa.ListArray.from_arrays(rows, pa.array(ends, pa.int32())), pa.ListArray.from_arrays(rows, pa.array(hashes)),
            ], ["doc_id", "text_key", "spans", "vals", "starts", "ends", "words"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(releasing(run), f"doc_id long, text_key long, {_SPANS}, {_WORDS}")


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: the number of texts with every word hash, summed up within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, size = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            all_words, place = np.unique(np.concatenate(words), return_inverse=True)
            return all_words, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)

        for batch in batches:
            for block in blocks(batch.column(0), ALPHANUMERIC_FOLDED):
                once = [np.unique(block.hashes[i:j]) for i, j in zip(block.first[:-1], block.first[1:])]
                w, n = np.unique(np.concatenate(once), return_counts=True)
                words.append(w)
                counts.append(n)
                size += len(w)
                if size > 2_000_000:
                    w, n = merged()
                    words, counts, size = [w], [n], len(w)
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)), pa.array(n)], ["word", "n"])
                        words, counts, size = [], [], 0
        if words:
            w, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(releasing(run), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def revealing_words(texts: DataFrame, counts: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(text_key, hidden)``: the words of each text that reveal one of its values.

    ``texts(text_key, copies, vals, words)`` has a row per different text with
    values, ``counts(word, n)`` the number of texts with each word, copies
    included.  A word reveals a value if whoever reads it can tell the value:
    ``p(value | word)``, by the texts with both among the texts with the word, is
    at least ``disclosure``.  As few texts may hold the word, half a text more is
    counted on either side; a word of a single text is thus no evidence.  Texts
    without the word have no influence, however many there are.
    """

    def share(both: str) -> F.Column:
        return (F.col(both) + 0.5) / (F.col("n") + 1)

    seen = texts.select("text_key", "copies", F.explode(F.array_distinct("words")).alias("word"))
    inside = seen.groupBy("word").agg(F.count("*").alias("inside"), F.sum(F.col("copies") - 1).alias("again"))
    inside = inside.join(counts, "word").select("word", "inside", (F.col("n") - F.col("again")).alias("n"))
    # Words that stand without any value too often to reveal one.
    close = inside.filter(share("inside") >= disclosure).select("word", "n")
    values = texts.select("text_key", F.explode("vals").alias("value"))
    pairs = stored(seen.join(close, "word").join(values, "text_key").select("text_key", "value", "word", "n"), "word-pairs")
    both = pairs.groupBy("value", "word").agg(F.count("*").alias("both"), F.first("n").alias("n"))
    revealing = both.filter(share("both") >= disclosure).select("value", "word")
    return pairs.join(revealing, ["value", "word"]).groupBy("text_key").agg(F.collect_set("word").alias("hidden"))


def _places(batch: pa.RecordBatch) -> list[pa.Array]:
    """Where the hidden words of each row stand; null if it has none."""
    out = []
    for starts, ends, words, hidden in zip(*(batch.column(c) for c in ("starts", "ends", "words", "hidden"))):
        if not hidden.is_valid:
            out.append(None)
            continue
        at = np.flatnonzero(np.isin(words.values.to_numpy(), hidden.values.to_numpy()))
        starts, ends = starts.values.to_numpy()[at].tolist(), ends.values.to_numpy()[at].tolist()
        out.append([{"start": s, "end": e} for s, e in zip(starts, ends)])
    return [pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, spans, terms)`` for every row of ``docs``.

    ``spans`` holds ``(start, kind, end)`` of the values, kinds numbered as in
    ``KINDS``; ``terms`` holds ``(start, end)`` of revealing words.  Positions
    count code points, ends are exclusive.  ``text_key`` is ``xxhash64`` of the
    text.  Null and empty texts hold nothing; equal rows get equal results.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(_found(docs), "private")
    private = found.filter(F.size("vals") > 0)
    texts = stored(private.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("vals").alias("vals"), F.first("words").alias("words")), "private-texts")
    hidden = stored(revealing_words(texts, _word_counts(docs)), "hidden-words")
    placed = append_columns(private.join(hidden, "text_key", "left"), _places, "terms array<struct<start:int,end:int>>", ROWS_AT_ONCE)
    columns = ["doc_id", "text_key", "spans", "terms"]
    others = found.filter(F.size("vals") == 0).withColumn("terms", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return placed.select(columns).unionByName(others.select(columns))


def _sanitised(text: str, spans: list[tuple[int, int, int]], terms: list[dict]) -> str:
    marks = [(start, end, f"<{KINDS[kind]}>") for start, kind, end in spans]
    marks += [(t["start"], t["end"], "<number>" if text[t["start"]:t["end"]].isdigit() else f"<{TERM}>") for t in terms]
    out, done = [], 0
    for start, end, label in sorted(marks):
        if start >= done:
            out += [text[done:start], label]
        done = max(done, end)  # values may overlap: what any of them covers goes
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing words in ``text_col`` replaced by their kind.

    Null and empty texts stay as they are; repeated rows are all kept and cleaned alike.
    """
    terms = find_private(docs, id_col, text_col).filter("terms is not null").dropDuplicates(["doc_id", "text_key"])
    terms = terms.select("doc_id", "text_key", "terms")
    others = F.struct(*[docs[c] for c in without(docs, [text_col])])  # boxed, so that no name can clash
    boxed = docs.select(others.alias("others"), docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))

    def mark(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([bool(private_spans(t.as_py())) for t in batch.column("text")], pa.bool_())]

    marked = append_columns(boxed, mark, "private boolean")
    # Only texts with personal data are shuffled to meet their revealing words.
    private = marked.filter("private")
    same = private["id"].eqNullSafe(terms["doc_id"]) & (F.xxhash64(private["text"]) == terms["text_key"])

    @F.pandas_udf("string")
    def clean(texts: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([_sanitised(t, private_spans(t), [] if w is None else w) for t, w in zip(texts, words)], dtype=object)

    cleaned = private.join(terms, same, "left").select("others", clean("text", "terms").alias("text"))
    everything = marked.filter("not private").select("others", "text").unionByName(cleaned)
    return everything.select(*[F.col("text").alias(c) if c.lower() == text_col.lower() else F.col("others")[c].alias(c)
                               for c in docs.columns])
