"""Language identification: word frequencies first, shorter and shorter character runs for unseen words.

The model is fitted on a bounded sample of labelled texts: per language, the
log frequencies of words and of character runs of one to ``LONGEST`` letters.
A known word is scored by its frequency in each language.  An unseen word is
scored by the runs that cover it: at each letter the longest known run that
begins there, so rare words fall back to shorter runs.  A text gets the
language with the highest sum.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimledger.llm.frames import append_columns

SAMPLE_TEXTS = 2_000  # texts per language, in expectation
MAX_WORDS = 200_000  # shared out evenly among the languages
MAX_RUNS = 100_000
LEAST_SHARE = 1_000  # words, and runs, of each language, however many there are
LONGEST = 5
REMEMBERED = 300_000  # words a task keeps scores of
REMEMBERED_SCORES = 30_000_000  # one per word and language
UNSEEN = 0.3  # occurrences that a name counts as having where it was not seen
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


def _has_letter(word: str) -> bool:
    """Whether any character is a letter and not, say, a fraction."""
    return any(map(str.isalpha, word))


class LanguageModel(NamedTuple):
    """``words`` and ``runs`` give a row ``i``; its scores are the entries ``first[i]:first[i + 1]``.

    An entry says by how much the log frequency in a language exceeds that of
    an unseen name, which is the same in all languages.
    """

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    first: np.ndarray
    language: np.ndarray
    score: np.ndarray


def _scores(rows: list, numbers: dict[str, int]) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """Names with their rows, and the row, language and score of each entry, by row."""
    names: dict[str, int] = {}
    for r in rows:
        names.setdefault(r.name, len(names))
    row = np.array([names[r.name] for r in rows], dtype=np.int64)
    lang = np.array([numbers[r.lang] for r in rows], dtype=np.int64)
    n = np.array([r.n for r in rows], dtype=np.float64)
    totals = np.bincount(lang, weights=n, minlength=len(numbers))
    order = np.argsort(row, kind="stable")
    score = np.log1p(n / totals[lang] * totals.max(initial=0) / UNSEEN)
    return names, row[order], lang[order], score[order]


def _most_frequent(counted: DataFrame, share: int) -> list:
    """About ``share`` rows ``(lang, name, n)`` of each language, the highest ``n`` first; ties at the end are drawn by name."""
    levels = counted.groupBy("lang", "n").agg(F.count("*").alias("ties"))
    above = F.sum("ties").over(Window.partitionBy("lang").orderBy(F.desc("n"))) - F.col("ties")
    levels = levels.withColumn("above", above).filter(F.col("above") < share)
    draw = F.pmod(F.xxhash64("name"), F.lit(1 << 30)) / (1 << 30)
    return counted.join(F.broadcast(levels), ["lang", "n"]).filter(draw * F.col("ties") < share - F.col("above")).select(
        "lang", "name", "n").collect()


def fit(texts: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model of ``texts(text, lang, key)``; ``key`` picks the sample and should be unique.

    Rows without a language or text are ignored.
    """
    texts = texts.filter("lang is not null and text is not null")
    found = texts.groupBy("lang").agg(F.count("*").alias("size")).collect()
    sizes = texts.sparkSession.createDataFrame([tuple(r) for r in found], "lang string, size long")
    languages = sorted(r.lang for r in found)
    shares = [max(LEAST_SHARE, most // max(1, len(languages))) for most in (MAX_WORDS, MAX_RUNS)]
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    # A label may hold most rows, so the few sizes go to the texts and not the texts to their label.
    sample = texts.join(F.broadcast(sizes), "lang").filter(draw * F.col("size") < sample_texts)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    counted = sample.select("lang", words.alias("name")).groupBy("lang", "name").agg(F.count("*").alias("n"))
    counted = counted.cache()
    best = _most_frequent(counted, shares[0])
    marked = F.concat(F.lit("^"), "name", F.lit("$"))
    runs = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.length(marked)), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(marked) - i + 1)), lambda k: F.substring(marked, i, k)))))
    parts = counted.filter(F.length("name") <= 50).select("lang", "n", runs.alias("name")).groupBy("lang", "name").agg(
        F.sum("n").alias("n")).cache()
    pieces = _most_frequent(parts, shares[1])
    parts.unpersist()
    counted.unpersist()
    numbers = {lang: i for i, lang in enumerate(languages)}
    words, *of_words = _scores(best, numbers)
    runs, *of_runs = _scores(pieces, numbers)
    of_runs[0] += len(words)
    row, language, score = map(np.concatenate, zip(of_words, of_runs))
    first = np.searchsorted(row, np.arange(len(words) + len(runs) + 1))
    return LanguageModel(languages, words, {k: v + len(words) for k, v in runs.items()}, first, language, score)


class Scorer:
    """Scores texts; remembers the words and letter runs it has met, up to ``REMEMBERED`` of each, fewer with many languages."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.seen: dict[str, int] = {}
        self.most = max(6, min(REMEMBERED, REMEMBERED_SCORES // (len(model.languages) + 1)))
        self.table = np.zeros((self.most, len(model.languages) + 1))
        self.longest: dict[str, int] = {}  # row of the longest known run that begins the given letters, or -1

    def _longest(self, letters: str) -> int:
        ways = (self.model.runs.get(letters[:k]) for k in range(len(letters), 0, -1))
        if len(self.longest) >= REMEMBERED:
            self.longest.clear()
        self.longest[letters] = row = next((w for w in ways if w is not None), -1)
        return row

    def _rows(self, word: str) -> list[int]:
        """The rows of ``scores`` whose mean is the word's score."""
        if (known := self.model.words.get(word)) is not None:
            return [known]
        marked = f"^{word}$"
        starts = [marked[i:i + LONGEST] for i in range(len(marked))]
        rows = list(map(self.longest.get, starts))
        if None in rows:
            rows = [self._longest(start) if row is None else row for start, row in zip(starts, rows)]
        return [row for row in rows if row >= 0]

    def _add(self, tokens: list[str]) -> None:
        """Score new tokens; one may hold several words, or none."""
        rows, sizes, owner = [], [], []
        first = len(self.seen)
        for at, token in enumerate(tokens, first):
            self.seen[token] = at
            for word in filter(_has_letter, _LETTERS.findall(token.lower())):
                found = self._rows(word)
                rows += found
                sizes.append(len(found))
                owner.append(at)
        self.table[first:len(self.seen)] = 0
        size, word_of = np.array(sizes, dtype=np.int64), np.array(owner, dtype=np.int64)
        np.add.at(self.table[:, -1], word_of, 1)
        if rows:
            row, word = np.array(rows), np.repeat(np.arange(len(size)), size)
            begin, many = self.model.first[row], self.model.first[row + 1] - self.model.first[row]
            entry = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
            word = np.repeat(word, many)
            np.add.at(self.table, (word_of[word], self.model.language[entry]), self.model.score[entry] / size[word])

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and its probability among the known ones."""
        tokens, total = (text or "").split(), np.zeros(self.table.shape[1])
        step = self.most // 6
        for first in range(0, len(tokens), step):
            part = tokens[first:first + step]
            if len(self.seen) + len(part) > self.most:
                self.seen.clear()
            rows = list(map(self.seen.get, part))
            if None in rows:
                self._add(list(dict.fromkeys(t for t, row in zip(part, rows) if row is None)))
                rows = list(map(self.seen.get, part))
            total += self.table[rows].sum(axis=0)
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0
        # Words of one text are not independent: as evidence, it counts as 20 words at most.
        mean = total[:-1] / total[-1] * min(total[-1], 20)
        chances = np.exp(mean - mean.max())
        best = int(mean.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), in place of columns of the same names.

    A null text, or one without letters, is ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # workers may not have this package
    scorers: list[Scorer] = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not scorers:
            scorers.append(Scorer(LanguageModel(*shared.value)))
        found = [scorers[0](text.as_py()) for text in batch.column(text_col)]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return append_columns(docs, compute, "lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that models are not fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
