"""License notices in texts: fixed phrases and an exact set-similarity join.

Every text is cut into overlapping blocks of words, whatever its line ends, and
the join compares each block, as a set of words, with a list of notice templates.
It finds all blocks that contain at least ``threshold`` percent of a template's
words:

* words that no template has cannot match and are dropped first;
* the others are ordered by how many blocks hold them, rarest first;
* *prefix filter*: a matching block shares one of the template's rarest words,
  as many as may be missing plus one;
* *length filter*: a block needs as many template words as must match;
* *position filter*: the words that remain after the first common one, in the
  block and in the template, must suffice for the rest of the match.

Only the surviving pairs of block and template are verified.  The matching words
must stand in a run of as many words as the template has, so that a text which
merely uses them here and there is no notice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose words, standing consecutively, label a text.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Notices in common use, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike License",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "epl-2.0": "Made available under the terms of the Eclipse Public License 2.0",
    "lgpl": "Licensed under the GNU Lesser General Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
THRESHOLD = 80  # percent
# Words that tell a notice from those of other licenses; a match has all of them.
TELLING = {"apache-2.0": ["apache", "2"], "cc-by-nc": ["nc"], "cc-by-sa": ["sharealike"], "gpl": ["gnu"], "mit": ["mit"],
           "mpl-2.0": ["mozilla"], "epl-2.0": ["eclipse"], "lgpl": ["lesser"], "unlicense": ["unencumbered"]}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of ``text`` as written, with one space between them."""
    return F.btrim(F.regexp_replace(text, _BETWEEN, " "))


def lower_words(plain: Column) -> Column:
    """Array of the words of ``plain_words``, with A-Z in lower case."""
    return F.split(F.translate(plain, _UPPER, _LOWER), " ")


def _plain(template: str) -> list[str]:
    return template.lower().translate({c: " " for c in range(128) if not chr(c).isalnum()}).split()


def _template_words(templates: Mapping[str, str]) -> dict[str, list[str]]:
    return {label: sorted(set(_plain(text))) for label, text in templates.items()}


def notice_lines(lines: DataFrame, key: str, templates: Mapping[str, str] = TEMPLATES, threshold: int = THRESHOLD,
                 telling: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``(key, label, score)`` for every line that contains enough of a template.

    ``lines`` has ``key`` and ``words``, an array of lower-case words.  ``score``
    is the share of the template's words in the line.  Repeated lines each count.
    A line also needs all ``telling`` words of the label.
    """
    spark = lines.sparkSession
    sets = _template_words(templates)
    known = F.array(*map(F.lit, sorted({w for words in sets.values() for w in words})))
    least = min(-(-threshold * len(words) // 100) for words in sets.values())
    blocks = lines.select(key, F.array_intersect("words", known).alias("words")).filter(F.size("words") >= least)
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # One row per template word at most, whatever the number of lines.
    seen = {r.word: r.n for r in counts.collect()}
    ranked = sorted({w for words in sets.values() for w in words}, key=lambda w: (seen.get(w, 0), w))
    rank = F.create_map(*[x for i, w in enumerate(ranked) for x in (F.lit(w), F.lit(i))])
    order = {w: i for i, w in enumerate(ranked)}
    prefixes = []
    for label, words in sets.items():
        ranks = sorted(order[w] for w in words)
        need = -(-threshold * len(ranks) // 100)
        told = [order[w] for w in (telling or {}).get(label, []) if w in words]
        prefixes += [(label, ranks, told, need, position, r) for position, r in enumerate(ranks[:len(ranks) - need + 1])]
    heads = spark.createDataFrame(prefixes, "label string, template array<int>, told array<int>, need int, place int, rank int")
    sorted_blocks = blocks.select(key, F.array_sort(F.transform("words", lambda w: rank[w])).alias("ranks"))
    pairs = sorted_blocks.select(key, "ranks", F.posexplode("ranks").alias("at", "rank")).join(F.broadcast(heads), "rank")
    left = F.least(F.size("ranks") - F.col("at"), F.size("template") - F.col("place"))
    common = F.size(F.array_intersect("ranks", "template"))
    first = F.array_min(F.array_intersect("ranks", "template")) == F.col("rank")  # each pair once
    told = F.size(F.array_except("told", "ranks")) == 0
    return pairs.filter((F.size("ranks") >= F.col("need")) & (left >= F.col("need")) & first & (common >= F.col("need")) & told).select(
        key, "label", (common / F.size("template")).alias("score"))


def _notices(docs: DataFrame, templates: Mapping[str, str], threshold: int, telling: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(doc_id, label, score)`` of notices in ``docs(doc_id, text)``, whose lines may end anywhere.

    Whole texts are joined as overlapping blocks of words.  A notice then needs
    enough of the template's words within as many words as the template has.
    """
    sets = _template_words(templates)
    lengths = {label: len(_plain(text)) for label, text in templates.items()}
    longest = max(lengths.values())

    def overlapping(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 1, F.lit(longest)), lambda i: F.slice(w, i + 1, 2 * longest))

    blocks = docs.filter(_may_match("text", templates, threshold)).select(
        "doc_id", F.explode(F.transform(F.array(lower_words(plain_words(F.col("text")))), overlapping)[0]).alias("words"))
    heads = F.array(*map(F.lit, _heads(templates, threshold)))
    blocks = blocks.filter(F.arrays_overlap("words", heads)).select(F.struct("doc_id", "words").alias("block"), "words")
    found = notice_lines(blocks, "block", templates, threshold, telling)

    def best(label: str) -> Column:
        words, told = sets[label], [w for w in telling.get(label, []) if w in sets[label]]

        def common(at: Column) -> Column:
            run = F.slice("block.words", at + 1, lengths[label])
            n = F.size(F.array_intersect(run, F.array(*map(F.lit, words))))
            for word in told:
                n = F.when(F.array_contains(run, word), n).otherwise(0)
            return n

        n = F.array_max(F.transform(F.sequence(F.lit(0), F.greatest(F.size("block.words") - lengths[label], F.lit(0))), common))
        return F.when(100 * n >= threshold * len(words), n / len(words))

    score = F.coalesce(*[F.when(F.col("label") == label, best(label)) for label in templates])
    return found.select("block.doc_id", "label", score.alias("score")).filter("score is not null")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES, threshold: int = THRESHOLD,
                  telling: Mapping[str, Sequence[str]] = TELLING) -> DataFrame:
    """License labels of each text.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score)``: the number of words; the places where a phrase's words
    stand consecutively, with the first and last of them (words from 0); the
    phrases' labels; all labels, those of similar notices included; and the best
    share of a template that stands together.  Labels are arrays, distinct and
    sorted.  A null text is an empty one.  Rows that share an id share the
    labels of similar notices.
    """
    plain = plain_words(F.coalesce(F.col(text_col), F.lit("")))
    read = docs.select(F.col(id_col).alias("doc_id"), plain.alias("plain"))
    # ``lower`` also changes letters beyond ASCII, so a hit here is only a candidate; it is quicker than ``translate``.
    hit = F.lit(False)
    for phrase in phrases.values():
        hit = hit | F.contains(F.lower("plain"), F.lit(phrase))
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    n_words = F.when(F.col("plain") == "", 0).otherwise(spaces + 1)

    def places(w: Column) -> Column:
        found = []
        for label, phrase in phrases.items():
            starts = F.filter(F.sequence(F.lit(0), F.size(w) - 1), _stands(w, phrase.split()))
            found.append(F.transform(starts, _labelled(label)))
        return F.concat(*found)

    found = F.when(hit, F.transform(F.array(lower_words(F.col("plain"))), places)[0])
    base = read.select("doc_id", n_words.cast("long").alias("n_words"), found.alias("found"))
    at = F.transform("found", lambda x: x.at)
    base_labels = F.coalesce(F.array_sort(F.array_distinct(F.transform("found", lambda x: x.label))), F.array().cast("array<string>"))
    notices = _notices(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), templates, threshold, telling)
    notices = notices.groupBy("doc_id").agg(F.collect_set("label").alias("similar"), F.max("score").alias("score"))
    return base.join(notices, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        base_labels.alias("base_labels"),
        F.array_sort(F.array_union(base_labels, F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _stands(words: Column, parts: list[str]) -> Callable[[Column], Column]:
    """Whether ``parts`` stand in ``words`` from a position on."""

    def test(at: Column) -> Column:
        same = F.get(words, at) == parts[0]
        for i, part in enumerate(parts[1:], 1):
            same = same & F.coalesce(F.get(words, at + i) == part, F.lit(False))
        return same

    return test


def _labelled(label: str) -> Callable[[Column], Column]:
    return lambda at: F.struct(at.alias("at"), F.lit(label).alias("label"))


def _heads(templates: Mapping[str, str], threshold: int) -> list[str]:
    """Words of which every match holds one.

    As many of a template's words as may be missing, plus one, cannot all be
    absent; its longest ones are taken, which other lines seldom hold.
    """
    heads = set()
    for words in _template_words(templates).values():
        need = -(-threshold * len(words) // 100)
        heads |= set(sorted(words, key=lambda w: (-len(w), w))[:len(words) - need + 1])
    return sorted(heads)


def _may_match(column: str, templates: Mapping[str, str], threshold: int) -> Column:
    """A cheap test that every matching line or text passes."""
    return F.rlike(column, F.lit(f"(?i)(?:{'|'.join(_heads(templates, threshold))})"))
