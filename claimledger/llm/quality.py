"""Quality rules: fixed limits, and robust outliers among each language and source.

Every text gets a vector of four transformed statistics.  For each language
and source, the minimum covariance determinant (MCD) method finds the centre
and covariance of the most concentrated three quarters of the documents, so
that junk cannot pull them towards itself.  Documents far from the centre by
Mahalanobis distance are rejected.

Every group has a centre of its own, whatever its size.  The fewer documents a
group has, the more its covariance leans on that of all groups of the language,
and a small language's on that of all languages.

The search starts from medians and median deviations and repeats
*concentration steps*: estimate from the chosen part, measure all distances,
choose the nearest part again.  Each step is one aggregation per group over the
statistics, which are a few numbers per document; the texts are read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import small_side, stored, without

SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
# Transformed statistics and the least spread (standard deviation) each is
# given.  Most texts have no symbols or repeats at all, which would otherwise
# make any single one an outlier.
STATISTICS = {"word_length": 0.1, "symbols": 0.05, "repeated_lines": 0.15, "repeated_words": 0.15}
CHOSEN_SHARE = 0.75
REJECTED_TAIL = 1e-6
STEADYING = 50  # documents that the covariance a group leans on counts for

_SPACE = " \t\n\x0b\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column, size: int) -> Column:
    """Positions that runs of ``size`` from the ascending ``starts`` cover."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - at, F.lit(size))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words in runs of ``size`` that occur twice or more in the array, compared by 64-bit hash."""

    def again(runs: Column) -> Column:
        def starts(ordered: Column) -> Column:
            same = F.filter(ordered, lambda r, i: (
                F.coalesce(F.get(ordered, i + 1).run == r.run, F.lit(False))
                | ((i > 0) & F.coalesce(F.get(ordered, F.greatest(i - 1, F.lit(0))).run == r.run, F.lit(False)))))
            return _let(F.sort_array(F.transform(same, lambda r: r["at"])), lambda s: _covered(s, size))

        numbered = F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(F.sort_array(numbered), starts))

    def runs_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(
            *[F.get(hashes, i + k) for k in range(size)]))

    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(runs_of(h), again))
    return F.when(F.size(words) < size, 0).otherwise(counted)


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of each whole text, in place of columns of the same names.

    ``n_words`` (between ASCII white space), ``word_chars`` (their characters),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier one) and ``n_repeat_words`` (words in runs of three that occur
    twice or more).  A null text has none of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), repeated_words(words).alias("again"))

    words = F.when(trimmed != "", _let(F.split(trimmed, r"[\x20\x09-\x0D]+"), of_words))
    lines = _let(
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != ""),
        lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")),
    )
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    solid = text
    for space in _SPACE:
        solid = F.replace(solid, F.lit(space), F.lit(""))
    made = docs.select(*without(docs, _COUNTS), words.alias("_words"), lines.alias("_lines"),
                       F.length(solid).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"))
    number = {"n_words": "_words.n", "n_repeat_words": "_words.again", "n_lines": "_lines.n", "n_dup_lines": "_lines.again"}
    return made.withColumns({k: F.coalesce(F.col(v), F.lit(0)).cast("long") for k, v in number.items()}).drop("_words", "_lines")


def fails_limits(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or too many of them repeated."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED * n_words)


def _chi2(x: float, dof: int) -> float:
    """Distribution function of chi-squared for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def _chi2_quantile(p: float, dof: int) -> float:
    low, high = 0.0, 1e3
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2(mid, dof) < p else (low, mid)
    return high


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from ``m_*`` under the covariance ``c_*_*``, by Cholesky factors ``l_*_*``."""
    solved: list[Column] = []
    total = F.lit(0.0)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for k, b in enumerate(names[:i]):
            rest = rest - F.col(f"l_{a}_{b}") * solved[k]
        solved.append(rest / F.col(f"l_{a}_{a}"))
        total = total + solved[-1] * solved[-1]
    return total


def _factors(estimates: DataFrame, names: list[str]) -> DataFrame:
    """Estimates with the lower Cholesky factor of their covariance."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{b}_{b}")
            estimates = estimates.withColumn(f"l_{a}_{b}", value)
    spread = F.lit(0.0)
    for a in names:
        spread = spread + F.log(F.col(f"l_{a}_{a}"))
    return estimates.withColumn("spread", spread)


def _estimate(rows: DataFrame, names: list[str], scale: float) -> DataFrame:
    """Centre and covariance per group, steadied by its language; each variance is at least that of ``STATISTICS``."""
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    scatter = [(F.covar_pop(a, b) * F.count("*") * scale).alias(f"c_{a}_{b}") for a, b in pairs]
    groups = rows.groupBy("group").agg(
        F.first("lang_key").alias("lang_key"), (F.count("*") - 1).alias("free"), *[F.avg(a).alias(f"m_{a}") for a in names], *scatter)
    groups = stored(groups, "scatter")
    langs = groups.groupBy("lang_key").agg(F.sum("free").alias("free_l"), *[F.sum(f"c_{a}_{b}").alias(f"l_{a}_{b}") for a, b in pairs])
    every = langs.agg(F.sum("free_l").alias("free_e"), *[F.sum(f"l_{a}_{b}").alias(f"e_{a}_{b}") for a, b in pairs])

    def steadied(a: str, b: str) -> Column:
        overall = F.col(f"e_{a}_{b}") / F.greatest("free_e", F.lit(1))
        of_lang = (F.col(f"l_{a}_{b}") + STEADYING * overall) / (F.col("free_l") + STEADYING)
        own = (F.col(f"c_{a}_{b}") + STEADYING * of_lang) / (F.col("free") + STEADYING)
        return (own + STATISTICS[a] ** 2 if a == b else own).alias(f"c_{a}_{b}")

    found = groups.join(langs, "lang_key").crossJoin(F.broadcast(every)).select(
        "group", *[f"m_{a}" for a in names], *[steadied(a, b) for a, b in pairs])
    return stored(_factors(found, names), "estimates")


def outlier_distances(vectors: DataFrame) -> DataFrame:
    """``vectors(group, lang_key, *STATISTICS, ...)`` with ``distance``: squared, from the group's MCD estimate."""
    names = list(STATISTICS)
    limit = _chi2_quantile(CHOSEN_SHARE, len(names))
    scale = CHOSEN_SHARE / _chi2(limit, len(names) + 2)  # makes the estimate right for normal data
    middle = small_side(
        vectors.groupBy("group").agg(*[F.percentile_approx(a, 0.5, 10_000).alias(f"m_{a}") for a in names]), "middles")
    away = vectors.join(middle, "group").groupBy("group").agg(*[F.first(f"m_{a}").alias(f"m_{a}") for a in names], *[
        F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5, 10_000).alias(f"d_{a}") for a in names])
    start = away.select("group", *[f"m_{a}" for a in names], *[
        (F.pow(F.col(f"d_{a}") * 1.4826, 2) + STATISTICS[a] ** 2 if a == b else F.lit(0.0)).alias(f"c_{a}_{b}")
        for i, a in enumerate(names) for b in names[:i + 1]])
    estimate = small_side(_factors(start, names).withColumn("spread", F.lit(math.inf)), "estimates")
    while True:
        measured = vectors.join(estimate, "group").select("group", "lang_key", *names, _distance(names).alias("distance"))
        nearest = small_side(measured.groupBy("group").agg(
            F.percentile_approx("distance", CHOSEN_SHARE, 10_000).alias("limit")), "limits")
        following = _estimate(measured.join(nearest, "group").filter("distance <= limit"), names, scale)
        # Each group goes on until its own spread stops falling.
        both = estimate.select("group", F.struct("*").alias("old")).join(
            following.select("group", F.struct("*").alias("new")), "group", "left")
        falls = F.coalesce(F.col("new.spread") < F.col("old.spread") - 1e-3, F.lit(False))
        chosen = both.select(falls.alias("falls"), F.when(falls, F.col("new")).otherwise(F.col("old")).alias("chosen"))
        estimate = small_side(chosen.select("falls", "chosen.*"), "estimates")
        if estimate.filter("falls").isEmpty():
            return vectors.join(estimate, "group", "left").select(*vectors.columns, _distance(names).alias("distance"))
        estimate = estimate.drop("falls")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` (with the columns of ``with_counts``) with ``base_failed``, ``distance`` and ``kept``.

    Groups are formed by ``lang`` and ``source``, null being a value like any
    other.  Documents that fail the limits take no part in the estimates and have
    no distance.
    """
    docs = docs.select(*without(docs, ["base_failed", "distance", "kept"]),
                       fails_limits(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"))
    docs = stored(docs, "counted")
    mine = list(docs.columns)
    ratio = {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.sqrt(F.col("n_symbols") / F.col("n_words")),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
    }
    good = docs.filter("not base_failed")
    own = F.struct(F.col("lang").alias("lang"), F.col("source").alias("source"))
    key = F.xxhash64(F.coalesce(F.to_json(own), F.lit("")))
    row = F.struct(*[F.col(f"`{c}`") for c in mine]).alias("row")
    lang_key = F.xxhash64(F.coalesce(F.to_json(F.struct(F.col("lang").alias("lang"))), F.lit("")))
    vectors = good.select(row, key.alias("group"), lang_key.alias("lang_key"), *[v.alias(k) for k, v in ratio.items()])
    judged = outlier_distances(vectors).select("row.*", "distance")
    limit = _chi2_quantile(1 - REJECTED_TAIL, len(STATISTICS))
    failed = docs.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    boxed = docs.select(F.struct(*docs.columns).alias("_row"), "text", "lang", "source")
    return judge_quality(with_counts(boxed).drop("text")).filter("kept").select("_row.*")
