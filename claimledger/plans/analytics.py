"""Analytic questions over the star schema.

Every query aggregates the fact table by tax ID (or by quarter) *before*
joining the dimension, so the big side is reduced by partial aggregation on
the map side and the join only sees one row per insurer.  First and last
values are found with ``min_by`` over a composite ordering key rather than
with windows, so a very large insurer never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimledger.functions.cleaning import UNKNOWN_MODALITY, div_half_up
from claimledger.session import broadcast_if_small

SUM_TYPE = "decimal(28,2)"


def _dim(dim: DataFrame, *cols: str) -> DataFrame:
    return broadcast_if_small(dim.select("cnpj", *cols).filter(F.col("cnpj").isNotNull()))


def quarter_mask(quarter) -> F.Column:
    """Bit mask of the quarter numbers seen (bit q set for quarter q)."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), quarter.cast("int")))


def _growth(first, last):
    return div_half_up((last - first) * F.lit(100), first)


def _top_growth(per_cnpj: DataFrame, dim: DataFrame, k: int, money: str) -> DataFrame:
    kept = per_cnpj.filter((F.col("quarter_count") > 1) & (F.col("first_amount") > 0))
    j = kept.join(_dim(dim, "legal_name"), "cnpj", "inner")
    out = j.select(
        "legal_name",
        F.col("first_amount").cast(money).alias("first_amount"),
        F.col("last_amount").cast(money).alias("last_amount"),
        _growth(F.col("first_amount"), F.col("last_amount")).alias("growth_pct"),
    ).distinct()
    top = out.orderBy(F.desc("growth_pct"), F.asc("legal_name"), F.asc("first_amount")).limit(k)
    # A growth beyond the column's range still ranks first, and is null.
    return top.withColumn("growth_pct", F.col("growth_pct").try_cast("decimal(18,2)"))


def top_growth(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Insurers whose latest ledger row grew most over their earliest one.

    First and last rows are ordered by date, ties going to the smallest
    (archive, member, line_no) at both ends; the quarter count ignores the
    year.
    """
    day = F.unix_date(F.col("event_date"))
    tie = [F.col("archive"), F.col("member"), F.col("line_no")]
    per = fact.groupBy("cnpj").agg(
        F.min_by("amount", F.struct(day, *tie)).alias("first_amount"),
        F.min_by("amount", F.struct(-day, *tie)).alias("last_amount"),
        F.bit_count(quarter_mask(F.col("quarter"))).alias("quarter_count"),
    )
    return _top_growth(per, dim, k, "decimal(18,2)")


def quarterly_insurer_totals(fact: DataFrame) -> DataFrame:
    """Total, row count and negative rows per (cnpj, year, quarter); null cnpj is a group."""
    return fact.groupBy("cnpj", "year", "quarter").agg(
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("amount") < 0).alias("negative_rows"),
    )


def top_growth_by_quarter(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Insurers whose last quarterly total grew most over their first one."""
    q = quarterly_insurer_totals(fact)
    period = F.col("year") * 4 + F.col("quarter")
    per = q.groupBy("cnpj").agg(
        F.min_by("total_amount", period).alias("first_amount"),
        F.max_by("total_amount", period).alias("last_amount"),
        F.count(F.lit(1)).alias("quarter_count"),
    )
    return _top_growth(per, dim, k, SUM_TYPE)


def _state_totals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    per = fact.groupBy("cnpj").agg(F.sum("amount").alias("_total"))
    j = per.join(_dim(dim, "state").filter(F.col("state").isNotNull()), "cnpj", "inner")
    return j.groupBy("state").agg(
        F.sum("_total").cast(SUM_TYPE).alias("total_amount"),
        F.count(F.lit(1)).alias("insurer_count"),
    )


def top_states(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """States with the largest total, with insurer count and mean per insurer."""
    g = _state_totals(fact, dim)
    out = g.select(
        "state",
        "total_amount",
        F.col("insurer_count").cast("bigint"),
        div_half_up(F.col("total_amount"), F.col("insurer_count")).cast("decimal(18,2)").alias("mean_per_insurer"),
    )
    return out.orderBy(F.desc("total_amount"), F.asc("state")).limit(k)


def approx_top_states(fact: DataFrame, dim: DataFrame, k: int = 5, rsd: float = 0.01) -> DataFrame:
    """``top_states`` with a HyperLogLog estimate of distinct insurers.

    One pass over the facts joined to the (broadcast) dimension: the total is
    exact, the distinct count is estimated with relative standard deviation
    ``rsd`` and needs no shuffle of distinct keys.
    """
    j = fact.join(_dim(dim, "state").filter(F.col("state").isNotNull()), "cnpj", "inner")
    g = j.groupBy("state").agg(
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
        F.approx_count_distinct("cnpj", rsd).cast("double").alias("approx_insurer_count"),
    )
    out = g.withColumn(
        "approx_mean_per_insurer",
        F.col("total_amount").cast("double") / F.col("approx_insurer_count"),
    )
    return out.orderBy(F.desc("total_amount"), F.asc("state")).limit(k)


def market_average(fact: DataFrame) -> DataFrame:
    """Rows, total and mean amount per (year, quarter) over all facts."""
    g = fact.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
    )
    return g.withColumn(
        "avg_amount", div_half_up(F.col("total_amount"), F.col("row_count")).cast("decimal(18,2)")
    )


def flag_above_market(fact: DataFrame) -> DataFrame:
    """Each fact row with ``above`` = 1 when strictly above its quarter's exact mean."""
    avg = broadcast_if_small(
        market_average(fact).select("year", "quarter", F.col("row_count").alias("_n"), F.col("total_amount").alias("_t"))
    )
    j = fact.join(avg, ["year", "quarter"], "inner")
    above = F.when(F.col("amount") * F.col("_n") > F.col("_t"), F.lit(1)).otherwise(F.lit(0))
    return j.select("archive", "member", "line_no", "cnpj", "year", "quarter", "amount", above.alias("above"))


def above_market(fact: DataFrame, dim: DataFrame, minimum: int = 2) -> DataFrame:
    """Dimension names with at least ``minimum`` fact rows above the quarterly mean."""
    per = flag_above_market(fact).groupBy("cnpj").agg(F.sum("above").alias("_above"))
    j = per.join(_dim(dim, "legal_name"), "cnpj", "inner")
    g = j.groupBy("legal_name").agg(F.sum("_above").cast("bigint").alias("times_above"))
    return g.filter(F.col("times_above") >= minimum).orderBy(F.desc("times_above"), F.asc("legal_name"))


def above_market_by_quarter(fact: DataFrame, dim: DataFrame, minimum: int = 2) -> DataFrame:
    """Insurers whose quarterly total beat the mean quarterly total in ``minimum`` quarters."""
    q = quarterly_insurer_totals(fact)
    mean = broadcast_if_small(
        q.groupBy("year", "quarter").agg(
            F.count(F.lit(1)).alias("_groups"), F.sum("total_amount").alias("_sum")
        )
    )
    j = q.join(mean, ["year", "quarter"], "inner")
    flagged = j.filter(F.col("total_amount") * F.col("_groups") > F.col("_sum"))
    per = flagged.groupBy("cnpj").agg(F.count(F.lit(1)).alias("times_above"))
    out = per.join(_dim(dim, "legal_name"), "cnpj", "inner")
    return out.filter(F.col("times_above") >= minimum).select(
        "cnpj", "legal_name", F.col("times_above").cast("bigint")
    ).orderBy(F.desc("times_above"), F.asc("cnpj"))


def _quarter_label(q):
    return F.concat(F.floor(q / 4).cast("string"), F.lit("-Q"), (q % 4 + 1).cast("string"))


def quarter_coverage(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per dimension insurer: the quarters of the fact window with and without claim rows.

    The window runs from the earliest to the latest (year, quarter) of the
    whole fact table.  Facts are reduced to distinct (cnpj, quarter index)
    pairs with partial aggregation; the window bounds are one global
    aggregate.  Missing quarters are generated per insurer from the window
    (a few dozen values), never by pairing insurers with quarters.
    Columns: cnpj, legal_name, quarters_in_window, quarters_with_claims,
    missing_quarters (``<year>-Q<quarter>``, oldest first).
    """
    idx = F.col("year") * 4 + (F.col("quarter") - 1)
    # Distinct (cnpj, quarter) pairs are small; they are cached so that the
    # window bounds and the per-insurer sets come from one pass over facts.
    per = fact.select("cnpj", idx.alias("_q")).distinct().persist()
    bounds = per.agg(F.min("_q").alias("_lo"), F.max("_q").alias("_hi")).first()
    per = per.filter(F.col("cnpj").isNotNull())
    lo, hi = bounds["_lo"], bounds["_hi"]
    names = _dim(dim, "legal_name")
    if lo is None:
        return names.select(
            "cnpj", "legal_name", F.lit(0).cast("int").alias("quarters_in_window"),
            F.lit(0).cast("int").alias("quarters_with_claims"),
            F.array().cast("array<string>").alias("missing_quarters"),
        )
    seen = per.groupBy("cnpj").agg(F.collect_set("_q").alias("_seen"))
    window = F.sequence(F.lit(lo), F.lit(hi))
    j = names.join(seen, "cnpj", "left").withColumn(
        "_seen", F.coalesce(F.col("_seen"), F.array().cast("array<int>"))
    )
    missing = F.transform(F.filter(window, lambda q: ~F.array_contains(F.col("_seen"), q)), _quarter_label)
    return j.select(
        "cnpj",
        "legal_name",
        F.lit(hi - lo + 1).cast("int").alias("quarters_in_window"),
        F.size("_seen").cast("int").alias("quarters_with_claims"),
        missing.alias("missing_quarters"),
    )


def sums_with_parents(claims: DataFrame, *more: F.Column) -> DataFrame:
    """Dated claims summed per file, registration, day, account and tax ID, with ``parent``.

    Within a file, registration and day, an account is a parent if another one
    starts with it.  In sorted order such an account is followed by one that
    starts with it, so neighbours are compared instead of pairs.  Sums without
    account or registration are no parents.  ``more`` are further aggregates.
    """
    day = ["archive", "member", "registration", "event_date"]
    sums = claims.filter(F.col("event_date").isNotNull()).groupBy(
        *day, "account", F.translate("cnpj", "./-", "").alias("cnpj")
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("n"), *more)
    nobody = F.col("account").isNull() | F.col("registration").isNull()
    following = F.lead("account").over(Window.partitionBy(*day).orderBy("account"))
    below = (following != F.col("account")) & following.startswith(F.col("account"))
    marked = sums.filter(~nobody).withColumn("below", F.coalesce(below, F.lit(False)))
    # An account may have rows under several tax IDs; the last one sees the next account.
    marked = marked.withColumn("parent", F.max("below").over(Window.partitionBy(*day, "account"))).drop("below")
    return marked.unionByName(sums.filter(nobody).withColumn("parent", F.lit(False)))


def account_hierarchy_totals(claims: DataFrame) -> DataFrame:
    """Claim totals per tax ID and quarter that count each tree of accounts once, by its leaves.

    Rows of parent accounts are excluded and summed apart (see ``sums_with_parents``).
    """
    def over(parent: bool, value: str, as_type: str) -> F.Column:
        return F.sum(F.when(F.col("parent") == parent, F.col(value)).otherwise(F.lit(0))).cast(as_type)

    return sums_with_parents(claims).groupBy("cnpj", F.year("event_date").alias("year"), F.quarter("event_date").alias("quarter")).agg(
        over(False, "amount", "decimal(28,2)").alias("total_amount"), over(False, "n", "long").alias("leaf_rows"),
        over(True, "amount", "decimal(28,2)").alias("excluded_amount"), over(True, "n", "long").alias("excluded_rows"))


def account_drilldown(sums: DataFrame) -> DataFrame:
    """Expenses per quarter at every level of the chart of accounts, without counting anything twice.

    ``sums`` are stored ``sums_with_parents`` with a ``description``.  All their
    accounts form the chart; an account lies under the longest other one that it
    starts with.  Each leaf sum counts for every account of the chart that its own
    account starts with.  These are found by looking up its prefixes, not by
    comparing accounts with each other.  Sums without account have a row per quarter.
    """
    def prefixes(account: str, longest: F.Column) -> F.Column:
        return F.explode(F.transform(F.sequence(F.lit(0), longest), lambda n: F.substring(account, F.lit(1), n)))

    chart = sums.filter(F.col("account").isNotNull()).groupBy("account").agg(F.min("description").alias("description"))
    chart = broadcast_if_small(chart)
    names = chart.select(F.col("account").alias("prefix"))
    above = chart.filter(F.length("account") > 0).select("account", prefixes("account", F.length("account") - 1).alias("prefix"))
    above = above.join(names, "prefix").groupBy("account").agg(F.max_by("prefix", F.length("prefix")).alias("parent_account"))

    leaves = sums.filter(~F.col("parent")).groupBy(
        "account", F.year("event_date").alias("year"), F.quarter("event_date").alias("quarter")
    ).agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    covered = leaves.filter(F.col("account").isNotNull()).select(
        "year", "quarter", "amount", "n", prefixes("account", F.length("account")).alias("prefix")).join(names, "prefix")
    totals = covered.groupBy(F.col("prefix").alias("account"), "year", "quarter").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    placed = totals.join(chart, "account").join(above, "account", "left")
    rows = placed.unionByName(leaves.filter(F.col("account").isNull()), allowMissingColumns=True)
    return rows.select(
        "account", "year", "quarter", "parent_account", "description",
        F.col("amount").cast(SUM_TYPE).alias("total_amount"), F.col("n").cast("long").alias("leaf_rows"))


def market_concentration(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """How concentrated each modality is per quarter: insurers, the leader's share and the Herfindahl index.

    Shares are percentages of the market's total; the index is the sum of their
    squares (10,000 for a single insurer).  Insurers whose expenses don't add up to
    more than zero have no share.  A missing modality counts as ``Desconhecida``.
    """
    modality = F.coalesce(F.nullif("modality", F.lit("")), F.lit(UNKNOWN_MODALITY))
    per = fact.groupBy("year", "quarter", "cnpj").agg(F.sum("amount").cast(SUM_TYPE).alias("amount")).filter(F.col("amount") > 0)
    per = per.join(_dim(dim, "modality"), "cnpj").withColumn("modality", modality)
    markets = per.groupBy("year", "quarter", "modality").agg(
        F.count("*").alias("insurer_count"),
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
        F.min_by(F.struct("cnpj", "amount"), F.struct(-F.col("amount"), "cnpj")).alias("leader"),
        F.sum(F.pow(F.col("amount").cast("double"), F.lit(2.0))).alias("squares"),
    )
    total = F.col("total_amount").cast("double")
    return markets.select(
        "year", "quarter", "modality", "insurer_count", "total_amount", F.col("leader.cnpj").alias("leader_cnpj"),
        (F.col("leader.amount").cast("double") / total * 100).alias("leader_share"),
        (F.col("squares") / F.pow(total, F.lit(2.0)) * 10000).alias("hhi"))
