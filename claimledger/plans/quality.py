"""Data-quality findings of the ingest, as tables instead of log lines.

All checks are aggregations with map-side partial aggregation, so the claim
rows are reduced to one small row per file (or tax ID) and task before any
shuffle; checks that compare rows with each other use equi-joins on derived
keys rather than pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.functions.cleaning import cnpj_is_valid
from claimledger.operators.ranking import first_k_distinct
from claimledger.session import broadcast_if_small
from claimledger.sources.ledger import FILE_KEY


# Largest number of line hashes that are broadcast (8 bytes each); more are joined by a shuffle.
REPEATED_HASHES = 2_000_000


def _scope():
    return F.concat(F.col("archive"), F.lit("::"), F.col("member"))


def audit_amounts(claims: DataFrame) -> DataFrame:
    """Per file: claim rows, negative, zero (unparsed included) and unparsed amounts."""
    return claims.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(F.col("amount") < 0).alias("negative_count"),
        F.count_if(F.col("amount") == 0).alias("zero_count"),
        F.count_if(~F.col("amount_parsed")).alias("unparsed_count"),
    )


def audit_dates(claims: DataFrame, samples: int = 3) -> DataFrame:
    """Per file with undated claim rows: their count and the first raw dates seen."""
    undated = claims.filter(F.col("quarter").isNull())
    counts = undated.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("undated_count"))
    firsts = first_k_distinct(undated, FILE_KEY, "raw_date", "line_no", samples)
    out = counts.join(firsts, FILE_KEY, "left")
    return out.select(
        *FILE_KEY,
        "undated_count",
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
    )


def name_conflicts(claims: DataFrame) -> DataFrame:
    """Tax IDs (as stored) seen with more than one distinct non-null legal name."""
    per_name = claims.groupBy("cnpj", "legal_name").agg(F.count(F.lit(1)).alias("_rows"))
    g = per_name.groupBy("cnpj").agg(
        F.count("legal_name").alias("name_count"),
        F.sort_array(F.collect_list("legal_name")).alias("names"),
        F.sum("_rows").alias("row_count"),
    )
    return g.filter(F.col("name_count") > 1).select(
        "cnpj", "name_count", "names", F.col("row_count").cast("bigint")
    )


def audit_tax_ids(claims: DataFrame) -> DataFrame:
    """Rows, rows with an invalid tax ID and distinct invalid tax IDs."""
    per = claims.groupBy("cnpj").agg(F.count(F.lit(1)).alias("_rows"))
    per = per.withColumn("_invalid", ~cnpj_is_valid(F.col("cnpj")))
    return per.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_invalid"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("invalid_rows"),
        F.count_if(F.col("_invalid") & F.col("cnpj").isNotNull()).cast("bigint").alias("distinct_invalid"),
    )


def file_findings(claims: DataFrame) -> DataFrame:
    """Per-file findings: negative_amount, zero_amount and invalid_date (n > 0)."""
    amounts = audit_amounts(claims)
    empty = F.array().cast("array<string>")
    neg = amounts.select(_scope().alias("scope"), F.lit("negative_amount").alias("check"), F.col("negative_count").alias("n"), empty.alias("samples"))
    zero = amounts.select(_scope().alias("scope"), F.lit("zero_amount").alias("check"), F.col("zero_count").alias("n"), empty.alias("samples"))
    dates = audit_dates(claims).select(
        _scope().alias("scope"), F.lit("invalid_date").alias("check"), F.col("undated_count").alias("n"), "samples"
    )
    out = neg.unionByName(zero).unionByName(dates).filter(F.col("n") > 0)
    return out.select("scope", "check", F.col("n").cast("bigint"), "samples")


def name_pairs(claims: DataFrame) -> DataFrame:
    """Distinct (cnpj, legal_name) pairs with their row counts: the state behind name conflicts."""
    return claims.groupBy("cnpj", "legal_name").agg(F.count(F.lit(1)).alias("rows"))


def name_findings(pairs: DataFrame) -> DataFrame:
    """name_conflict findings from (cnpj, legal_name) pairs, which may repeat across batches."""
    distinct = pairs.filter(F.col("legal_name").isNotNull()).select("cnpj", "legal_name").distinct()
    g = distinct.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("legal_name")).alias("samples")
    )
    return g.filter(F.col("n") > 1).select(
        F.col("cnpj").alias("scope"), F.lit("name_conflict").alias("check"), F.col("n").cast("bigint"), "samples"
    )


def quality_report(claims: DataFrame) -> DataFrame:
    """The ingest's inconsistency checks as one findings table.

    Per file: negative_amount, zero_amount and invalid_date (with up to three
    raw date samples); per tax ID: name_conflict with all its names.
    """
    return file_findings(claims).unionByName(name_findings(name_pairs(claims)))


def with_file_quarter(claims: DataFrame) -> DataFrame:
    """Dated claim rows with the quarter their file is named for.

    Adds ``file_year``, ``file_quarter`` and ``quarters_late``, the quarters from
    the row's date to its file.  Files with other names are left out.
    """
    name = F.element_at(F.split(F.col("member"), "/"), -1)
    pattern = r"(?i)^([1-4])T([0-9]{4})\.csv$"
    file_q = F.regexp_extract(name, pattern, 1)
    file_y = F.regexp_extract(name, pattern, 2)
    rows = claims.filter(name.rlike(pattern) & F.col("event_date").isNotNull()).withColumns(
        {"file_quarter": file_q.cast("int"), "file_year": file_y.cast("int")}
    )
    late = (F.col("file_year") * 4 + F.col("file_quarter")) - (F.col("year") * 4 + F.col("quarter"))
    return rows.withColumn("quarters_late", late.cast("int"))


def late_rows(claims: DataFrame) -> DataFrame:
    """Claim rows dated in another quarter than the one their file is named for."""
    late = with_file_quarter(claims).filter(F.col("quarters_late") != 0)
    return late.select(
        "archive",
        "member",
        "line_no",
        "file_year",
        "file_quarter",
        "year",
        "quarter",
        "quarters_late",
        "amount",
    )


def nested_account_overlap(claims: DataFrame) -> DataFrame:
    """Claim rows whose account has a strict-prefix ancestor account in the same group.

    Every proper prefix of a row's account is generated (at most the account
    length) and equi-joined with the distinct accounts of its
    (file, registration, date) group, so no pairs of rows are formed.
    """
    group = ["archive", "member", "registration", "event_date"]
    rows = claims.filter(F.col("account").isNotNull() & F.col("event_date").isNotNull())
    accounts = broadcast_if_small(
        rows.select(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("account").alias("_ancestor")).distinct()
    )
    prefixes = rows.select(
        "archive", "member", "line_no", "registration", "event_date", "account", "amount",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("account") - 1, F.lit(1))), lambda n: F.substring(F.col("account"), 1, n))
        ).alias("_prefix"),
    ).filter(F.length("_prefix") < F.length("account"))
    cond = [prefixes[c].eqNullSafe(accounts[f"_g_{c}"]) for c in group] + [prefixes["_prefix"] == accounts["_ancestor"]]
    hits = prefixes.join(accounts, cond, "inner")
    # Each prefix length occurs once per row and the accounts side is
    # distinct, so every match is a distinct ancestor.
    g = hits.groupBy("archive", "member", "line_no", "registration", "event_date", "account", "amount").agg(
        F.count(F.lit(1)).alias("ancestor_count")
    )
    return g.select(
        "archive", "member", "line_no", "registration", "event_date", "account",
        F.col("ancestor_count").cast("bigint"), "amount",
    )


def orphan_registrations(claim_rows_with_probe: DataFrame) -> DataFrame:
    """Cleaned registrations with claims that hit no registry probe, with their volume."""
    rows = claim_rows_with_probe.filter(F.col("probe").isNull() & F.col("registration").isNotNull())
    per_file = rows.groupBy("registration", *FILE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").alias("_total"),
        F.min("year").alias("_first"),
        F.max("year").alias("_last"),
    )
    g = per_file.groupBy("registration").agg(
        F.sum("_rows").cast("bigint").alias("claim_rows"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("_total").cast("decimal(28,2)").alias("total_amount"),
        F.min("_first").cast("int").alias("first_year"),
        F.max("_last").cast("int").alias("last_year"),
    )
    return g


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Data-line byte strings that occur more than once, with where they first occur.

    Hashes are counted first, so that only lines whose hash repeats are shuffled.
    """
    data = lines.filter((F.col("line_no") > 1) & (F.length("raw") > 0)).withColumn("_hash", F.xxhash64("raw"))
    repeated = data.groupBy("_hash").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("_hash")
    data = data.join(broadcast_if_small(repeated, REPEATED_HASHES), "_hash", "left_semi")
    per_file = data.groupBy("raw", *FILE_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first_line")
    )
    g = per_file.groupBy("raw").agg(
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.min(F.struct("archive", "member", "_first_line")).alias("_first"),
    )
    return g.filter(F.col("occurrences") >= 2).select(
        "raw",
        "occurrences",
        "file_count",
        F.col("_first.archive").alias("first_archive"),
        F.col("_first.member").alias("first_member"),
        F.col("_first._first_line").alias("first_line_no"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Ordered pairs of files whose lines are byte-identical at every line number.

    Files are first grouped by line count and two order-free fingerprints of
    their ``(line_no, raw)`` pairs; only files sharing all three are
    candidates, and each candidate pair is then verified line by line with an
    equi-join on ``(pair, line_no)``.
    """
    fp = lines.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "raw")).alias("_h1"),
        F.bit_xor(F.hash("raw", "line_no").cast("long")).alias("_h2"),
    )
    a = fp.select(*[F.col(c).alias(f"a_{c}") for c in ("archive", "member", "lines", "_h1", "_h2")])
    b = fp.select(*[F.col(c).alias(f"b_{c}") for c in ("archive", "member", "lines", "_h1", "_h2")])
    pairs = a.join(
        b,
        (F.col("a_lines") == F.col("b_lines"))
        & (F.col("a__h1") == F.col("b__h1"))
        & (F.col("a__h2") == F.col("b__h2"))
        & (F.struct("a_archive", "a_member") < F.struct("b_archive", "b_member")),
        "inner",
    ).select(
        F.col("a_archive").alias("archive"),
        F.col("a_member").alias("member"),
        F.col("b_archive").alias("dup_archive"),
        F.col("b_member").alias("dup_member"),
        F.col("a_lines").alias("lines"),
    )
    pair = pairs.columns[:4]
    pairs = broadcast_if_small(pairs)
    left = lines.join(pairs.select(*pair), FILE_KEY, "inner").select(*pair, "line_no", F.col("raw").alias("_ra"))
    dup = lines.select(F.col("archive").alias("dup_archive"), F.col("member").alias("dup_member"), "line_no", F.col("raw").alias("_rb"))
    right = dup.join(pairs.select(*pair), ["dup_archive", "dup_member"], "inner")
    same = left.join(right, [*pair, "line_no"], "inner").filter(F.col("_ra") == F.col("_rb"))
    matched = same.groupBy(*pair).agg(F.count(F.lit(1)).alias("_same"))
    out = pairs.join(matched, pair, "inner").filter(F.col("_same") == F.col("lines"))
    return out.select("archive", "member", "dup_archive", "dup_member", F.col("lines").cast("bigint"))


def file_scorecard(profile: DataFrame, data_rows: DataFrame, claims_with_probe: DataFrame) -> DataFrame:
    """One quality line per ledger file.

    ``data_rows`` is the parsed data lines (``sources.ledger.data_rows``);
    ``claims_with_probe`` the claim rows with their registry probe.
    """
    line_stats = data_rows.groupBy(*FILE_KEY).agg(
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if(~F.col("malformed")).alias("data_rows"),
    )
    claim_stats = claims_with_probe.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(F.col("quarter").isNull()).alias("undated"),
        F.count_if(~F.col("amount_parsed")).alias("unparsed"),
        F.count_if(F.col("amount") < 0).alias("negative"),
        F.count_if(F.col("probe").isNull()).alias("unmatched"),
        F.sum("amount").alias("total_amount"),
    )
    out = profile.select(*FILE_KEY, "encoding", "header", "usable", F.col("line_count").alias("lines"))
    out = out.join(line_stats, FILE_KEY, "left").join(claim_stats, FILE_KEY, "left")
    zero = F.lit(0).cast("bigint")
    counts = ["malformed", "data_rows", "claim_rows", "undated", "unparsed", "negative", "unmatched"]
    return out.select(
        *FILE_KEY,
        "encoding",
        "header",
        "usable",
        F.col("lines").cast("bigint"),
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in counts],
        F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
    )


def check_extraction(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Bytes received per ledger file against the size its archive lists for it.

    Each line counts one byte more for its line feed.  ``status``: ``complete``,
    ``short``, ``long``, ``missing`` (no line arrived) or ``unlisted``.
    """
    received = lines.groupBy("archive", "member").agg(F.sum(F.octet_length("raw") + 1).cast("long").alias("received"))
    listed = members.groupBy("archive", "member").agg(F.max("size_bytes").alias("listed_bytes"))
    got = F.coalesce("received", F.lit(0)).cast("long")
    status = (
        F.when(F.col("listed_bytes").isNull(), F.lit("unlisted"))
        .when(got == F.col("listed_bytes"), F.lit("complete"))
        .when(got == 0, F.lit("missing"))
        .when(got < F.col("listed_bytes"), F.lit("short"))
        .otherwise(F.lit("long"))
    )
    return received.join(listed, ["archive", "member"], "full_outer").select(
        "archive", "member", "listed_bytes", got.alias("received_bytes"), status.alias("status"))
