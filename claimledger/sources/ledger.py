"""Reading raw ledger lines: per-file profiling, header mapping and parsing.

Input is a table of physical lines ``(archive, member, line_no, raw)``, one
row per line of a quarterly CSV member, as extracted from the archives.  A
file is one ``(archive, member)`` pair.

The work is done in two passes over the lines:

1. ``profile_files`` aggregates the lines per file (map-side partial
   aggregation, so only one small row per file and task is shuffled) to pick
   the encoding, detect a BOM and map the header positions to canonical
   columns.  Only this per-file metadata - one row per file, never per line -
   is broadcast, after its size is checked.
2. ``parsed_lines`` joins every line to its file's metadata (a broadcast hash
   join: the lines are never shuffled), decodes and splits it, and binds
   fields to canonical columns by position with ``try_element_at``.  The
   plan has the same size whatever the number of files or layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimledger.functions.cleaning import trim_ws
from claimledger.functions.text import decode_line, split_fields
from claimledger.session import broadcast_if_small

FILE_KEY = ["archive", "member"]
LINE_KEY = ["archive", "member", "line_no"]

# Header names (after trimming and upper-casing) and the canonical ledger
# column each one feeds.
HEADER_ALIASES = {
    "DATA": "raw_date",
    "DT_FIM_EXERCICIO": "raw_date",
    "REG_ANS": "registration_raw",
    "CD_CONTA_CONTABIL": "account",
    "DESCRICAO": "description",
    "VL_SALDO_FINAL": "amount_raw",
    "VALOR": "amount_raw",
    "NR_CNPJ": "cnpj_raw",
    "CNPJ": "cnpj_raw",
    "NM_RAZAO_SOCIAL": "legal_name_raw",
    "RAZAO_SOCIAL": "legal_name_raw",
}

CANONICAL_COLUMNS = [
    "raw_date",
    "registration_raw",
    "account",
    "description",
    "amount_raw",
    "cnpj_raw",
    "legal_name_raw",
]

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Largest number of files whose metadata (a few hundred bytes per file) is
# broadcast to the line scan.  Beyond it the lines join their file's
# metadata through a shuffle join on the file key.
FILE_PROFILE_MAX_ROWS = 1_000_000


def _alias_map() -> Column:
    pairs = []
    for name, canonical in HEADER_ALIASES.items():
        pairs += [F.lit(name), F.lit(canonical)]
    return F.create_map(*pairs)


def _pos_col(c: str) -> str:
    return f"pos_{c}"


def profile_files(lines: DataFrame) -> DataFrame:
    """One row per file with its encoding, BOM flag, line count and header mapping.

    A file is UTF-8 when every one of its lines is valid UTF-8, otherwise
    Latin-1 (which accepts any bytes).  The header is line 1 decoded with
    that encoding, without BOM and without one trailing carriage return.
    """
    stats = lines.groupBy(*FILE_KEY).agg(
        F.bool_and(F.call_function("is_valid_utf8", F.col("raw").cast("string"))).alias("_utf8"),
        F.count(F.lit(1)).alias("line_count"),
    )
    # Headers are read with a filter that reaches the scan, so the
    # aggregation above keeps fixed-width buffers and stays a hash aggregate.
    headers = lines.filter(F.col("line_no") == 1).select(*FILE_KEY, F.col("raw").alias("_header_raw"))
    agg = stats.join(headers, FILE_KEY, "left")
    encoding = F.when(F.col("_utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1))
    has_bom = F.coalesce(F.hex(F.substring("_header_raw", 1, 3)) == F.lit("EFBBBF"), F.lit(False))
    prof = agg.select(
        *FILE_KEY,
        encoding.alias("encoding"),
        has_bom.alias("has_bom"),
        "line_count",
        "_header_raw",
    ).withColumn("header", decode_line(F.col("_header_raw"), F.col("encoding"), F.col("has_bom")))
    names = split_fields(F.col("header"))
    normalized = F.transform(names, lambda n: F.upper(trim_ws(n)))
    alias_map = _alias_map()
    canonical = F.transform(normalized, lambda n: F.try_element_at(alias_map, n))
    prof = prof.withColumns(
        {
            "header_fields": names,
            "header_normalized": normalized,
            "header_canonical": canonical,
        }
    ).withColumn("header_count", F.size("header_fields"))
    positions = {
        _pos_col(c): F.nullif(F.array_position("header_canonical", F.lit(c)), F.lit(0)).cast("int")
        for c in CANONICAL_COLUMNS
    }
    usable = F.coalesce(
        F.array_contains("header_canonical", F.lit("description"))
        & F.array_contains("header_canonical", F.lit("amount_raw")),
        F.lit(False),
    )
    return prof.withColumns(positions).withColumn("usable", usable).drop("_header_raw")


def detect_encodings(lines: DataFrame) -> DataFrame:
    """Per file: encoding, BOM flag, line count and decoded header."""
    return profile_files(lines).select(*FILE_KEY, "encoding", "has_bom", "line_count", "header")


def map_headers(lines: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """One row per file and header position with its canonical column (or null)."""
    prof = profile if profile is not None else profile_files(lines)
    exploded = prof.select(
        *FILE_KEY,
        "usable",
        F.posexplode(F.arrays_zip("header_fields", "header_normalized", "header_canonical")).alias(
            "_pos", "_h"
        ),
    )
    return exploded.select(
        *FILE_KEY,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_h.header_fields").alias("raw_name"),
        F.col("_h.header_normalized").alias("normalized"),
        F.col("_h.header_canonical").alias("canonical"),
        "usable",
    )


def parsed_lines(lines: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Every line decoded and split, with its file's metadata attached.

    Adds ``line`` (decoded text), ``fields`` (array<string>), ``field_count``
    and the file columns ``encoding``, ``header_count``, ``usable`` and the
    canonical positions.
    """
    prof = profile if profile is not None else profile_files(lines)
    meta = prof.select(
        *FILE_KEY,
        "encoding",
        "has_bom",
        "header_count",
        "usable",
        *[_pos_col(c) for c in CANONICAL_COLUMNS],
    )
    joined = lines.join(broadcast_if_small(meta, FILE_PROFILE_MAX_ROWS), FILE_KEY, "inner")
    text = decode_line(F.col("raw"), F.col("encoding"), (F.col("line_no") == 1) & F.col("has_bom"))
    return (
        joined.withColumn("line", text)
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("field_count", F.size("fields"))
    )


def data_rows(lines: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Every data line (after the header, not empty) bound to canonical columns.

    Adds ``malformed`` (more fields than the header), ``field_count``,
    ``header_count``, ``usable`` and the decoded ``line``.  Both
    ``read_ledger`` and ``split_malformed_lines`` are filters of this one
    parse, so a job that needs both can parse the ledger once.
    """
    parsed = parsed_lines(lines, profile).filter(
        (F.col("line_no") > 1) & (F.col("line") != F.lit(""))
    )
    cols = [
        F.nullif(F.try_element_at("fields", F.col(_pos_col(c))), F.lit("")).alias(c)
        for c in CANONICAL_COLUMNS
    ]
    return parsed.select(
        *LINE_KEY,
        *cols,
        (F.col("field_count") > F.col("header_count")).alias("malformed"),
        F.col("field_count").cast("int").alias("field_count"),
        F.col("header_count").cast("int").alias("header_count"),
        "usable",
        "line",
    )


def read_ledger(lines: DataFrame, profile: DataFrame | None = None, keep_meta: bool = False,
                rows: DataFrame | None = None) -> DataFrame:
    """Canonical string columns for every data line that is not malformed.

    Fields bind to canonical columns by header position; canonical columns
    absent from a file's header are null, and empty fields become null.
    Lines with more fields than the header are left out (see
    ``split_malformed_lines``); shorter lines are padded with nulls.
    ``keep_meta`` also keeps the file's ``usable`` flag; ``rows`` reuses an
    existing ``data_rows`` result.
    """
    base = rows if rows is not None else data_rows(lines, profile)
    extra = ["usable"] if keep_meta else []
    return base.filter(~F.col("malformed")).select(*LINE_KEY, *CANONICAL_COLUMNS, *extra)


def split_malformed_lines(lines: DataFrame, profile: DataFrame | None = None,
                          rows: DataFrame | None = None) -> DataFrame:
    """Data lines carrying more fields than their file's header."""
    base = rows if rows is not None else data_rows(lines, profile)
    return base.filter(F.col("malformed")).select(
        *LINE_KEY,
        "field_count",
        F.col("header_count").alias("expected_count"),
        "line",
    )
