"""Decoding and quote-aware splitting of delimited text lines.

Ledger files are semicolon separated with ``"`` quoting, and each physical
line is a row of its own.  Splitting is done with one regular expression and
a higher-order ``transform`` so it stays in the JVM and scales with the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each preceded by the separator (a separator is
# prepended to the line so that every field, even an empty first one, is a
# non-empty match).  Alternatives, in order: a quoted field with optional
# trailing text, a quoted field left open up to the end of the line, and an
# unquoted run.  Possessive quantifiers keep the matcher from backtracking
# (and from deep recursion on fields thousands of characters long).
_FIELD_TOKEN = r';(?:"(?:[^"]++|"")*+"[^;]*+|"(?:[^"]++|"")*+$|[^;]*+)'
_CLOSED_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
_OPEN_QUOTED = r'(?s)^"(.*)$'


def _unquote(token: Column) -> Column:
    body = F.substring(token, 2, 1 << 30)
    closed = F.concat(
        F.replace(F.regexp_extract(body, _CLOSED_QUOTED, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(body, _CLOSED_QUOTED, 2),
    )
    opened = F.replace(F.regexp_extract(body, _OPEN_QUOTED, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(body.rlike(_CLOSED_QUOTED), closed)
        .when(body.startswith('"'), opened)
        .otherwise(body)
    )


def _split_general(text: Column, sep: str) -> Column:
    pattern = _FIELD_TOKEN.replace(";", sep) if sep != ";" else _FIELD_TOKEN
    tokens = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(pattern), 0)
    return F.transform(tokens, _unquote)


def split_fields(text: Column, sep: str = ";") -> Column:
    """Split a decoded line into its fields (array<string>).

    A field that starts with ``"`` is quoted: separators inside it are data,
    ``""`` stands for one quote and the enclosing quotes are removed; text
    after the closing quote is appended.  A quote inside an unquoted field is
    an ordinary character.  A line with ``n`` separators outside quotes has
    ``n + 1`` fields; the empty line has one empty field.

    Two fast paths cover almost every line with plain string functions: a
    line without any quote is split on the separator, and a line whose
    fields are all quoted without inner quotes is split on ``"<sep>"``.  Only
    the remaining lines take the general tokenizer.
    """
    q = re.escape(sep)
    all_quoted = rf'^"[^"{q}]*"({q}"[^"{q}]*")*$'
    inner = F.substring(text, 2, F.length(text) - 2)
    return (
        F.when(~F.contains(text, F.lit('"')), F.split(text, q, -1))
        .when(text.rlike(all_quoted), F.split(inner, '"' + q + '"', -1))
        .otherwise(_split_general(text, sep))
    )


def decode_line(raw: Column, encoding: Column, strip_bom: Column) -> Column:
    """Decode line bytes with the file's encoding.

    ``strip_bom`` drops a leading UTF-8 byte-order mark (only wanted on a
    file's first line) and one trailing carriage return is removed.
    """
    body = F.when(strip_bom, F.substring(raw, 4, 1 << 30)).otherwise(raw)
    text = (
        F.when(encoding == F.lit("UTF-8"), F.decode(body, "UTF-8"))
        .otherwise(F.decode(body, "ISO-8859-1"))
    )
    return F.regexp_replace(text, r"\r\z", "")
