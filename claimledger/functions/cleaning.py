"""Cleaning, parsing and validation expressions for ledger and registry fields.

Everything here returns a ``Column`` built from Spark built-ins, so it is
compiled by whole-stage code generation and never leaves the JVM.  All
parsing is ANSI safe: failures become nulls, never exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Words that mark a claim (expense) account in the description.
CLAIM_WORDS = ("evento", "sinistro")

# Placeholders used when an insurer cannot be identified.
CNPJ_PLACEHOLDER = "Reg: "
NAME_PLACEHOLDER = "ID: "
NOT_INFORMED = "N/I"
UNKNOWN_MODALITY = "Desconhecida"

# Check-digit weights of the 14-digit company tax ID (CNPJ), for the 13th
# and the 14th digit.
CNPJ_WEIGHTS_1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

# Accepted statement date layouts, tried in this order.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_FORMAT = "d/M/yyyy"

# Currency prefix: the real sign followed by a no-break space (U+00A0).
BRL_PREFIX = "R$\u00a0"

_NUMBER = r"^ *-?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing white space, tabs included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_ledger_registration(raw: Column) -> Column:
    """Ledger registration: drop one trailing ``.0``, trim, remove quotes."""
    no_suffix = F.regexp_replace(raw, r"\.0\z", "")
    return F.replace(trim_ws(no_suffix), F.lit('"'), F.lit(""))


def clean_registry_registration(raw: Column) -> Column:
    """Registry registration: remove quotes, then trim."""
    return trim_ws(F.replace(raw, F.lit('"'), F.lit("")))


def pad_registration(c: Column, width: int = 6) -> Column:
    """Left-pad with zeros to ``width`` when shorter; never truncates."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def is_ascii_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))


def cnpj_digits(c: Column) -> Column:
    """Keep only the ASCII digits of a tax ID."""
    return F.regexp_replace(c, r"[^0-9]", "")


def strip_id_punctuation(c: Column) -> Column:
    """Remove only ``.``, ``/`` and ``-`` (placeholders such as ``Reg: 1`` survive)."""
    return F.translate(c, "./-", "")


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for i, w in enumerate(weights, start=1):
        term = (F.ascii(F.substring(digits, i, 1)) - F.lit(48)) * F.lit(w)
        total = term if total is None else total + term
    r = total % F.lit(11)
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def cnpj_is_valid(cnpj: Column) -> Column:
    """Modulo-11 validity of a tax ID; never null (null input is invalid)."""
    def valid(d: Column) -> Column:
        check = [F.ascii(F.substring(d, i, 1)) - F.lit(48) for i in (13, 14)]
        return (
            (F.length(d) == 14)
            & (d != F.repeat(F.substring(d, 1, 1), 14))
            & (check[0] == _check_digit(d, CNPJ_WEIGHTS_1))
            & (check[1] == _check_digit(d, CNPJ_WEIGHTS_2))
        )

    # As an argument of the inner function, the digits are extracted once and not for each use.
    return F.coalesce(F.get(F.transform(F.array(cnpj_digits(cnpj)), valid), F.lit(0)), F.lit(False))


def _read_decimal(s: Column) -> Column:
    return F.when(s.rlike(_NUMBER), F.trim(s).try_cast(MONEY))


def amount_br(raw: Column) -> Column:
    """Brazilian format: delete every ``.``, turn ``,`` into ``.``; null on failure."""
    return _read_decimal(F.replace(F.replace(raw, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))


def amount_plain(raw: Column) -> Column:
    """Plain format: turn ``,`` into ``.``; null on failure."""
    return _read_decimal(F.replace(raw, F.lit(","), F.lit(".")))


def amount_auto(raw: Column) -> Column:
    """Brazilian format when the text has a comma, else read directly."""
    return F.when(F.contains(raw, F.lit(",")), amount_br(raw)).otherwise(_read_decimal(raw))


def money_or_zero(parsed: Column) -> Column:
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def parse_event_date(raw: Column) -> Column:
    """Statement date from ISO date, ISO timestamp or day-first text; else null."""
    return F.coalesce(
        F.call_function("try_to_date", raw, F.lit(DATE_FORMAT)),
        F.to_date(F.call_function("try_to_timestamp", raw, F.lit(TIMESTAMP_FORMAT))),
        F.call_function("try_to_date", raw, F.lit(DAY_FIRST_FORMAT)),
    )


def div_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly.

    Both inputs may carry up to two decimal places (money or counts).  They
    are scaled to integers, so the quotient in units of ``10**-scale`` is an
    exact integer division and no intermediate rounding can move a result by
    one unit.  ``denominator`` must be positive; returns
    ``decimal(38, scale)``, null when the denominator is null or not positive.
    """
    unit = 10**scale
    n = (numerator * F.lit(100 * unit)).cast("decimal(38,0)")
    d = (denominator * F.lit(100)).cast("decimal(38,0)")
    q = (F.lit(2) * F.abs(n) + d).cast("decimal(38,0)")
    two_d = (F.lit(2) * d).cast("decimal(38,0)")
    # q - pmod(q, 2d) is an exact multiple of 2d, so this division is exact.
    units = ((q - F.pmod(q, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d > 0, (signed / F.lit(unit)).cast(f"decimal(38,{scale})"))


def period_label(quarter: Column, year: Column) -> Column:
    """``<quarter>º Tri/<year>``, null when the quarter is null."""
    return F.concat(quarter.cast("string"), F.lit("º Tri/"), year.cast("string"))


def brl_currency(amount: Column) -> Column:
    """Brazilian currency text such as ``R$ 1.234,50`` (no-break space) or ``-R$ 50,00``."""
    body = F.translate(F.format_number(F.abs(amount), 2), ",.", ".,")
    return F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("")), F.lit(BRL_PREFIX), body)
