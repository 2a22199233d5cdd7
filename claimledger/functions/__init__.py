"""Column expressions shared by the jobs; all of them run inside the JVM."""

from claimledger.functions.cleaning import (
    amount_auto,
    amount_br,
    amount_plain,
    brl_currency,
    clean_ledger_registration,
    clean_registry_registration,
    cnpj_digits,
    cnpj_is_valid,
    div_half_up,
    is_ascii_digits,
    pad_registration,
    parse_event_date,
    period_label,
    strip_id_punctuation,
    trim_ws,
)
from claimledger.functions.text import decode_line, split_fields

__all__ = [
    "amount_auto",
    "amount_br",
    "amount_plain",
    "brl_currency",
    "clean_ledger_registration",
    "clean_registry_registration",
    "cnpj_digits",
    "cnpj_is_valid",
    "decode_line",
    "div_half_up",
    "is_ascii_digits",
    "pad_registration",
    "parse_event_date",
    "period_label",
    "split_fields",
    "strip_id_punctuation",
    "trim_ws",
]
