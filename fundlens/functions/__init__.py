"""Column functions: key, type, amount, category and flag normalisation."""

from fundlens.functions.text import (
    DECIMAL_NUMERAL,
    FALSY_TOKENS,
    INTEGER_NUMERAL,
    TRUTHY_TOKENS,
    case_fold,
    category_key,
    first_token,
    is_truthy,
    is_unparsable_amount,
    normalize_key,
    normalize_round_type,
    parse_amount,
    round_half_even,
    sector_label,
    strip_chars,
    strip_unicode_whitespace,
    to_millions,
    trim_text,
    url_host,
)

__all__ = [
    "DECIMAL_NUMERAL",
    "FALSY_TOKENS",
    "INTEGER_NUMERAL",
    "TRUTHY_TOKENS",
    "case_fold",
    "category_key",
    "first_token",
    "is_truthy",
    "is_unparsable_amount",
    "normalize_key",
    "normalize_round_type",
    "parse_amount",
    "round_half_even",
    "sector_label",
    "strip_chars",
    "strip_unicode_whitespace",
    "to_millions",
    "trim_text",
    "url_host",
]
