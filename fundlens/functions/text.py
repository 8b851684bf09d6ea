"""Column expressions that clean the raw text of the funding inputs.

Every function takes and returns a :class:`pyspark.sql.Column` and is built
only from ``pyspark.sql.functions``, so it stays inside whole-stage codegen and
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Characters Python's str.strip() removes: the Unicode white space set plus the
# four ASCII information separators (U+001C..U+001F).
UNICODE_WHITESPACE_CLASS = (
    "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)

# Flag texts that mean "set" in the one-hot mapping.
TRUTHY_TOKENS = ("1", "1.0", "true", "True")
# Flag texts that are a recognised "unset".
FALSY_TOKENS = ("0", "0.0", "false", "False")

# A plain decimal numeral: optional sign, digits with an optional fraction,
# optional exponent. Thousands separators, words, NaN and Infinity do not match.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer numeral (used when guessing column types).
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: ColumnLike, chars: str = " ") -> Column:
    """Remove every leading and trailing character found in ``chars``."""
    return F.btrim(_col(c), F.lit(chars))


def strip_unicode_whitespace(c: ColumnLike) -> Column:
    """Remove leading and trailing Unicode white space, no-break space included."""
    cls = UNICODE_WHITESPACE_CLASS
    return F.regexp_replace(_col(c), f"^[{cls}]+|[{cls}]+$", "")


def trim_text(c: ColumnLike, whitespace: str = "spaces") -> Column:
    """Trim outer white space: ``spaces`` trims U+0020 only, ``unicode`` all of it."""
    if whitespace == "unicode":
        return strip_unicode_whitespace(c)
    if whitespace == "spaces":
        return F.trim(_col(c))
    raise ValueError(f"unknown whitespace rule {whitespace!r}")


def case_fold(c: ColumnLike, upper: bool = False) -> Column:
    return F.upper(_col(c)) if upper else F.lower(_col(c))


def normalize_key(
    c: ColumnLike, strip_slashes: bool = True, whitespace: str = "spaces"
) -> Column:
    """Company key: outer spaces (and slashes) removed, then lower-cased.

    Inner slashes and other inner white space stay. With ``whitespace='unicode'``
    all outer Unicode white space is removed first, then outer runs of spaces and
    slashes, as a pandas ``strip()`` followed by a ``[ /]`` strip would do.
    """
    c = _col(c)
    if whitespace == "unicode":
        folded = F.lower(strip_unicode_whitespace(c))
        return F.regexp_replace(folded, "^[ /]+|[ /]+$", "") if strip_slashes else folded
    return F.lower(strip_chars(c, " /" if strip_slashes else " "))


def normalize_round_type(c: ColumnLike, whitespace: str = "spaces") -> Column:
    return F.lower(trim_text(c, whitespace))


def parse_amount(c: ColumnLike, bad_amounts: str = "null") -> Column:
    """Amount text to double; anything that is not a plain decimal numeral is NULL.

    Outer spaces are ignored. NaN, Infinity, thousands separators and currency
    text all give NULL, so no malformed value can outrank a real amount. With
    ``bad_amounts='fail'`` such text ends the job instead.
    """
    text = F.trim(_col(c))
    amount = F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double"))
    if bad_amounts == "null":
        return amount
    if bad_amounts == "fail":
        return amount.when(text.isNotNull(), F.raise_error(F.concat(F.lit("not an amount: "), text)))
    raise ValueError(f"unknown rule for bad amounts {bad_amounts!r}")


def is_unparsable_amount(c: ColumnLike) -> Column:
    """True when the amount text is present but :func:`parse_amount` rejects it."""
    c = _col(c)
    return c.isNotNull() & ~F.trim(c).rlike(DECIMAL_NUMERAL)


def parse_date(c: ColumnLike) -> Column:
    """Date from ``YYYY-MM-DD`` or ``DD-MM-YYYY`` text, outer spaces ignored.

    Other text and days that no calendar has, such as ``0000-00-00``, give NULL.
    """
    text = F.regexp_replace(F.trim(_col(c)), r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1")
    in_form = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (text >= "0001")
    return F.when(in_form, text.try_cast("date"))


def to_millions(c: ColumnLike) -> Column:
    return _col(c) / F.lit(1_000_000.0)


def round_half_even(c: ColumnLike, digits: int = 3) -> Column:
    """Round in double arithmetic with halves to even, as NumPy rounds."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def first_token(
    c: ColumnLike,
    separators: Sequence[str] = ("|", ",", ";"),
    whitespace: str = "spaces",
) -> Column:
    """Text before the first separator, trimmed and lower-cased.

    Separators are tried by priority, not by position: when the text holds a
    pipe, the part before the first pipe wins even if a comma comes earlier.
    NULL stays NULL and a leading separator gives the empty string.
    """
    c = _col(c)
    expr = None
    for sep in separators:
        branch = F.substring_index(c, sep, 1)
        expr = F.when(c.contains(sep), branch) if expr is None else expr.when(c.contains(sep), branch)
    expr = c if expr is None else expr.otherwise(c)
    return F.lower(trim_text(expr, whitespace))


def is_truthy(c: ColumnLike, tokens: Sequence[str] = TRUTHY_TOKENS) -> Column:
    """A one-hot flag is set when its text is exactly one of ``tokens``; NULL is unset."""
    return F.coalesce(_col(c).cast("string").isin(list(tokens)), F.lit(False))


def sector_label(name: str, style: str = "spaced") -> str:
    """Sector label for a mapping header.

    ``spaced``: lower-cased with ``_`` read as a space. ``words``: every run of
    characters other than ASCII letters and digits becomes one space, outer ones
    dropped. ``alnum``: only ASCII letters and digits remain.
    """
    import re

    if style == "spaced":
        return name.replace("_", " ").lower()
    if style == "words":
        return re.sub(r"[^0-9A-Za-z]+", " ", name).strip(" ").lower()
    if style == "alnum":
        return re.sub(r"[^0-9A-Za-z]+", "", name).lower()
    raise ValueError(f"unknown label style {style!r}")


def category_key(c: ColumnLike, style: str = "trim", whitespace: str = "spaces") -> Column:
    """Lookup key of a category.

    ``trim``: outer white space removed, lower-cased. ``alnum_space``: every
    character but ASCII letters, digits and spaces dropped, lower-cased, trimmed.
    """
    c = _col(c)
    if style == "trim":
        return F.lower(trim_text(c, whitespace))
    if style == "alnum_space":
        return F.trim(F.lower(F.regexp_replace(c, "[^A-Za-z0-9 ]", "")))
    raise ValueError(f"unknown category key style {style!r}")


def url_host(c: ColumnLike) -> Column:
    """Host of a web address: trimmed, lower-cased, scheme and ``www.`` removed,
    cut before the first ``/``, ``?`` or ``#``. Empty results become NULL."""
    text = F.lower(F.trim(_col(c)))
    text = F.regexp_replace(text, "^https?://", "")
    text = F.regexp_replace(text, "^www[.]", "")
    host = F.regexp_extract(text, "^([^/?#]*)", 1)
    return F.when(host != "", host)
