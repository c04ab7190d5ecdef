"""Column expressions that turn raw landed text into typed, comparable values.

Every function here takes and returns a ``Column`` and is built only from
Spark's built-in expressions, so it compiles into whole-stage code and runs
on the executors next to the scan. ANSI mode is assumed to be on: parsing
always goes through ``try_*`` functions so a bad value becomes NULL instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns. Java's ``$`` also matches before a final line break,
# so the patterns anchor with ``\A`` and ``\z`` to mean "the entire text".
DIGITS_ONLY = r"\A[0-9]+\z"
SIGNED_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
YEAR_MONTH_DAY = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# White space removed around numbers and dates: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
# Characters kept by phone normalisation: ASCII digits only.
NON_DIGIT = r"[^0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space: spaces, tabs, line breaks,
    vertical tabs and form feeds (the characters a regex ``\\s`` matches)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other
    white space stay, so ``'EAST\\t'`` keeps its tab."""
    return F.trim(_col(c))


def standardize(c: Column | str, case: str | None = None, trim: bool = False) -> Column:
    """Case-fold a text column, optionally trimming U+0020 spaces first.

    ``case`` is ``"upper"``, ``"lower"`` or ``None``. NULL stays NULL.
    """
    out = _col(c)
    if trim:
        out = trim_spaces(out)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    elif case is not None:
        raise ValueError(f"unknown case {case!r}")
    return out


def clean_region(c: Column | str = "region") -> Column:
    """Region label: U+0020 spaces trimmed, lower-cased; NULL stays NULL."""
    return standardize(c, case="lower", trim=True)


def clean_status(c: Column | str = "status") -> Column:
    """Status label: upper-cased without trimming, so padded values stay apart."""
    return standardize(c, case="upper")


def parse_amount(c: Column | str, pattern: str = DIGITS_ONLY) -> Column:
    """Amount text as a double when the whole text matches ``pattern``.

    The default accepts only ASCII digits: a sign, point, comma or any space
    makes the value NULL. Very long digit strings still parse (as a rounded
    double) rather than overflow.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def parse_decimal_text(c: Column | str) -> Column:
    """Number text (surrounding white space removed) as a double when it is an
    optionally signed decimal with at most one point, else NULL."""
    s = strip_whitespace(c)
    return F.when(s.rlike(SIGNED_DECIMAL), s.try_cast("double"))


def parse_decimal_amount(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Number text as ``decimal(precision, scale)``.

    The trimmed text must be an optionally signed decimal; it is rounded half
    away from zero to ``scale`` places, and a value that does not fit gives
    NULL.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(SIGNED_DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def parse_ymd_date(c: Column | str) -> Column:
    """Date from trimmed ``yyyy-M-d`` text (four-digit year, one- or two-digit
    month and day) that names a real calendar date, else NULL.

    The pattern fixes the shape; Spark's own string-to-date cast then checks
    the calendar (February 30 gives NULL) without a formatter per row.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(YEAR_MONTH_DAY), s.try_cast("date"))


def normalize_phone(c: Column | str) -> Column:
    """Phone text as ``ddd-ddd-dddd`` when exactly ten ASCII digits remain after
    removing everything else, else NULL (so a leading ``+1`` drops out)."""
    digits = F.regexp_replace(_col(c), NON_DIGIT, "")
    return F.when(
        F.length(digits) == 10,
        F.concat_ws("-", digits.substr(1, 3), digits.substr(4, 3), digits.substr(7, 4)),
    )


def normalize_domain(c: Column | str) -> Column:
    """Host name lower-cased with every ``.com`` removed; NULL unless the value
    contains a dot. White space is kept as it is."""
    c = _col(c)
    return F.when(c.contains("."), F.replace(F.lower(c), F.lit(".com"), F.lit("")))
