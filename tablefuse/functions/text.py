"""Parsing and normalising rules for the raw report fields.

Report fields arrive as nullable strings exactly as a CSV reader without a
schema returns them.  Every rule here is a built-in Spark expression, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding removed from both ends of a field: plain space and no-break space (U+00A0).
PAD_CHARS = " \u00a0"

# Whole-text patterns.  \A and \z anchor at the true ends; Java's $ would also
# accept a trailing line break.
_DIGITS = r"\A[0-9]+\z"
# A number as Java's string-to-double conversion reads it after trimming:
# decimal with an optional exponent, hexadecimal with a binary exponent, or a name.
_NUMBER = (r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
           r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?)\z")
# Characters at or below U+0020 at either end, as Java's String.trim removes them.
_JAVA_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_pad(c: Column | str) -> Column:
    """Remove leading and trailing spaces and no-break spaces."""
    return F.btrim(_col(c), F.lit(PAD_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_count(c: Column | str) -> Column:
    """Theft count: padding trimmed, every comma deleted, digits only, else NULL.

    ``" 1,072 "`` and ``"1072"`` both give 1072; empty, blank, ``n/a``, ``-``,
    ``12.5`` and ``1 234`` give NULL.  The result is a BIGINT.
    """
    s = F.regexp_replace(strip_pad(c), ",", "")
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Padding trimmed; the INT if only ASCII digits remain, else NULL."""
    s = strip_pad(c)
    return F.when(s.rlike(_DIGITS), s.try_cast("int"))


def parse_year(c: Column | str) -> Column:
    """Model year: padding trimmed, digits only, else NULL (INT)."""
    return parse_int(c)


def lenient_double(c: Column | str) -> Column:
    """Read a count the way an implicit string-to-double cast does.

    Characters at or below U+0020 are trimmed from both ends, and the rest is
    read only if it is a number as a whole: ``12.5``, ``.5``, ``1e3``, ``7d``,
    ``0x1p3``, ``NaN`` and ``-Infinity`` are.  Comma-grouped counts, inner
    spaces and no-break-space padding give NULL.
    """
    s = F.regexp_replace(_col(c), _JAVA_TRIM, "")
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def state_key(c: Column | str, empty_as_null: bool = True) -> Column:
    """State trimmed of spaces and no-break spaces, then lower-cased."""
    k = F.lower(strip_pad(c))
    return blank_to_null(k) if empty_as_null else k


def model_key(c: Column | str) -> Column:
    """Vehicle text trimmed, inner white-space runs collapsed, lower-cased; NULL if empty."""
    k = F.lower(F.regexp_replace(strip_pad(c), "[\\s\u00a0]+", " "))
    return blank_to_null(k)


def plain_key(c: Column | str) -> Column:
    """Text without outer spaces and no-break spaces, inner runs of them made one space, lower-cased; NULL if empty."""
    return blank_to_null(F.lower(F.regexp_replace(strip_pad(c), f"[{PAD_CHARS}]+", " ")))


def all_null(*cols: str) -> Column:
    """True when every listed column is NULL."""
    return F.coalesce(*[F.col(c) for c in cols]).isNull()
