"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.config import LEGACY_TEXT_CAP, TEXT_CAP, WHITESPACE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces and the
    information separators included (Spark's plain ``trim`` removes only ' ')."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when the value is NULL or empty after stripping."""
    c = _col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def cap_length(c, cap: int, keep: int, suffix: str = "...") -> Column:
    """Values longer than ``cap`` characters become their first ``keep``
    characters followed by ``suffix``."""
    c = _col(c)
    return F.when(F.length(c) > cap, F.concat(F.substring(c, 1, keep), F.lit(suffix))).otherwise(c)


def _cap_regex(keep: int) -> str:
    """Pattern matching text longer than ``keep + 3`` characters, keeping its first ``keep``."""
    return f"(?s)^(.{{{keep}}}).{{4,}}$"


def clean_text(c, max_length: int = TEXT_CAP) -> Column:
    """Loader text cleaning.

    In order: strip; empty becomes NULL; delete NUL characters (NULL if nothing
    remains); each CR and each LF becomes one space (so CRLF gives two); inner
    tabs stay; values over ``max_length`` characters keep their first
    ``max_length - 3`` characters plus '...'.

    Written as one flat chain (one trim, one translate that deletes NUL and maps
    CR and LF, one anchored pattern for the cap, one final empty-to-NULL), so
    the expression stays small when many columns are cleaned in one projection.
    Deleting NUL after the strip and before the empty test gives the same result
    as the steps in order, since NUL is not white space.
    """
    s = F.translate(strip(_col(c)), "\r\n\x00", "  ")
    s = F.regexp_replace(s, _cap_regex(max_length - 3), "$1...")
    return F.nullif(s, F.lit(""))


def clean_text_legacy(c, max_length: int = LEGACY_TEXT_CAP) -> Column:
    """Legacy CSV text cleaning: no strip; delete NUL; each CRLF pair, CR, LF
    and tab becomes one space; values over ``max_length`` characters keep their
    first ``max_length`` characters plus '...'; an empty result is NULL."""
    s = F.regexp_replace(F.translate(_col(c), "\x00", ""), "\r\n|[\r\n\t]", " ")
    s = F.regexp_replace(s, f"(?s)^(.{{{max_length}}}).+$", "$1...")
    return F.nullif(s, F.lit(""))
