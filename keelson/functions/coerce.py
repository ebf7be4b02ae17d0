"""Typed coercion of textual fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.ids import DECIMAL_RE
from keelson.functions.text import _col, strip

# YYYY-MM-DD, optionally followed by a space or 'T' and HH:MM or HH:MM:SS[.fraction].
DATE_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$"


def to_number(c) -> Column:
    """Parse a decimal number (optional sign, digits with an optional fraction or
    a fraction alone, optional exponent) to double; anything else, including comma
    decimals, suffixes and non-finite results, is NULL."""
    s = strip(_col(c))
    # Only text matching the grammar is cast: a failing cast is costly.
    d = F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_date_strict(c) -> Column:
    """Parse 'YYYY-MM-DD', optionally followed by a time, to a date.  The date
    and the time must exist; everything else is NULL."""
    s = strip(_col(c))
    plain = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    hh = F.regexp_extract(s, DATE_RE, 3)
    mi = F.regexp_extract(s, DATE_RE, 4)
    ss = F.regexp_extract(s, DATE_RE, 6)
    time_ok = ((hh == "") | ((hh.cast("int") <= 23) & (mi.cast("int") <= 59)
                             & ((ss == "") | (ss.cast("int") <= 59))))
    day = F.regexp_extract(s, DATE_RE, 1).try_cast("date")
    return F.when(plain, s.try_cast("date")).when(s.rlike(DATE_RE) & time_ok, day)


def is_truthy_text(c) -> Column:
    """A text value is truthy when it is neither NULL nor ''."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_truthy_money(c) -> Column:
    """A money value is truthy when it is neither NULL, '' nor a number equal to 0."""
    c = _col(c)
    return is_truthy_text(c) & F.coalesce(to_number(c) != F.lit(0.0), F.lit(True))
