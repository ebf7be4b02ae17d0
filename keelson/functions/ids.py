"""Project-key canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import _col, strip

# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"
# Text that is already a canonical key: at most 18 digits (always within 64 bits), no leading zero.
CANONICAL_RE = r"^(0|[1-9][0-9]{0,17})\z"
NON_FINITE_RE = r"(?i)^[+-]?(nan|inf|infinity)\z"


def canonical_id(c) -> Column:
    """Canonical form of a project key.

    Integer-like text (a decimal number whose integer part fits in a signed
    64-bit integer) becomes its integer part, truncated toward zero, as plain
    digits: '105617.0' -> '105617', '007' -> '7', '-0.5' -> '0', '1e3' -> '1000'.
    NaN and infinity in any spelling give NULL.  Anything else, '' included, is
    returned unchanged.  Idempotent.

    Keys already in canonical form (up to 18 digits, no leading zero), the
    common case, are recognised by one anchored match and returned as they are;
    other integers take an exact cast, and only the rest are matched against the
    number grammar.
    """
    raw = _col(c)
    s = strip(raw)
    # A failing cast is costly, so only integer-looking text is cast.
    as_int = F.when(s.rlike(INTEGER_RE), s.try_cast("bigint"))
    # Plain decimals: take the integer digits textually, which is exact for any length.
    sign = F.regexp_extract(s, r"^([+-]?)", 1)
    digits = F.regexp_extract(s, r"^[+-]?([0-9]*)", 1)
    plain_text = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")),
                          F.when(digits == "", F.lit("0")).otherwise(digits))
    plain_val = plain_text.try_cast("bigint")
    # Exponent forms: move the point within the digits and cut there, which is exact for any length.
    fraction = F.regexp_extract(s, r"\.([0-9]*)", 1)
    power = F.regexp_extract(s, r"[eE]([+-]?[0-9]+)", 1).try_cast("bigint")
    # Further right than this, any digit but 0 is out of range.
    places = F.length(digits) + F.least(power, F.length(fraction) + 20)
    moved = F.when(places > 0, F.rpad(F.concat(digits, fraction), places.cast("int"), F.lit("0"))).otherwise("0")
    exp_val = F.concat(F.when(sign == "-", "-").otherwise(""), moved).try_cast("bigint")
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(raw.rlike(CANONICAL_RE), raw)
            .when(as_int.isNotNull(), as_int.cast("string"))
            .when(s.rlike(NON_FINITE_RE), F.lit(None).cast("string"))
            .when(s.rlike(PLAIN_DECIMAL_RE), F.coalesce(plain_val.cast("string"), raw))
            .when(s.rlike(DECIMAL_RE), F.coalesce(exp_val.cast("string"), raw))
            .otherwise(raw))
