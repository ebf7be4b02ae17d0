"""Text rendering of typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import _col


def double_text(c) -> Column:
    """Shortest round-trip text of a double in plain notation for everyday
    magnitudes ('12345678.5', '0.25', '3.0'); scientific notation outside
    1e-4 <= |x| < 1e16 and for values needing more than 10 decimals."""
    x = _col(c)
    in_range = (F.abs(x) >= 1e-4) & (F.abs(x) < 1e16)
    # Only values in range reach the decimal cast, which would overflow for large ones.
    ranged = F.when(in_range, x)
    plain = F.regexp_replace(ranged.cast("decimal(38,10)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    exact = plain.cast("double") == x
    zero = x == 0
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(zero, F.when(x.cast("string").startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
            .when(in_range & exact, plain)
            .otherwise(x.cast("string")))


def utc_date_text(c) -> Column:
    """'YYYY-MM-DD' of a timestamp's UTC date, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int")).cast("string")
