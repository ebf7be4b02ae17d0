"""Unicode case folding as a Spark expression.

Spark's ``lower`` lower-cases; full case folding also maps characters such as
'ß' to 'ss' and 'ς' to 'σ'.  The mapping is derived from the running Python's
Unicode database: one ``translate`` for single-character folds, and a
replacement per character whose fold is longer.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.config import WHITESPACE
from keelson.functions.text import _col, strip


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    src, dst, multi = [], [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        low = ch.lower()
        fold = ch.casefold()
        if fold == low:
            continue
        # Work on lower-cased text, so map the lower-cased form to the fold.
        if len(low) == 1 and len(fold) == 1:
            src.append(low)
            dst.append(fold)
        elif len(low) == 1:
            multi.append((low, fold))
    return "".join(src), "".join(dst), tuple(dict(multi).items())


def casefold(c) -> Column:
    """Full Unicode case folding of a text column."""
    src, dst, multi = _fold_tables()
    out = F.translate(F.lower(_col(c)), src, dst)
    for ch, fold in multi:
        out = F.replace(out, F.lit(ch), F.lit(fold))
    return out


def normal_name(c) -> Column:
    """A name without the differences of case and white space: stripped, inner runs of
    white space as one space, case folded."""
    spaces = "[" + "".join(f"\\x{{{ord(x):X}}}" for x in WHITESPACE) + "]+"
    return casefold(F.regexp_replace(strip(c), spaces, " "))
