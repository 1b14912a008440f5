"""Text column helpers used by the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def humanize_code(c: Column | str) -> Column:
    """``PART_TIME`` -> ``Part Time``: underscores become spaces, each word capitalised."""
    return F.initcap(F.regexp_replace(_col(c), "_", " "))


def split_before(c: Column | str, sep: str = "|") -> Column:
    """Text before the first ``sep``; null without a separator or with nothing before it."""
    x = _col(c)
    pos = F.instr(x, sep)
    return F.when(pos > 1, F.substr(x, F.lit(1), pos - 1))


def split_after(c: Column | str, sep: str = "|") -> Column:
    """Text after the first ``sep`` (later separators kept); the whole text without one; null when empty."""
    x = _col(c)
    pos = F.instr(x, sep)
    rest = F.when(pos == 0, x).otherwise(F.substr(x, pos + 1))
    return F.when(rest != "", rest)


def first_space_last(first: Column | str, last: Column | str) -> Column:
    """``first last`` with each part trimmed; a missing part is left out with its space."""
    f, l = F.trim(_col(first)), F.trim(_col(last))
    return F.when(f.isNull() & l.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", f, l))


def normalise_name(c: Column | str) -> Column:
    """Trim, collapse inner runs of spaces and lower-case (accents kept)."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), " +", " "))
