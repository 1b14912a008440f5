"""Exact-decimal column helpers.

Money never goes through ``double``: amounts are decimals, rounding is half
away from zero (Spark's ``round`` on decimals), and division happens last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A payroll value that reads as a number: optional minus, digits, optional fraction.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

AMOUNT_TYPE = T.DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (only spaces, as the exports pad with them)."""
    return F.trim(_col(c))


def parse_amount(c: Column | str, dtype: T.DecimalType = AMOUNT_TYPE) -> Column:
    """Read a text amount as a decimal; null when empty, null or not a plain number.

    The cast sits inside the ``when`` so it never sees text that fails the
    pattern, whatever order Catalyst evaluates filters in (ANSI casts raise).
    """
    t = trimmed_spaces(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(dtype))


def is_blank(c: Column | str) -> Column:
    return trimmed_spaces(c) == ""


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero (decimal ``round``; not banker's ``bround``)."""
    return F.round(_col(c), scale)


def truncate_toward_zero(c: Column | str, scale: int) -> Column:
    """Numeric truncation toward zero to ``scale`` places, keeping the decimal type."""
    x = _col(c)
    factor = F.lit(10 ** scale).cast(T.DecimalType(20, 0))
    shifted = x * factor
    cut = F.when(shifted >= 0, F.floor(shifted)).otherwise(F.ceil(shifted))
    return cut / factor


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` with null for a null or zero divisor."""
    return F.when(b.isNotNull() & (b != 0), a / b)


def minimal_text(c: Column | str) -> Column:
    """Minimal number text: ``12.5``, ``100``, ``.5``, ``-.25``, ``0``.

    No trailing zeros or point and no zero before the point, as a maskless
    number-to-text conversion prints it.
    """
    s = _col(c).cast(T.DecimalType(38, 2)).cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    s = F.regexp_replace(s, r"^(-?)0\.", "$1.")
    s = F.when(s.isin("-0", ""), F.lit("0")).otherwise(s)
    return s


def fixed2_text(c: Column | str) -> Column:
    """Two-place text with a leading zero and sign, never truncated: ``0.50``, ``-12.00``."""
    return _col(c).cast(T.DecimalType(38, 2)).cast("string")
