"""Exact rational rounding on decimal columns.

Spark divides decimals to a bounded scale (at least 6 places) and rounds that
quotient, so rounding it again to 2 places can be off by a cent when the
quotient sits next to a tie. These helpers scale both operands to integers and
use integer floor division (``a - pmod(a, b)`` is an exact multiple of ``b``),
which gives the exact half-away-from-zero result of ``num / den``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def _scale_of(c: Column, scale: int) -> Column:
    return (F.abs(c) * F.lit(10 ** scale).cast(_INT)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integer decimals a >= 0, b > 0, computed exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def _sign(num: Column, den: Column) -> Column:
    return F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))


def ratio_round(num: Column, num_scale: int, den: Column, den_scale: int, scale: int,
                out: T.DecimalType) -> Column:
    """``round(num / den, scale)`` half away from zero, exactly; null when ``den`` is 0 or null.

    ``num_scale`` / ``den_scale`` are the decimal scales of the operands (how
    many places they carry), so ``num * 10**num_scale`` is an integer.
    """
    n = _scale_of(num, num_scale)
    d = _scale_of(den, den_scale)
    a = n * F.lit(10 ** (den_scale + scale)).cast(_INT)
    b = d * F.lit(10 ** num_scale).cast(_INT)
    q = _floor_div(a * 2 + b, b * 2)
    value = (q * _sign(num, den)).cast(T.DecimalType(38, 0)) / F.lit(10 ** scale).cast(_INT)
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), value.cast(out))


def ratio_truncate(num: Column, num_scale: int, den: Column, den_scale: int, scale: int,
                   out: T.DecimalType) -> Column:
    """``num / den`` truncated toward zero to ``scale`` places, exactly; null when ``den`` is 0 or null."""
    n = _scale_of(num, num_scale)
    d = _scale_of(den, den_scale)
    a = n * F.lit(10 ** (den_scale + scale)).cast(_INT)
    b = d * F.lit(10 ** num_scale).cast(_INT)
    q = _floor_div(a, b)
    value = (q * _sign(num, den)).cast(T.DecimalType(38, 0)) / F.lit(10 ** scale).cast(_INT)
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), value.cast(out))
