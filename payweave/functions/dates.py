"""Date column helpers: validity tests, month boundaries and journal labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of an effective-dated version.
END_OF_TIME = dt.date(4712, 12, 31)

# Months between a period end and the fiscal period it is booked in (August is period 01).
FISCAL_OFFSET_MONTHS = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def valid_on(d: dt.date | str | Column, start: str = "effective_start_date", end: str = "effective_end_date") -> Column:
    """True when the closed interval ``[start, end]`` contains ``d``.

    Written as two comparisons against a literal so both reach the Parquet scan
    as pushed filters when ``d`` is a constant.
    """
    x = lit_date(d)
    return (_col(start) <= x) & (_col(end) >= x)


def month_bounds(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month containing ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first = as_of.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return first, nxt - dt.timedelta(days=1)


def in_month_of(c: Column | str, as_of: dt.date | str) -> Column:
    """Date lies in the calendar month of ``as_of`` (a pushable range, not ``trunc(c) = x``)."""
    first, last = month_bounds(as_of)
    return (_col(c) >= F.lit(first)) & (_col(c) <= F.lit(last))


def fiscal_batch_id(period_end: Column | str) -> Column:
    """``MMyyyy`` of the period end moved back seven months, then ``99``: 2025-08-31 -> ``01202599``."""
    shifted = F.add_months(_col(period_end), -FISCAL_OFFSET_MONTHS)
    return F.concat(F.date_format(shifted, "MMyyyy"), F.lit("99"))


def uk_date_text(c: Column | str) -> Column:
    """``dd/MM/yyyy``."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def payroll_line_memo(period_end: Column | str, suffix: Column | str = " UK Payroll") -> Column:
    """``Aug 25 UK Payroll``: English month abbreviation, two-digit year and a fixed suffix."""
    return F.concat(F.date_format(_col(period_end), "MMM yy"), F.lit(suffix))
