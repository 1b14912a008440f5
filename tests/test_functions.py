"""Column helpers: amount parsing, exact rounding, number text, code splitting and labels."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, ROUND_DOWN, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.functions.dates import fiscal_batch_id, payroll_line_memo, uk_date_text
from payweave.functions.exact import ratio_round, ratio_truncate
from payweave.functions.numbers import fixed2_text, minimal_text, parse_amount
from payweave.functions.text import first_space_last, humanize_code, normalise_name, split_after, split_before


def _one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_parse_amount_accepts_plain_numbers_only(spark):
    # made-up result values covering padding, blanks, decimal commas and text
    values = [" 12.50", "-3", "0.007", "", "   ", None, "-33,32", "1e5", "12.", ".5", "REF/1/ADJ", "+4"]
    got = _one(spark, parse_amount("v"), [(v,) for v in values], "v string")
    assert got == [Decimal("12.5"), Decimal("-3"), Decimal("0.007"), None, None, None, None, None, None, None,
                   None, None]


@pytest.mark.parametrize("value,expected", [
    ("12.50", "12.5"), ("100", "100"), ("0.5", ".5"), ("-0.25", "-.25"), ("0", "0"), ("0.00", "0"),
    ("-12", "-12"), ("1234.05", "1234.05"), (None, None),
])
def test_minimal_text(spark, value, expected):
    got = _one(spark, minimal_text(F.col("v").cast("decimal(18,2)")), [(value,)], "v string")
    assert got == [expected]


@pytest.mark.parametrize("value,expected", [("0.5", "0.50"), ("100", "100.00"), ("-7.125", "-7.13"),
                                            ("12345678901.2", "12345678901.20"), (None, None)])
def test_fixed2_text(spark, value, expected):
    got = _one(spark, fixed2_text(F.col("v").cast("decimal(38,6)")), [(value,)], "v string")
    assert got == [expected]


@pytest.mark.parametrize("desc,account,internal", [
    ("a|b", "a", "b"), ("abc", None, "abc"), ("a|", "a", None), ("a|b|c", "a", "b|c"), ("|x", None, "x"),
    (None, None, None), ("", None, None),
])
def test_split_account_pair(spark, desc, account, internal):
    df = spark.createDataFrame([(desc,)], "d string").select(split_before("d"), split_after("d"))
    assert tuple(df.first()) == (account, internal)


def test_exact_ratio_rounding_matches_fractions(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        n = Decimal(rng.randint(-10 ** 7, 10 ** 7)) / 100
        d = Decimal(rng.randint(1, 10 ** 5)) / 10
        rows.append((n, d))
    rows += [(Decimal("0.05"), Decimal("1.0")), (Decimal("-0.05"), Decimal("1.0")), (Decimal("2.5"), Decimal("0.0"))]
    schema = T.StructType([T.StructField("n", T.DecimalType(12, 2)), T.StructField("d", T.DecimalType(8, 1))])
    df = spark.createDataFrame(rows, schema).select(
        "n", "d", ratio_round(F.col("n"), 2, F.col("d"), 1, 2, T.DecimalType(20, 2)).alias("r"),
        ratio_truncate(F.col("n"), 2, F.col("d"), 1, 2, T.DecimalType(20, 2)).alias("t"))
    for n, d, r, t in df.collect():
        if d == 0:
            assert r is None and t is None
            continue
        q = Fraction(n) / Fraction(d)
        sign = -1 if q < 0 else 1
        exact = Decimal(abs(q.numerator)) / Decimal(abs(q.denominator))
        want_r = sign * exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want_t = sign * exact.quantize(Decimal("0.01"), rounding=ROUND_DOWN)
        # the quotient of two scaled integers is exact to far more places than 2, so quantize is exact here
        assert r == want_r, (n, d)
        assert t == want_t, (n, d)


def test_humanize_and_names(spark):
    rows = [("PART_TIME", "  Zoë ", "  Van   der  Berg "), ("FULL_TIME", None, "Smith"), (None, None, None)]
    df = spark.createDataFrame(rows, "c string, f string, l string").select(
        humanize_code("c"), first_space_last("f", "l"), normalise_name("l"))
    assert [tuple(r) for r in df.collect()] == [
        ("Part Time", "Zoë Van   der  Berg", "van der berg"), ("Full Time", "Smith", "smith"), (None, None, None)]


@pytest.mark.parametrize("end,batch,memo", [
    (dt.date(2025, 8, 31), "01202599", "Aug 25 UK Payroll"), (dt.date(2026, 1, 31), "06202599", "Jan 26 UK Payroll"),
    (dt.date(2026, 7, 31), "12202599", "Jul 26 UK Payroll"), (dt.date(2024, 2, 29), "07202399", "Feb 24 UK Payroll"),
])
def test_journal_labels(spark, end, batch, memo):
    df = spark.createDataFrame([(end,)], "e date").select(fiscal_batch_id("e"), uk_date_text("e"),
                                                          payroll_line_memo("e"))
    assert tuple(df.first()) == (batch, end.strftime("%d/%m/%Y"), memo)
