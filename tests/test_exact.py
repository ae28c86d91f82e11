"""Exact rounding: hand-worked cases and a property check against Python fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.exact import bayesian_thousandths, half_up_div, mean_hundredths, scaled_to_decimal


def _half_away(num: int, den: int) -> int:
    q = Fraction(abs(num), abs(den))
    whole = q.numerator // q.denominator
    rounded = whole + (1 if q - whole >= Fraction(1, 2) else 0)
    sign = (1 if num >= 0 else -1) * (1 if den > 0 else -1)
    return sign * rounded if num != 0 else 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=1, max_size=30))
def test_half_up_div_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_div(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_away(n, d) for n, d in pairs]


def test_division_by_zero_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(half_up_div(F.col("n"), F.col("d"))).first()[0] is None


def _mean2(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "r int")
    return df.agg(scaled_to_decimal(mean_hundredths(F.col("r")), 2, 4)).first()[0]


def test_mean_boundaries(spark):
    # 201 / 200 = 1.005 exactly: rounds up, where a double mean may not
    assert _mean2(spark, [2] + [1] * 199) == Decimal("1.01")
    # 80104 / 20001 = 4.00499...: rounds down, where decimal avg rounds to 6 places first
    values = [5] * 100 + [4] * 19901
    assert sum(values) == 80104 and len(values) == 20001
    assert _mean2(spark, values) == Decimal("4.00")


def test_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "r int")
    assert df.agg(mean_hundredths(F.col("r"))).first()[0] is None


def _score(spark, n, r_h, c, m="4.0"):
    df = spark.createDataFrame([(n, r_h)], "n long, r long")
    return df.select(scaled_to_decimal(bayesian_thousandths(F.col("n"), F.col("r"), m, c), 3, 6)).first()[0]


def test_bayesian_uses_rounded_mean(spark):
    # sum 130,000 over 30,000 ratings: mean 4.3333 rounds to 4.33 before scoring
    mean_h = _half_away(130000 * 100, 30000)
    assert mean_h == 433
    assert _score(spark, 30000, mean_h, 5000) == Decimal("4.283")


def test_bayesian_zero_weight_and_count_is_null(spark):
    assert _score(spark, 0, 400, 0) is None


def test_bayesian_with_fractional_prior(spark):
    exact = (Fraction(5000) * Fraction("3.925") + 10 * Fraction(450, 100)) / 5010
    expected = Decimal(exact.numerator) / Decimal(exact.denominator)
    assert _score(spark, 10, 450, 5000, "3.925") == expected.quantize(Decimal("0.001"), ROUND_HALF_UP)
