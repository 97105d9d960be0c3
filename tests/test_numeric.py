"""Exact rounded ratios and threshold tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.functions.numeric import pct, ratio_exceeds, round_ratio


@pytest.mark.parametrize(
    "n, d, expected",
    [
        ("10.05", "1000", "1.01"),      # an exact half rounds away from zero
        ("-10.05", "1000", "-1.01"),
        ("10.05", "-1000", "-1.01"),
        ("1004999.60", "100000000", "1.00"),  # a quotient rounded first would give 1.01
        ("15.004", "100", "15.00"),
        ("0", "7", "0.00"),
        ("2", "3", "66.67"),
        ("-2", "3", "-66.67"),
        ("1", "0", None),
        (None, "5", None),
        ("5", None, None),
    ],
)
def test_pct_is_exact(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n string, d string").select(
        pct(F.col("n").cast("decimal(20,3)"), F.col("d").cast("decimal(20,3)"),
            input_scale=3).alias("p")
    )
    got = df.first().p
    assert got == (None if expected is None else Decimal(expected))


def test_pct_agrees_with_exact_fractions(spark):
    from fractions import Fraction
    import random

    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-10**7, 10**7) or 1) for _ in range(2000)]
    pairs += [(k * 5, 1000) for k in range(-50, 50)]  # many exact halves
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", pct(F.col("n").cast("decimal(20,2)") / 100, F.col("d").cast("decimal(20,0)"),
                      input_scale=2).alias("p"))
    for r in df.collect():
        exact = Fraction(r.n, r.d)  # pct(n / 100, d) = n / d
        sign = -1 if exact < 0 else 1
        hundredths = (abs(exact) * 100 + Fraction(1, 2)) // 1
        assert r.p == Decimal(sign * int(hundredths)) / 100, (r.n, r.d, r.p)


def test_round_ratio_of_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "a long, b long").select(
        round_ratio("a", "b", digits=4, input_scale=0).alias("r"))
    assert [r.r for r in df.collect()] == [Decimal("0.3333"), Decimal("0.6667"), None]


def test_ratio_exceeds_flips_for_negative_denominators(spark):
    rows = [("50", "-100"), ("20.004", "100"), ("20", "100"), ("1", "0"), (None, "1")]
    df = spark.createDataFrame(rows, "n string, d string").select(
        ratio_exceeds(F.col("n").cast("decimal(10,3)"), F.col("d").cast("decimal(10,3)"), 20)
        .alias("x"))
    assert [r.x for r in df.collect()] == [False, True, False, None, None]
