import math
from decimal import Decimal

from pyspark.sql.functions import lit

from coverbook.functions.money import (
    cents_or_zero,
    mean_amount,
    to_cents,
    zero_if_missing,
)
from coverbook.schemas import BIGINT, DOUBLE
from tests.support.expressions import evaluate_expression


def test_to_cents_rounds_decimal_value_half_away_from_zero(spark):
    # As binary floats, 1.005 and 2.675 fall just below the rounding midpoint.
    expected = {
        1.005: Decimal("1.01"),
        2.675: Decimal("2.68"),
        -0.005: Decimal("-0.01"),
        -0.004: Decimal("0.00"),
        9_999_999_999.994: Decimal("9999999999.99"),
    }
    assert evaluate_expression(spark, to_cents, expected, DOUBLE) == expected


def test_to_cents_returns_null_on_overflow_or_non_finite_input(spark):
    expected = dict.fromkeys(
        [9_999_999_999.995, 1e11, math.inf, -math.inf, math.nan, None]
    )
    assert evaluate_expression(spark, to_cents, expected, DOUBLE) == expected


def test_only_null_and_nan_are_filled_with_zero(spark):
    expected = {None: 0.0, math.nan: 0.0, -5.0: -5.0, math.inf: math.inf}
    assert evaluate_expression(spark, zero_if_missing, expected, DOUBLE) == expected
    assert evaluate_expression(spark, cents_or_zero, expected, DOUBLE) == expected | {
        math.inf: None
    }


def test_mean_amount_avoids_double_rounding(spark):
    def mean_with_fixed_total(count):
        return mean_amount(lit(Decimal("100.00")), count)

    expected = {20_000: Decimal("0.01"), 20_001: Decimal("0.00"), 0: None}
    assert (
        evaluate_expression(spark, mean_with_fixed_total, expected, BIGINT) == expected
    )
