"""Decimal arithmetic that rounds once, half away from zero.

Spark reduces the scale whenever a result would exceed precision 38, so plain ``-`` and ``/`` on
``decimal(38,8)`` silently keep only seven and six decimal places. Overflow raises in ANSI mode.
"""

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barmart.schemas import QUANTITY

_SUBTRACTION_OPERAND_TYPE = DecimalType(37, 8)

# The scale to which Spark rounds the quotient of two precision-38 decimals.
_WIDE_QUOTIENT_SCALE = 6

# Upper bound on the accumulated relative error of two casts, a division and a multiplication.
_DOUBLE_ERROR_BOUND = 1e-15


def round_cast(value: Column, result_type: DecimalType) -> Column:
    """Round to the scale of ``result_type`` and cast to that type."""
    return F.round(value, result_type.scale).cast(result_type)


def exact_difference(left: Column, right: Column) -> Column:
    """``left - right`` as ``decimal(38,8)`` with all eight places."""
    return left.cast(_SUBTRACTION_OPERAND_TYPE) - right.cast(_SUBTRACTION_OPERAND_TYPE)


def weighted_sum_is_positive(*terms: tuple[int, Column]) -> Column:
    """Return whether a sum of decimals with small integer weights is positive.

    The result is exact at any magnitude. When the floating-point sum is inconclusive, integer and
    fractional parts are summed separately, since together they can exceed precision 38.
    """
    approx_terms = [weight * value.cast("double") for weight, value in terms]
    is_conclusive = (
        F.abs(sum(approx_terms)) > sum(map(F.abs, approx_terms)) * _DOUBLE_ERROR_BOUND
    )
    integer_sum = reduce(add, (F.floor(value) * weight for weight, value in terms))
    fraction_sum = reduce(
        add, (F.pmod(value, F.lit(1)) * weight for weight, value in terms)
    )
    return F.when(is_conclusive, sum(approx_terms) > 0).otherwise(
        integer_sum > F.floor(-fraction_sum)
    )


def rounded_quotient(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide two numbers of up to eight decimal places, rounding once to ``result_type``.

    Returns null if the denominator is zero or either operand is null. Decimal division is much
    slower than floating point, so it is only a fallback for when the floating-point quotient is too
    close to a tie to round reliably.
    """
    scaled = (
        F.try_divide(numerator.cast("double"), denominator.cast("double"))
        * 10.0**result_type.scale
    )
    rounded = F.rint(scaled)
    is_conclusive = 0.5 - F.abs(scaled - rounded) > F.abs(scaled) * _DOUBLE_ERROR_BOUND
    fast_quotient = rounded.cast("long") * F.lit(Decimal(10) ** -result_type.scale)
    exact_quotient = _decimal_quotient(numerator, denominator, result_type.scale)
    return F.when(is_conclusive, fast_quotient.cast(result_type)).otherwise(
        exact_quotient.cast(result_type)
    )


def _decimal_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals, rescaling the operands so that Spark rounds to ``scale`` decimal places."""
    shift = scale - _WIDE_QUOTIENT_SCALE
    numerator = numerator.cast(QUANTITY)
    denominator = denominator.cast(QUANTITY)
    if shift > 0:
        numerator = numerator * 10**shift
    elif shift < 0:
        denominator = denominator * 10**-shift
    shifted = F.try_divide(numerator, denominator).cast(
        DecimalType(35, _WIDE_QUOTIENT_SCALE)
    )
    return shifted * F.lit(Decimal(10) ** -shift)


def rounded_growth(value: Column, base: Column) -> Column:
    """``value / base - 1`` as ``decimal(38,8)``, rounded once."""
    return rounded_quotient(exact_difference(value, base), base, QUANTITY)
