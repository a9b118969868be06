"""Numeric expressions that are safe in ANSI mode and deterministic regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

DOUBLE_MANTISSA_BITS = 53


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two counts, rounding half away from zero; null for a zero denominator."""
    quotient = try_divide(numerator.cast("decimal(19, 0)"), denominator)
    return quotient.cast(f"decimal(18, {places})")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning 0 for a zero denominator or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)``. Uses decimals so 0.07 * 100 does not round up to 8."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies from 0 to 1, not at {fraction}")
    return ceil(count * lit(Decimal(str(fraction)))).cast("bigint")


def decimal_mean(column: str, scale: int) -> Column:
    """Return an aggregate expression for the mean of a decimal column, as a double.

    ``avg`` would round to the input scale plus four. Dividing two integers rounds only once, so
    groups with equal means produce identical doubles.
    """
    scale_factor = float(10**scale)
    return try_divide(
        (F.sum(column) * 10**scale).cast("double"), F.count(column) * scale_factor
    )


def add_to_cents(amount: Column, addend: Column) -> Column:
    """Add a high-scale decimal to a scale-2 amount and round once, half away from zero.

    The exact sum can exceed the 38-digit precision limit, so it is never computed directly.
    """
    carry = floor(addend, 2)
    total = amount + carry
    remainder = (addend - carry) * 200
    should_round_up = (remainder > 1) | ((remainder == 1) & (total >= 0))
    return (total + indicator(should_round_up) * lit(Decimal("0.01"))).cast(
        "decimal(38, 2)"
    )


def seeded_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a deterministic, pseudo-random 64-bit hash of the salt, seed and keys.

    Unlike ``rand``, the result is stable across task retries and changes in input order.
    Different salts produce independent draws.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform_draw(salt: str, seed: int, *keys: Column | str) -> Column:
    """Scale ``seeded_hash`` to a uniform value in [0, 1)."""
    bits = shiftrightunsigned(seeded_hash(salt, seed, *keys), 64 - DOUBLE_MANTISSA_BITS)
    return bits / float(2**DOUBLE_MANTISSA_BITS)
