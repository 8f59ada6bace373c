"""Numeric column expressions."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**12 registers: at most 4 KB per sketch, with a standard error of 1.6%.
SKETCH_BITS = 12

_SECONDS_PER_DAY = 86_400


def if_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1. Return 1 if the bounds are equal."""
    # Halve the operands if the range would overflow a double.
    scale = F.when(high - low > sys.float_info.max, 0.5).otherwise(1.0)
    return F.when(
        high > low, (value * scale - low * scale) / (high * scale - low * scale)
    ).otherwise(1.0)


def euclidean_distance(left_col: str, right_col: str) -> Column:
    """Compute the Euclidean distance between the vectors in two array columns."""
    return F.expr(
        f"sqrt(aggregate(zip_with({left_col}, {right_col}, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x))"
    )


def hashed_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash the arguments to a deterministic uniform value in the open interval (0, 1).

    Unlike ``rand``, the result is stable across file layouts and retries. Different salts give independent
    values, even with the same seed.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 12)
    return (bits + 0.5) / float(2**52)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for fractions in [0, 1] from their first 36 decimal places, using long division."""
    base = F.lit(10**18).cast("decimal(19,0)")
    divisor = denominator.cast("decimal(18,0)")
    digits, remainder = [], numerator
    for name in ("leading", "trailing"):
        shifted = remainder.cast("decimal(18,0)") * base
        digits.append(F.call_function("div", shifted, divisor).alias(name))
        remainder = shifted % divisor
    return F.struct(*digits)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch. Hashing first ensures empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(value), SKETCH_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch. The self-union selects the estimator that ignores row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
