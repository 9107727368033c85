"""Expressions for parsing, rounding and formatting numbers.

Targets and attainments round half to even (6.25 becomes 6.2), matching how a database rounds
doubles. Formatted ratios round the double's exact binary value half up (6.25 becomes 6.3). The published
figures depend on both rounding modes, so both are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    from_json,
    get,
    lit,
    raise_error,
    regexp_extract,
    rint,
    size,
    sort_array,
    try_divide,
    try_sum,
    when,
)

_LEADING_NUMBER = r"\A *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def lenient_double(text: Column) -> Column:
    """Parse a string's numeric prefix as a double: ``'3 units'`` is 3, ``'n/a'`` is 0, and null stays null."""
    number = regexp_extract(text, _LEADING_NUMBER, 1).try_cast("double")
    return when(text.isNotNull(), coalesce(number, lit(0.0)))


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits, returning null for any other input."""
    return regexp_extract(text, rf"\A[0-9]{{1,{max_digits}}}\z", 0).try_cast("long")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_and_round_targets(target: Column) -> Column:
    """Sum fractional targets and round half to even to an integer; null if there are no targets.

    Targets are summed as decimals and rounded once, so summation order cannot affect the result. Raises an
    error if the sum overflows ``bigint``.
    """
    decimal_target = target.try_cast("decimal(38,18)")
    rounded_sum = bround(try_sum(decimal_target)).try_cast("long")
    has_overflow = (count(target) > count(decimal_target)) | (
        (count(decimal_target) > 0) & rounded_sum.isNull()
    )
    return when(
        has_overflow, raise_error("a sum of targets is too large for a whole number")
    ).otherwise(rounded_sum)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100`` unrounded, or 0 for a zero denominator or null input."""
    # Adding zero normalizes the -0.0 that a negative denominator can produce to 0.0.
    return coalesce_zero(try_divide(numerator, denominator) * 100) + 0.0


def attainment(actual: Column | str, target: Column | str) -> Column:
    """Return ``actual`` as a percentage of ``target``, rounded half to even to one decimal place."""
    return rint(percent(actual, target) * 10) / 10 + 0.0


def format_percent(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """Format ``percent`` to exactly ``digits`` decimal places, rounding half up; a zero denominator gives ``0``."""
    value = percent(numerator, denominator)
    # format_number rounds the exact binary value, but half to even. A double can only be a tie
    # if it is a multiple of 2 ** -(digits + 1), and round() is exact for those values.
    is_possible_tie = (value * 2 ** (digits + 1)) % 1 == 0
    adjusted = when(is_possible_tie, F.round(value, digits)).otherwise(value)
    return when(
        denominator != 0, _format_number(adjusted, f"{0:.{digits}f}")
    ).otherwise("0")


def format_percent_label(
    numerator: Column, denominator: Column, digits: int = 1
) -> Column:
    """Append a percent sign to ``format_percent``: ``6.3%``, ``0.0%``, or ``0%`` for a zero denominator."""
    return concat(format_percent(numerator, denominator, digits), lit("%"))


def format_attainment_label(value: Column) -> Column:
    """Format a rounded attainment with a percent sign and no trailing ``.0``: ``6.2%``, ``50%``."""
    return concat(_format_number(value, "0.#"), lit("%"))


def array_median(values: Column) -> Column:
    """Return the median of a small, non-empty array, averaging the two middle values if its size is even."""
    sorted_values = sort_array(values)
    last_index = size(values) - 1
    return (
        sorted_values[floor(last_index / 2)] + sorted_values[ceil(last_index / 2)]
    ) / 2


def long_array_literal(values: Sequence[int]) -> Column:
    """Return an ``array<bigint>`` literal that is a single constant in the query plan, regardless of length."""
    return from_json(lit(str(list(values))), "array<bigint>")


def find_bucket_index(column: str, lower_bounds: Sequence[int]) -> Column:
    """Binary search ascending ``lower_bounds`` for the index of the last bound <= the column value; 0 if none."""
    if len(lower_bounds) < 2:
        return lit(0).cast("long")
    bounds_array = long_array_literal(lower_bounds)

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride) <= col(column), index + stride
        ).otherwise(index)

    strides = long_array_literal(
        [1 << bit for bit in reversed(range((len(lower_bounds) - 1).bit_length()))]
    )
    return aggregate(strides, lit(0).cast("long"), advance_index)


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))
