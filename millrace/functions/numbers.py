"""Arithmetic and aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "long"
    )


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places so that sums differing only in summation order compare equal."""
    return F.round(amount, 2)


def bitmap_bucket(value: Column | str) -> Column:
    """Return the bitmap bucket index of an integer. Each bucket covers 64 consecutive values."""
    return F.shiftright(value, 6)


def bitmap(value: Column) -> Column:
    """Aggregate a group's distinct integers into a 64-bit bitmap. All values must share one `bitmap_bucket`.

    Offsets and sequence numbers are dense, so this deduplicates them while shuffling only a fraction of the rows.
    """
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )
    )
