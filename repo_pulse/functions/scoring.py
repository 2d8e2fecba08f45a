"""Scores, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the penetration score, in tenths: 0.6 per star and 0.4 per fork.
STAR_WEIGHT_TENTHS = 6
FORK_WEIGHT_TENTHS = 4


def penetration_score(stars: Column, forks: Column,
                      star_tenths: int = STAR_WEIGHT_TENTHS,
                      fork_tenths: int = FORK_WEIGHT_TENTHS) -> Column:
    """``0.6 * stars + 0.4 * forks`` computed exactly, NULL if either input is NULL.

    The weighted sum is formed in 64-bit integers and divided once, so equal exact scores
    (3 stars and 0 forks, 1 star and 3 forks) compare equal as doubles.
    """
    weighted = stars.cast("bigint") * star_tenths + forks.cast("bigint") * fork_tenths
    return weighted / F.lit(10.0)


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even, on the scaled binary value.

    This is NumPy's rule: 0.125 -> 0.12, 1.015 -> 1.01 (1.015 * 100 is just below 101.5).
    """
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def whole_number_text(value: Column) -> Column:
    """Half-to-even whole number as text, without separators (50.5 -> '50')."""
    return F.rint(value).cast("bigint").cast("string")


def thousands_text(value: Column) -> Column:
    """Whole number with a comma every three digits, such as ``12,345``; NULL stays NULL."""
    return F.format_number(value, 0)
