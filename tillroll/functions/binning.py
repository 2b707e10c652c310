"""Equal-width bin numbers with exact edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_interval_bin(value: Column, bins: int) -> Column:
    """Bin i of ``value``, where bin i covers [i / bins, (i + 1) / bins) and the last also holds 1.

    Values outside [0, 1] give null.
    """
    n = F.lit(float(bins))
    guess = F.floor(value * n)
    fixed = F.when(value < guess / n, guess - 1).when(value >= (guess + 1) / n, guess + 1).otherwise(guess)
    return F.when(value.between(0.0, 1.0), F.least(fixed, F.lit(bins - 1)).cast("int"))


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 0..bins-1 of ``value`` on [lo, hi] split into equal widths.

    Bin i holds [lo + i*w, lo + (i+1)*w) with w = (hi - lo) / bins, and the last
    bin also holds hi. The first guess ``floor((value - lo) / w)`` is corrected
    against the edges as computed, so a value on an edge always lands in the bin
    that starts there. Values outside [lo, hi] give null.
    """
    w = (hi - lo) / F.lit(float(bins))
    guess = F.floor((value - lo) / w).cast("long")

    def edge(i: Column) -> Column:
        return lo + i.cast("double") * w

    fixed = (
        F.when(value < edge(guess), guess - F.lit(1))
        .when(value >= edge(guess + F.lit(1)), guess + F.lit(1))
        .otherwise(guess)
    )
    clamped = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int")
    return F.when((value >= lo) & (value <= hi), clamped)
