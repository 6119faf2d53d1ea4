"""Exact decimal amounts carried as text.

An amount is plain decimal text: an optional sign, at most 20 digits before the
point and at most 18 after it, no spaces or exponent (``7.`` and ``.5`` allowed).
The digits before and after the point are summed apart, each in a decimal with room
for billions of amounts, so no sum overflows or rounds; the two sums are joined when
printed, at the scale the inputs had.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE, FRACTION = "decimal(28,0)", "decimal(18,0)"
MAX_SCALE = 18
# Full match of a valid amount. \z, not $, so that a trailing newline is not accepted.
AMOUNT_PATTERN = r"^[+-]?(?:[0-9]{1,20}(?:\.[0-9]{0,18})?|\.[0-9]{1,18})\z"


def is_amount(text: Column) -> Column:
    """True when ``text`` is a valid amount; false for null."""
    return F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))


def amount_whole(text: Column) -> Column:
    """The signed digits before the point of a valid amount, as a decimal that can be summed."""
    whole = F.concat(F.lit("0"), F.substring_index(F.translate(text, "+-", ""), ".", 1)).cast(WHOLE)
    return F.when(text.startswith("-"), -whole).otherwise(whole)


def amount_fraction(text: Column) -> Column:
    """The signed digits after the point of a valid amount, counted in units of 10^-18."""
    digits = F.when(text.contains("."), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    fraction = F.rpad(digits, MAX_SCALE, "0").cast(FRACTION)
    return F.when(text.startswith("-"), -fraction).otherwise(fraction)


def amount_scale(text: Column) -> Column:
    """Number of digits after the point as written (``7.`` has 0, ``1.50`` has 2)."""
    return F.when(text.contains("."), F.length(text) - F.instr(text, ".")).otherwise(F.lit(0))


def amount_text(whole: Column, fraction: Column, scale: Column) -> Column:
    """Print summed whole and fraction parts as one plain amount with ``scale`` fraction digits (at least 1).

    Fractions may add up to more than one whole, or have the other sign: they are
    first brought to 0 or more units, below one whole, and the rest is carried.
    Cutting at ``scale`` is exact because no summed amount had more digits.
    """
    one = F.lit("1" + "0" * MAX_SCALE).cast("decimal(19,0)")
    rest = F.pmod(fraction, one)
    floor = whole + ((fraction - rest) / one).cast(WHOLE)
    negative = floor < 0
    # Below zero, -2 and 0.75 over is 1.25 with a minus.
    borrowed = negative & (rest > 0)
    units = F.when(borrowed, one - rest).otherwise(rest)
    digits = F.abs(floor) - F.when(borrowed, 1).otherwise(0)
    printed = F.lpad(units.cast("string"), MAX_SCALE, "0").substr(F.lit(1), F.greatest(F.lit(1), scale))
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits.cast("decimal(38,0)").cast("string"), F.lit("."), printed)


def not_before_epoch(ts: Column) -> Column:
    """A timestamp, raised to 1970-01-01 00:00:00 UTC when earlier or null."""
    return F.greatest(ts, F.timestamp_seconds(F.lit(0)))
