"""Numeric column expressions: exact half-away rounding and strict rate parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrate.functions.text import strip_ws

# Upper bound (exclusive) of a plausible negotiated rate in dollars.
RATE_CEILING = 10_000_000.0

# A plain decimal number: optional sign, digits with optional fraction or a
# fraction alone, optional exponent. No grouping commas, currency signs,
# underscores, 'nan' or 'inf'.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Veltkamp splitting constant 2^27 + 1 for doubles.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, judged on
    the exact binary value of the double.

    Spark's ``round`` rounds the shortest decimal text of the double (so
    1.005 becomes 1.01 although the stored value is 1.00499...). Here the
    product ``x * 10^digits`` is formed together with its exact rounding error
    (Dekker's two-product; the scale has few bits, so only ``x`` is split).
    Only when the rounded product lands exactly on a half does the error
    decide the direction; a zero error is a true tie and goes away from zero.
    Everything stays inside whole-stage code generation.
    """
    x = _col(c)
    scale = float(10**digits)
    p = x * F.lit(scale)
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    frac = p - fl
    k = (
        F.when(frac > 0.5, fl + 1.0)
        .when(frac < 0.5, fl)
        .when(err > 0, fl + 1.0)
        .when(err < 0, fl)
        .when(p > 0, fl + 1.0)
        .otherwise(fl)
    )
    return F.when(F.isnan(x) | (F.abs(p) >= 4.0e15), x).otherwise(k / F.lit(scale))


def parse_decimal_text(c: Column | str) -> Column:
    """Strictly parse trimmed text as a decimal number; null when it is not one."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DECIMAL_TEXT), s.cast("double"))


def bounded_rate(value: Column) -> Column:
    """Keep a rate only when 0 < rate < 10,000,000 (NaN and null give null)."""
    return F.when(
        (value > F.lit(0.0)) & (value < F.lit(RATE_CEILING)) & ~F.isnan(value), value
    )


def rate_from_text(c: Column | str) -> Column:
    """Dollar text to a rate: strict decimal parse, then the rate bounds."""
    return bounded_rate(parse_decimal_text(c))


def percent_of(part: Column, whole: Column) -> Column:
    """part * 100 / whole as a double (null when whole is 0 or null)."""
    return part.cast("double") * F.lit(100.0) / F.nullif(whole.cast("double"), F.lit(0.0))
