"""Scalar column expressions shared by the jobs.

Every function returns a ``Column`` built from ``pyspark.sql.functions``,
so the work runs JVM-side and fuses into whole-stage codegen. None of them
triggers an action, so they also apply to streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yield band labels and their lower bounds in tonnes per hectare (inclusive).
BAND_HIGH, BAND_MEDIUM, BAND_LOW = "Tinggi", "Sedang", "Rendah"
HIGH_YIELD, MEDIUM_YIELD = 5.0, 3.0

# Accuracy band labels and their upper bounds on the error fraction (exclusive).
VERY_ACCURATE, ACCURATE, LESS_ACCURATE = "Sangat Akurat", "Akurat", "Kurang Akurat"
VERY_ACCURATE_CUT, ACCURATE_CUT = 0.1, 0.2


def as_column(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = as_column(col)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; null when the divisor is 0 or either side is null."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def productivity(production="produksi_ton", area="luas_panen_ha") -> Column:
    """Yield in tonnes per hectare, unrounded; null for a zero area."""
    return safe_ratio(production, area)


def productivity_band(col="produktivitas", high=HIGH_YIELD, medium=MEDIUM_YIELD) -> Column:
    """At least ``high`` is 'Tinggi', at least ``medium`` is 'Sedang', anything else 'Rendah'."""
    c = as_column(col)
    return F.when(c >= high, F.lit(BAND_HIGH)).when(c >= medium, F.lit(BAND_MEDIUM)).otherwise(F.lit(BAND_LOW))


def days_between(start, end) -> Column:
    """Days from ``start`` to ``end`` as a double, from the timestamps' microseconds; null if either is null."""
    micros = F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
    return micros / F.lit(86_400_000_000.0)


def absolute_error(actual, predicted) -> Column:
    return F.abs(as_column(actual) - as_column(predicted))


def error_fraction(actual, predicted) -> Column:
    """abs(actual - predicted) / actual with the divisor's sign kept; null for a zero actual."""
    return F.try_divide(absolute_error(actual, predicted), as_column(actual))


def percentage_error(actual, predicted) -> Column:
    """The error fraction times 100, unrounded."""
    return error_fraction(actual, predicted) * F.lit(100.0)


def accuracy_band(actual, predicted, cuts=(VERY_ACCURATE_CUT, ACCURATE_CUT)) -> Column:
    """Band on the error fraction: below the first cut 'Sangat Akurat', below the second 'Akurat'.

    A null or NaN fraction falls through to 'Kurang Akurat'.
    """
    frac = error_fraction(actual, predicted)
    very, fair = cuts
    banded = (
        F.when(F.isnan(frac), F.lit(LESS_ACCURATE))
        .when(frac < very, F.lit(VERY_ACCURATE))
        .when(frac < fair, F.lit(ACCURATE))
    )
    return banded.otherwise(F.lit(LESS_ACCURATE))


def with_label(text: str, name: str = "kategori") -> Column:
    return F.lit(text).alias(name)


# Keyed bucketing. M is the Mersenne prime 2^31 - 1; with it every product below
# fits in a signed 64-bit integer, so any engine reproduces the same buckets.
HASH_MODULUS = 2147483647
SPLIT_MULTIPLIER = 48271
SAMPLE_MULTIPLIER = 16807


def hash_bucket(key, multiplier: int, seed: int = 42, buckets: int = 100) -> Column:
    """Deterministic bucket in [0, buckets) of an integer key, independent of partitioning."""
    m = F.lit(HASH_MODULUS).cast("bigint")
    k = F.pmod(as_column(key).cast("bigint"), m)
    h = F.pmod(k * F.lit(multiplier).cast("bigint") + F.lit(seed).cast("bigint"), m)
    return F.pmod(F.pmod(h * h, m), F.lit(buckets).cast("bigint")).cast("int")


# 1970-01-05, the first Monday after the Unix epoch, in microseconds.
_FIRST_MONDAY_MICROS = 4 * 86_400_000_000
_WEEK_MICROS = 7 * 86_400_000_000


def utc_week_start(ts) -> Column:
    """The Monday 00:00 UTC that starts the week of ``ts``, whatever the session time zone."""
    since = F.unix_micros(as_column(ts)) - F.lit(_FIRST_MONDAY_MICROS)
    weeks = F.floor(since / F.lit(_WEEK_MICROS))
    return F.timestamp_micros(weeks * F.lit(_WEEK_MICROS) + F.lit(_FIRST_MONDAY_MICROS))


def utc_month_start(ts) -> Column:
    """The first day of the UTC calendar month of ``ts``, as a date."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(as_column(ts)) / F.lit(86_400)).cast("int"))
    return F.trunc(day, "month")
