"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer cell: digits, optionally followed by a dot and zeros only
# ("5", "5.", "5.000").  Signs, exponents, hex and other fractions are invalid.
INTEGER_PATTERN = r"^[0-9]+(\.0*)?$"

# Largest epoch second still inside year 9999; later stamps are treated as bad.
MAX_TIMESTAMP = 253402300799

WEI_TYPE = "decimal(38,0)"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: Column) -> Column:
    """The integer part of a cell that matches the integer pattern, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), F.substring_index(c, ".", 1))


def to_decimal(c: Column | str) -> Column:
    """Parse a cell by the integer rule into decimal(38,0); null when invalid
    or wider than 38 digits."""
    return _digits(_col(c)).try_cast(WEI_TYPE)


def to_bigint(c: Column | str) -> Column:
    """Parse a cell by the integer rule into bigint; null when invalid or
    above 2^63-1."""
    return _digits(_col(c)).try_cast("bigint")


def to_boolean(c: Column | str) -> Column:
    """'true' / 'false' in any letter case; anything else is null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def valid_timestamp(c: Column | str) -> Column:
    """Epoch seconds by the integer rule, null beyond year 9999."""
    ts = to_bigint(c)
    return F.when(ts <= MAX_TIMESTAMP, ts)


def bounded_timestamp(ts: Column | str) -> Column:
    """A parsed bigint timestamp, null beyond year 9999."""
    t = _col(ts)
    return F.when(t <= MAX_TIMESTAMP, t)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    days = F.floor(_col(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_date(ts), "MM")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def month_number_index(month: Column | str) -> Column:
    """Months since year 0, so calendar-month differences are subtractions."""
    m = _col(month)
    return F.year(m) * 12 + F.month(m) - 1


def month_label(month: Column | str, sep: str = " ") -> Column:
    """English three-letter month, ``sep`` and the year: 'Jan 2018' by
    default, 'Jan-2018' with ``sep='-'``."""
    return F.date_format(_col(month), f"MMM'{sep}'yyyy")


def month_key(month: Column | str) -> Column:
    """Two-digit month, '/', four-digit year, e.g. '01/2018'."""
    return F.date_format(_col(month), "MM/yyyy")


def parse_month_key(c: Column | str) -> Column:
    """The month (first day) named by an 'MM/yyyy' label; null if malformed."""
    return F.try_to_timestamp(_col(c), F.lit("MM/yyyy")).cast("date")
