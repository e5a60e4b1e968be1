"""Strict text-to-value parsing for the raw snapshot columns.

ANSI mode is on by default in Spark 4, so every conversion here is guarded by a
pattern check and a ``try_`` cast: bad text becomes NULL instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with a four-digit year and one- or two-digit month and day
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# a decimal integer, optionally signed
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# a plain decimal number such as 51.2, -0.5 or 12 (no exponent, no comma)
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text: Column | str) -> Column:
    """A real calendar date written ``yyyy-M-d``, else NULL.

    ``2019-3-5`` is 2019-03-05; ``2019-02-30``, ``19/03/2018``, ``2019`` and
    the empty string are NULL.
    """
    t = _col(text)
    # once the pattern holds, a date cast accepts exactly that form and
    # rejects impossible days such as 2019-02-30
    return F.when(t.rlike(YMD_PATTERN), t.try_cast("date"))


def parse_listing_id(text: Column | str) -> Column:
    """Listing id text, blanks trimmed, as a 64-bit integer; NULL if not one.

    Ids are never narrowed to 32 bits: 4294967297 stays as it is.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_nights(text: Column | str) -> Column:
    """A number of nights from 1 up, blanks trimmed; NULL if the text is not one."""
    n = parse_listing_id(text)
    return F.when(n >= 1, n)


def parse_price(text: Column | str) -> Column:
    """Nightly price text such as ``$1,250.00`` as ``decimal(12,2)``; NULL if unreadable."""
    cleaned = F.replace(F.replace(_col(text), F.lit("$")), F.lit(","))
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("decimal(12,2)"))


def parse_coordinate(text: Column | str) -> Column:
    """Coordinate text read as a decimal number; a comma decimal is not one."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def prior_year_date(date: Column | str, days: int = 364) -> Column:
    """The same weekday 52 weeks earlier (always 364 days, also across 29 February)."""
    return F.date_sub(_col(date), days)


def month_of_year(date: Column | str) -> Column:
    """Month number, 1 to 12."""
    return F.month(_col(date))
