"""Encoding and reading of lookup answers.

An answer travels as ``"<lead>,<avg>"`` (``"<lead>,"`` when the month has no
usable average) or ``""`` when the prior-year lookup found nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED = 999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_average(avg: Column | str) -> Column:
    """Truncate toward zero: -1.5 gives -1, 18.67 gives 18."""
    return _col(avg).cast("int")


def booking_status(lead: Column | str, closed: int = CLOSED) -> Column:
    """``no_history`` on a miss, ``closed`` for the closed marker, else ``ok``."""
    lt = _col(lead)
    return (
        F.when(lt.isNull(), F.lit("no_history"))
        .when(lt == closed, F.lit("closed"))
        .otherwise(F.lit("ok"))
    )


def format_response(lead: Column | str, avg: Column | str) -> Column:
    """``"<lead>,<avg>"``; the average may be empty; ``""`` on a miss."""
    lt, av = _col(lead), _col(avg)
    return F.when(lt.isNull(), F.lit("")).otherwise(
        F.concat(lt.cast("string"), F.lit(","), F.coalesce(av.cast("string"), F.lit("")))
    )


def parse_response(text: Column | str) -> tuple[Column, Column]:
    """Split a non-empty response on its first comma into (lead, avg) integers."""
    t = _col(text)
    lead = F.when(t != "", F.split_part(t, F.lit(","), F.lit(1)).try_cast("int"))
    avg = F.when(F.instr(t, ",") > 0, F.nullif(F.regexp_extract(t, r"^[^,]*,(.*)$", 1), F.lit("")).try_cast("int"))
    return lead, avg


def lead_sentence(status: Column | str, lead: Column | str) -> Column:
    """What a reader is told about the travel date; never null."""
    s, lt = _col(status), _col(lead)
    return (
        F.when(s == "no_history", F.lit("No historical data is available for this listing."))
        .when(s == "closed", F.lit("Booking closed for selected date."))
        .otherwise(F.concat(F.lit("Lead time for selected date is "), lt.cast("string"), F.lit(" days.")))
    )


def average_sentence(status: Column | str, avg: Column | str) -> Column:
    """What a reader is told about the month; null without an answer or an average."""
    return F.when(_col(status) != "no_history", F.concat(
        F.lit("Average monthly lead time is "), _col(avg).cast("string"), F.lit(" days.")))
