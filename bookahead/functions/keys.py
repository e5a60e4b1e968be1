"""Snapshot object keys: ``<city>_<yyyy-MM-dd>_<kind>.csv``.

The store is flat, so all metadata of a snapshot file lives in its key: the
city is the text before the first ``_``, the scrape date the text between the
first and second ``_``, and the kind comes from the suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_SUFFIX = "_calendar.csv"
LISTINGS_SUFFIX = "_listings.csv"
# the second part of a key, written yyyy-M-d
DATED_KEY = r"^[^_]*_([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:_|\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_city(key: Column | str) -> Column:
    """Text before the first ``_``, kept exactly (case, blanks and accents)."""
    return F.substring_index(_col(key), "_", 1)


def snapshot_scrape_date(key: Column | str) -> Column:
    """Text between the first and second ``_`` as a date, NULL if not one."""
    # an empty text, where the key has no such part, is no date either
    return F.regexp_extract(_col(key), DATED_KEY, 1).try_cast("date")


def snapshot_kind(key: Column | str) -> Column:
    """``calendar`` or ``listings`` from the key's suffix, else NULL."""
    k = _col(key)
    return (
        F.when(k.endswith(CALENDAR_SUFFIX), F.lit("calendar"))
        .when(k.endswith(LISTINGS_SUFFIX), F.lit("listings"))
    )


def snapshot_key_from_href(href: Column | str) -> Column:
    """Store key of an archive link ``.../<city>/<date>/<any>/<kind>.csv.gz``.

    The city part is percent-decoded (a ``+`` stays a ``+``); the file name
    loses its ``.gz``.  NULL when the city part is not valid percent-encoding.
    """
    h = _col(href)
    city = F.try_url_decode(F.replace(F.split_part(h, F.lit("/"), F.lit(-4)), F.lit("+"), F.lit("%2B")))
    date = F.split_part(h, F.lit("/"), F.lit(-3))
    name = F.regexp_replace(F.split_part(h, F.lit("/"), F.lit(-1)), r"\.gz$", "")
    return F.when(city.isNotNull(), F.concat(city, F.lit("_"), date, F.lit("_"), name))


def snapshot_key(city: Column | str, scrape_date: Column | str, kind: Column | str) -> Column:
    """The object key ``<city>_<yyyy-MM-dd>_<kind>.csv`` rebuilt from its parts."""
    return F.concat(_col(city), F.lit("_"), F.date_format(_col(scrape_date), "yyyy-MM-dd"), F.lit("_"),
                    _col(kind), F.lit(".csv"))


def key_from_file_name(name: Column | str) -> Column:
    """The object key of a stored file from Spark's ``_metadata.file_name``.

    Spark reports file names percent-encoded; a literal ``+`` must survive
    the decoding, so it is protected first.
    """
    return F.try_url_decode(F.replace(_col(name), F.lit("+"), F.lit("%2B")))
