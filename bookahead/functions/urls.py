"""URL pieces as Column expressions.

URLs are split with the generic-syntax pattern of RFC 3986 (appendix B) rather
than a URI class, so a URL holding a space or non-ASCII text still yields its
host and path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme, authority, path, query, fragment (RFC 3986 appendix B)
_URI = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
# schemes an archive link may use to be fetchable
FETCHABLE_SCHEMES = ("http", "https", "ftp")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_scheme(url: Column | str) -> Column:
    """Lower-cased scheme, NULL for a relative reference."""
    s = F.regexp_extract(_col(url), _SCHEME, 1)
    return F.when(s != "", F.lower(s))


def url_host(url: Column | str) -> Column:
    """Host without user info or port, case kept; empty when there is none."""
    authority = F.regexp_extract(_col(url), _URI, 4)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    return F.regexp_replace(no_user, r":[0-9]*$", "")


def url_path(url: Column | str) -> Column:
    """Path part; query and fragment are not part of it."""
    return F.regexp_extract(_col(url), _URI, 5)


def listing_id_from_url(url: Column | str) -> Column:
    """The path text after its last ``/`` as a 64-bit integer, else NULL.

    ``/rooms/12?x=1`` and ``/rooms/plus/12`` give 12, ``/rooms/12/`` gives NULL.
    """
    last = F.substring_index(url_path(url), "/", -1)
    return F.when(last.rlike(r"^[0-9]+$"), last.try_cast("bigint"))


def is_listing_page(url: Column | str, host: str, prefix: str = "/rooms/") -> Column:
    """The URL is on exactly ``host`` (any case) and its path starts with ``prefix``."""
    return F.coalesce(
        (F.lower(url_host(url)) == host.lower()) & url_path(url).startswith(prefix),
        F.lit(False),
    )


def invalid_url_reason(url: Column | str) -> Column:
    """Why a link is not fetchable, first rule that applies; NULL when it is.

    ``relative`` (no scheme), ``bad_scheme`` (not http, https or ftp),
    ``no_host`` (empty host) or ``blank`` (holds a blank character).
    """
    u = _col(url)
    scheme = url_scheme(u)
    has_authority = u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    return (
        F.when(scheme.isNull(), F.lit("relative"))
        .when(~scheme.isin(*FETCHABLE_SCHEMES), F.lit("bad_scheme"))
        .when(~has_authority | (url_host(u) == ""), F.lit("no_host"))
        .when(u.rlike(r"\s"), F.lit("blank"))
    )


def is_valid_url(url: Column | str) -> Column:
    """Scheme http, https or ftp, a non-empty host and no blank character."""
    return invalid_url_reason(url).isNull()
