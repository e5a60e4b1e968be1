"""Column expressions shared by the operators; all run inside the JVM."""

from bookahead.functions.parse import (
    parse_coordinate,
    parse_listing_id,
    parse_price,
    parse_ymd,
)
from bookahead.functions.keys import (
    snapshot_city,
    snapshot_kind,
    snapshot_key_from_href,
    snapshot_scrape_date,
)

__all__ = [
    "parse_coordinate",
    "parse_listing_id",
    "parse_price",
    "parse_ymd",
    "snapshot_city",
    "snapshot_kind",
    "snapshot_key_from_href",
    "snapshot_scrape_date",
]
