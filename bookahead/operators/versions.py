"""The listing dimension through time: what a listing was called and who hosted it at any past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.functions.keys import LISTINGS_SUFFIX, snapshot_city, snapshot_scrape_date
from bookahead.functions.parse import parse_listing_id

ATTRIBUTES = ("name", "host_id", "neighbourhood", "room_type")


def snapshot_attributes(rows: DataFrame, key_col: str = "snapshot_key", attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """One row per city, listing and snapshot with the smallest text of each attribute."""
    typed = rows.where(F.col(key_col).endswith(LISTINGS_SUFFIX)).select(
        snapshot_city(key_col).alias("city"), parse_listing_id("id").alias("listing_id"),
        snapshot_scrape_date(key_col).alias("scrape_date"), *attributes,
    ).where(F.col("listing_id").isNotNull() & F.col("scrape_date").isNotNull())
    return typed.groupBy("city", "listing_id", "scrape_date").agg(*(F.min(a).alias(a) for a in attributes))


def listing_versions(rows: DataFrame, key_col: str = "snapshot_key", attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Every listing's versions with the dates they were valid.

    An attribute missing in a snapshot keeps its value from the one before.  A
    version lasts while all attributes stay equal, also across snapshots without
    the listing; ``valid_to`` is the next version's ``valid_from``, null for the
    last.  The windows hold one row per snapshot of a listing.
    """
    through = Window.partitionBy("city", "listing_id").orderBy("scrape_date")
    known = snapshot_attributes(rows, key_col, attributes).select(
        "city", "listing_id", "scrape_date", *(F.last(a, ignorenulls=True).over(through).alias(a) for a in attributes))
    values = F.struct(*attributes)
    changed = known.withColumn("same", values.eqNullSafe(F.lag(values).over(through))).where(~F.col("same"))
    return changed.select(
        "city", "listing_id", F.col("scrape_date").alias("valid_from"), F.lead("scrape_date").over(through).alias("valid_to"), *attributes)
