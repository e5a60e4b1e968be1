"""Recognise rentals that return under a new listing id, so that their history is not lost.

A listing that ended is compared with those of its city that started later,
lie within reach and are the same kind of rental.  What they are called, where
exactly they lie and what they cost decides how well two listings agree.  Of all
pairs that agree well enough, those are links in which each listing is the
other's best match; they are taken out and the rest is matched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookahead.functions.geo import cells_around, haversine_km, is_valid_position, map_cell, reach_degrees
from bookahead.functions.keys import LISTINGS_SUFFIX, snapshot_city, snapshot_scrape_date
from bookahead.functions.parse import parse_coordinate, parse_listing_id, parse_price

# published positions are off by some 150 m, anew in every snapshot
REACH_KM = 1.0
# two listings agree from here on: the same name outweighs half a kilometre or a fifth of the price
ENOUGH = 0.3


def listing_profiles(rows: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """One row per city and listing: its first and last snapshot, its names there, mean place and price, and kind of rental."""
    lat, lon = parse_coordinate("latitude"), parse_coordinate("longitude")
    seen = rows.where(F.col(key_col).endswith(LISTINGS_SUFFIX)).select(
        snapshot_city(key_col).alias("city"), parse_listing_id("id").alias("id"), snapshot_scrape_date(key_col).alias("scraped"),
        "name", "neighbourhood", "room_type", F.when(is_valid_position(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon"))).alias("at"),
        F.log(parse_price("price").cast("double")).alias("price"),
    ).where(F.col("id").isNotNull() & F.col("scraped").isNotNull())
    named = F.when(F.col("name").isNotNull(), F.struct("scraped", "name"))
    return seen.groupBy("city", "id").agg(
        F.min("scraped").alias("first"), F.max("scraped").alias("last"), F.min(named)["name"].alias("first_name"), F.max(named)["name"].alias("last_name"),
        F.mode("neighbourhood", True).alias("neighbourhood"), F.mode("room_type", True).alias("room_type"),
        # the median is not moved by a snapshot with swapped coordinates
        F.percentile("at.lat", 0.5).alias("lat"), F.percentile("at.lon", 0.5).alias("lon"), F.avg("price").alias("price"))


def _words(name: str) -> Column:
    return F.array_distinct(F.split(F.lower(F.trim(F.coalesce(F.col(name), F.lit("")))), r"\s+"))


def likely_pairs(profiles: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """``(city, old_id, new_id, score)`` of listings that may be one rental, however little they agree."""
    degrees = reach_degrees(reach_km)
    side = lambda name, *more: profiles.where("lat is not null").select(
        "city", "room_type", F.struct("id", "lat", "lon", "price", "neighbourhood", *more).alias(name))
    old = side("old", "last", _words("last_name").alias("words")).withColumn("cell", map_cell(F.col("old.lat"), F.col("old.lon"), degrees))
    new = side("new", "first", _words("first_name").alias("words")).withColumn("cell", F.explode(cells_around(F.col("new.lat"), F.col("new.lon"), degrees)))
    km = haversine_km(F.col("old.lat"), F.col("old.lon"), F.col("new.lat"), F.col("new.lon"))
    alike = F.size(F.array_intersect("old.words", "new.words")) / F.size(F.array_union("old.words", "new.words"))
    price = F.coalesce(F.abs(F.col("old.price") - F.col("new.price")), F.lit(0.2))
    area = F.when(F.col("old.neighbourhood") != F.col("new.neighbourhood"), 0.3).otherwise(0.0)
    return old.join(new, ["city", "room_type", "cell"]).where((F.col("old.last") < F.col("new.first")) & (km <= reach_km)).select(
        "city", F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id"), (alike - km / 2 - price - area).alias("score"))


def best_matches(pairs: DataFrame) -> DataFrame:
    """Pairs that leave each listing at most one partner on either side: the best first, as long as there are any."""
    links, left = None, pairs.checkpoint()
    # the ids only settle ties, the same way from both sides
    order = [F.desc("score"), "old_id", "new_id"]
    while left.limit(1).count():
        ranked = left.select("*", *(F.row_number().over(Window.partitionBy("city", c).orderBy(*order)).alias(f"{c}_rank") for c in ("old_id", "new_id")))
        chosen = ranked.where("old_id_rank = 1 and new_id_rank = 1").select("city", "old_id", "new_id").checkpoint()
        links = chosen if links is None else links.unionByName(chosen)
        left = left.join(chosen.select("city", "old_id"), ["city", "old_id"], "left_anti").join(
            chosen.select("city", "new_id"), ["city", "new_id"], "left_anti").checkpoint()
    return left.select("city", "old_id", "new_id") if links is None else links


def listing_identity_links(rows: DataFrame, enough: float = ENOUGH) -> DataFrame:
    """``(city, old_id, new_id)``: listings that ended, and the later ones that are the same rental."""
    return best_matches(likely_pairs(listing_profiles(rows)).where(F.col("score") >= enough))
