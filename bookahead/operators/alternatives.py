"""The nearest listings that are still open on a night when the wanted one is taken.

Open listings are looked for ring by ring: first within ``START_KM`` of the
wanted listing, then within twice the distance, and so on.  A search ends once
enough open listings lie inside its ring, because nothing outside can be nearer.
Each ring's map cells are as wide as the ring, so a search meets the listings of
a few cells, never all of a city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.functions.geo import cells_around, haversine_km, map_cell, reach_degrees

START_KM = 0.5
NIGHT = ["city", "date"]


def nearest_open(wanted: DataFrame, offers: DataFrame, k: int = 3, start_km: float = START_KM) -> DataFrame:
    """The ``k`` nearest ``offers(city, date, alternative_id, lat, lon, ...)`` of the same city and date for each row of
    ``wanted(city, date, listing_id, lat, lon)``.

    Adds ``distance_km`` and ``rank`` (from 1, ties by smaller ``alternative_id``)
    to the offers' columns.  A listing is never its own alternative.
    """
    extra = [c for c in offers.columns if c not in ("city", "date", "lat", "lon")]
    asked = wanted.select(*NIGHT, "listing_id", F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon")).distinct()
    there = offers.join(asked.select(*NIGHT).distinct(), NIGHT, "left_semi").checkpoint()
    # a night with at most k offers needs no search: all of them are wanted
    open_here = there.groupBy(*NIGHT).agg(F.count(F.lit(1)).alias("offers"))
    asked = asked.join(open_here, NIGHT).checkpoint()
    km = haversine_km(F.col("at_lat"), F.col("at_lon"), F.col("lat"), F.col("lon"))
    nearest = Window.partitionBy(*NIGHT, "listing_id").orderBy("distance_km", "alternative_id")

    def ranked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(F.col("alternative_id") != F.col("listing_id"))
        return pairs.select(*NIGHT, "listing_id", *extra, F.col("km").alias("distance_km")).withColumn(
            "rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    found = ranked(asked.where(F.col("offers") <= k + 1).join(there, NIGHT).withColumn("km", km))
    left, radius = asked.where(F.col("offers") > k + 1), start_km
    searching = left.count()
    while searching:
        degrees = reach_degrees(radius)
        cells = there.withColumn("cell", map_cell(F.col("lat"), F.col("lon"), degrees))
        rings = left.withColumn("cell", F.explode(cells_around(F.col("at_lat"), F.col("at_lon"), degrees)))
        inside = rings.join(cells, [*NIGHT, "cell"]).withColumn("km", km).where(F.col("km") <= radius)
        hits = ranked(inside).checkpoint()
        done = hits.where(F.col("rank") == k).select(*NIGHT, "listing_id")
        found = found.unionByName(hits.join(done, [*NIGHT, "listing_id"], "left_semi"))
        left = left.join(done, [*NIGHT, "listing_id"], "left_anti")
        searching -= done.count()
        radius *= 2
    return found


def closed_date_alternatives(requests: DataFrame, states: DataFrame, positions: DataFrame, k: int = 3) -> DataFrame:
    """For each request whose listing is taken on the travel date, the ``k`` nearest listings still open that night.

    ``states`` are the newest calendar states, ``positions`` the listings'
    places.  A listing found in several cities is served in each.
    """
    placed = states.join(positions, ["city", "listing_id"]).select(*NIGHT, "listing_id", "is_open", "price", "lat", "lon").checkpoint()
    taken = requests.select("request_id", "listing_id", F.col("travel_date").alias("date")).join(
        placed.where(~F.col("is_open")).select(*NIGHT, "listing_id", "lat", "lon"), ["listing_id", "date"])
    offers = placed.where("is_open").select(*NIGHT, F.col("listing_id").alias("alternative_id"), "lat", "lon", "price")
    near = nearest_open(taken.select(*NIGHT, "listing_id", "lat", "lon"), offers, k)
    return taken.join(near, [*NIGHT, "listing_id"]).select(
        "request_id", "city", F.col("rank").cast("int"), "alternative_id", "distance_km", "price")
