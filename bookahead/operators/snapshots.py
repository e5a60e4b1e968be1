"""The snapshot store seen through its object keys.

All of these read only the key column (and ``loaded_at`` where needed): the
Parquet scan prunes every other column, and the per-key aggregates collapse
rows on the map side, so the shuffles carry one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookahead.functions.keys import (
    CALENDAR_SUFFIX,
    LISTINGS_SUFFIX,
    snapshot_city,
    snapshot_kind,
    snapshot_scrape_date,
)


def key_counts(rows: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """``(key, rows)`` per distinct key."""
    return rows.groupBy(F.col(key_col).alias("key")).agg(F.count(F.lit(1)).alias("rows"))


def describe_keys(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Add ``city``, ``scrape_date`` and ``kind`` parsed from each key."""
    return keys.select(
        F.col(key_col).alias("key"),
        snapshot_city(key_col).alias("city"),
        snapshot_scrape_date(key_col).alias("scrape_date"),
        snapshot_kind(key_col).alias("kind"),
        *[c for c in keys.columns if c != key_col],
    )


def snapshot_catalog(*row_tables: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Every stored snapshot file with its city, scrape date, kind and row count."""
    counts = None
    for t in row_tables:
        c = key_counts(t.select(key_col), key_col)
        counts = c if counts is None else counts.unionByName(c)
    merged = counts.groupBy("key").agg(F.sum("rows").cast("bigint").alias("rows"))
    return describe_keys(merged).select("key", "city", "scrape_date", "kind", "rows")


def distinct_cities(*row_tables: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Distinct city texts over files of any kind."""
    out = None
    for t in row_tables:
        c = t.select(snapshot_city(key_col).alias("city")).distinct()
        out = c if out is None else out.unionByName(c)
    return out.distinct()


def select_snapshots(rows: DataFrame, city: str, kind: str, key_col: str = "snapshot_key") -> DataFrame:
    """Distinct keys of one city and kind, matching the city exactly.

    ``brenna`` never takes the files of ``brennaford``.  The prefix and suffix
    tests are pushed down to the Parquet scan.
    """
    suffix = {"calendar": CALENDAR_SUFFIX, "listings": LISTINGS_SUFFIX}[kind]
    k = F.col(key_col)
    picked = rows.select(key_col).where(k.startswith(city + "_") & k.endswith(suffix)).distinct()
    return picked.where(snapshot_city(key_col) == city).select(
        k.alias("key"), snapshot_scrape_date(key_col).alias("scrape_date")
    )


def latest_snapshots(rows: DataFrame, kind: str = "listings", key_col: str = "snapshot_key") -> DataFrame:
    """Each city's newest snapshot key of ``kind``: ``(city, scrape_date, key)``."""
    suffix = {"calendar": CALENDAR_SUFFIX, "listings": LISTINGS_SUFFIX}[kind]
    keys = rows.select(key_col).where(F.col(key_col).endswith(suffix)).distinct()
    described = keys.select(
        snapshot_city(key_col).alias("city"),
        snapshot_scrape_date(key_col).alias("scrape_date"),
        F.col(key_col).alias("key"),
    ).where(F.col("scrape_date").isNotNull())
    newest = described.groupBy("city").agg(F.max(F.struct("scrape_date", "key")).alias("m"))
    return newest.select("city", "m.scrape_date", "m.key")


def unmatched_cities(calendar: DataFrame, listings: DataFrame, cities: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Cities in the keys that no dimension row names exactly, with file counts."""
    cal = calendar.select(key_col).distinct().select(
        snapshot_city(key_col).alias("city"), F.lit(1).alias("c"), F.lit(0).alias("l"))
    lst = listings.select(key_col).distinct().select(
        snapshot_city(key_col).alias("city"), F.lit(0).alias("c"), F.lit(1).alias("l"))
    files = cal.unionByName(lst).groupBy("city").agg(
        F.sum("c").cast("bigint").alias("calendar_files"), F.sum("l").cast("bigint").alias("listings_files"))
    names = cities.select(F.col("name").alias("city")).distinct()
    return files.join(names, "city", "left_anti")


def late_snapshot_files(calendar: DataFrame, min_delay_days: int = 30, key_col: str = "snapshot_key") -> DataFrame:
    """Calendar files that landed more than ``min_delay_days`` after their scrape date."""
    landed = calendar.groupBy(F.col(key_col).alias("key")).agg(F.min("loaded_at").alias("landed"))
    return (
        landed.select(
            "key",
            snapshot_city("key").alias("city"),
            snapshot_scrape_date("key").alias("scrape_date"),
            "landed",
        )
        .where(F.col("scrape_date").isNotNull())
        .withColumn("delay_days", F.datediff(F.to_date("landed"), F.col("scrape_date")).cast("int"))
        .where(F.col("delay_days") > min_delay_days)
    )


def city_snapshots(calendar: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Distinct ``(city, scrape_date)`` of calendar keys whose date parses."""
    return (
        calendar.select(key_col).where(F.col(key_col).endswith(CALENDAR_SUFFIX)).distinct()
        .select(snapshot_city(key_col).alias("city"), snapshot_scrape_date(key_col).alias("scrape_date"))
        .where(F.col("scrape_date").isNotNull())
        .distinct()
    )


def snapshot_intervals(calendar: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Days between consecutive calendar snapshots of each city.

    The window runs over one row per snapshot, so a city's partition is as
    small as its snapshot count.
    """
    w = Window.partitionBy("city").orderBy("scrape_date")
    return (
        city_snapshots(calendar, key_col)
        .withColumn("prev_scrape", F.lag("scrape_date").over(w))
        .withColumn("gap_days", F.datediff("scrape_date", "prev_scrape").cast("int"))
    )
