"""Storing and serving the history: JDBC exports, clustered Parquet, merges.

The registered jobs use an embedded in-memory database private to this
process when no JDBC URL is given, so they run without a server; in
production pass the serving database's URL and options.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.functions.keys import snapshot_city, snapshot_scrape_date
from bookahead.operators import calendar as cal
from bookahead.plans.locations import BUILD_LISTING_LOCATIONS_SQL, locations_of
from bookahead.plans.sql_views import LEAD_HISTORY, NORMALIZED_CALENDAR
from bookahead.plans.workspace import work_dir
from bookahead.sources import clustered, grid, jdbc, tables
from bookahead.sources.parquet_store import has_table, read_stored, write_table
from bookahead.sources.versioned_table import VersionedTable, bucket_of

HISTORY_COLUMNS = ["city", "listing_id", "date", "lead_time"]
EMBEDDED_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
CUTOFF = dt.datetime(2019, 1, 1)
REFRESH_CITIES = ("valdoria", "são telmar")
LOOKUP_LISTING = 2140000000
LOOKUP_DATE = dt.date(2019, 7, 6)
# scrape dates of the calendar files that the provider recalled
WITHDRAWN = (dt.date(2018, 3, 1), dt.date(2018, 5, 31))


def embedded_url(name: str | None = None) -> str:
    """A fresh in-memory database in this JVM (no server)."""
    return f"jdbc:derby:memory:{name or 'bookahead_' + uuid.uuid4().hex[:12]};create=true"


def _history(spark, root):
    return cal.history_from_rows(tables.calendar_rows(spark, root))


# ---- JDBC exports --------------------------------------------------------

def city_type(rows: DataFrame) -> str:
    """Column type with room for the longest city name of ``rows``."""
    return f"city VARCHAR({max(200, rows.agg(F.max(F.octet_length('city'))).first()[0] or 0)})"


def export_history(history: DataFrame, url: str, table: str = "leadtime_history",
                   options: dict[str, str] | None = None) -> None:
    """Append the history to ``table`` (created when absent), then index it by listing id.

    Pass a stored history: it is read twice, and few connections write at once.
    """
    jdbc.jdbc_append(history.select(*HISTORY_COLUMNS), url, table, options, city_type(history))
    jdbc.jdbc_execute(
        history.sparkSession, url, [f'CREATE INDEX {table}_listing_idx ON {table} ("listing_id")'], options,
        ignore_errors_with=("already exists",),
    )


def export_history_jdbc(spark: SparkSession, root: str, url: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Append the history to database table ``leadtime_history`` and read it back."""
    url, options = (url, options) if url else (embedded_url(), EMBEDDED_DRIVER)
    target = work_dir(spark, root, "exported_history")
    write_table(_history(spark, root).select(*HISTORY_COLUMNS), target)
    export_history(read_stored(spark, target, HISTORY_COLUMNS), url, options=options)
    return jdbc.jdbc_read(spark, url, "leadtime_history", options=options, split_by="listing_id").select(*HISTORY_COLUMNS)


EXPORT_HISTORY_JDBC_SQL = f"WITH {LEAD_HISTORY} SELECT * FROM history"


def export_listing_locations_jdbc(spark: SparkSession, root: str, url: str | None = None,
                                  options: dict[str, str] | None = None) -> DataFrame:
    """Write the newest coordinates to database table ``listing`` in one bulk write."""
    url, options = (url, options) if url else (embedded_url(), EMBEDDED_DRIVER)
    columns = ["city_id", "listing_id", "longitude", "latitude"]
    # stored first: the few connections of the export then only read it
    target = work_dir(spark, root, "exported_listing")
    write_table(locations_of(spark, root).select(*columns), target)
    jdbc.jdbc_append(read_stored(spark, target, columns), url, "listing", options)
    return jdbc.jdbc_read(spark, url, "listing", options=options, split_by="listing_id").select(*columns)


EXPORT_LISTING_LOCATIONS_JDBC_SQL = (
    "SELECT city_id, listing_id, longitude, latitude FROM (" + BUILD_LISTING_LOCATIONS_SQL + ")"
)


# ---- clustered Parquet and lookups ----------------------------------------

def write_clustered_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history as Parquet files with disjoint listing-id ranges."""
    target = work_dir(spark, root, "clustered_history")
    clustered.write_clustered(_history(spark, root).select(*HISTORY_COLUMNS), target)
    return clustered.read_clustered(spark, target).select(*HISTORY_COLUMNS)


def lookup_listing_history(spark: SparkSession, root: str, listing_id: int = LOOKUP_LISTING) -> DataFrame:
    """One listing's stored history, reading only files whose id range holds it.

    The clustered table is built here only if there is none yet; running
    ``write_clustered_history`` again brings it up to date.
    """
    target = work_dir(spark, root, "clustered_history")
    if not has_table(target):
        clustered.write_clustered(_history(spark, root).select(*HISTORY_COLUMNS), target)
    return clustered.lookup_clustered(spark, target, listing_id).select(*HISTORY_COLUMNS)


LOOKUP_LISTING_HISTORY_SQL = f"WITH {LEAD_HISTORY} SELECT * FROM history WHERE listing_id = {LOOKUP_LISTING}"


def history_by_listing_and_date(spark: SparkSession, root: str, listing_id: int = LOOKUP_LISTING, date: dt.date = LOOKUP_DATE) -> DataFrame:
    """Store the history for lookups by listing, by stay date or by both, and return what these three find."""
    target = work_dir(spark, root, "history_grid")
    grid.write_grid(_history(spark, root).select(*HISTORY_COLUMNS), target, ["listing_id", "date"])
    wanted = {"listing": {"listing_id": listing_id}, "date": {"date": date}, "both": {"listing_id": listing_id, "date": date}}
    found = [grid.lookup_grid(spark, target, **values).select(F.lit(name).alias("lookup"), *HISTORY_COLUMNS) for name, values in wanted.items()]
    return reduce(DataFrame.unionByName, found)


HISTORY_BY_LISTING_AND_DATE_SQL = f"""WITH {LEAD_HISTORY}
SELECT 'listing' AS lookup, * FROM history WHERE listing_id = {LOOKUP_LISTING}
UNION ALL SELECT 'date', * FROM history WHERE date = DATE '{LOOKUP_DATE}'
UNION ALL SELECT 'both', * FROM history WHERE listing_id = {LOOKUP_LISTING} AND date = DATE '{LOOKUP_DATE}'"""


# ---- merges into the served history ---------------------------------------

def _rows_before(spark, root, cutoff):
    return tables.calendar_rows(spark, root).where(F.col("loaded_at") < F.lit(cutoff))


def _rows_from(spark, root, cutoff):
    return tables.calendar_rows(spark, root).where(F.col("loaded_at") >= F.lit(cutoff))


def history_changes_of(stored: DataFrame | None, batch_history: DataFrame) -> DataFrame:
    """Keys a batch adds or lowers: ``(city, listing_id, date, old_lead_time, new_lead_time)``.

    Only stored rows of listings present in the batch are joined (a semi-join
    pushed below the read), and a key changes when it is new or the batch's
    minimum is smaller.
    """
    new = batch_history.select(*cal.HISTORY_KEY, F.col("lead_time").alias("new_lead_time"))
    if stored is None:
        return new.select(*cal.HISTORY_KEY, F.lit(None).cast("int").alias("old_lead_time"), "new_lead_time")
    old = stored.select(*cal.HISTORY_KEY, F.col("lead_time").alias("old_lead_time")).join(
        new.select(*cal.HISTORY_KEY), cal.HISTORY_KEY, "left_semi")
    j = new.join(old, cal.HISTORY_KEY, "left")
    return j.where(F.col("old_lead_time").isNull() | (F.col("new_lead_time") < F.col("old_lead_time"))).select(
        *cal.HISTORY_KEY, F.col("old_lead_time").cast("int"), F.col("new_lead_time").cast("int"))


# Spark setting for the number of listing-id buckets per city in the served
# history; a large deployment raises it so one bucket stays a modest folder
BUCKETS_SETTING = "spark.bookahead.history.buckets"


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """The served history: deltas fold into the base by the minimum lead per key.

    Each city is split into listing-id buckets (``spark.bookahead.history.buckets``,
    16 when unset); the count must stay the same for the life of a table.
    """
    buckets = int(spark.conf.get(BUCKETS_SETTING, "16"))
    return VersionedTable(spark, path, combine=cal.lead_time_history, buckets=buckets)


def merge_history(table: VersionedTable, batch_history: DataFrame) -> DataFrame:
    """Upsert a batch's history into the served table, keeping the smaller lead.

    Only the (city, bucket) partitions the batch touches are read, and only
    keys the batch adds or lowers are written, as delta folders of their
    partitions; the new version becomes visible in one manifest commit.
    Merging the same batch again finds no change and commits nothing.
    Partitions that gathered many deltas are then compacted.  Returns the
    changes.
    """
    batch = batch_history.persist()
    changes = None
    try:
        touched = {
            (r["city"], int(r["b"]))
            for r in batch.select("city", bucket_of(F.col("listing_id"), table.buckets).alias("b")).distinct().collect()
        }
        stored = table.read(partitions=touched) if touched else None
        changes = history_changes_of(stored, batch).persist()
        if changes.limit(1).count() > 0:
            table.add_deltas(changes.select(*cal.HISTORY_KEY, F.col("new_lead_time").alias("lead_time")))
            table.compact()
        return changes
    finally:
        batch.unpersist()
        if changes is not None:
            changes.unpersist()


def _served(spark, root, name, cutoff):
    """The served history table under the work folder, first loaded from rows before ``cutoff``."""
    table = history_table(spark, work_dir(spark, root, name))
    if table.version() == 0:
        table.replace_partitions(cal.history_from_rows(_rows_before(spark, root, cutoff)))
    return table


def merge_new_snapshots(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Merge the calendar files landed since ``cutoff`` into the served history."""
    table = _served(spark, root, "served_history", cutoff)
    merge_history(table, cal.history_from_rows(_rows_from(spark, root, cutoff)))
    return table.read().select(*HISTORY_COLUMNS)


MERGE_NEW_SNAPSHOTS_SQL = EXPORT_HISTORY_JDBC_SQL


def history_changes(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF, url: str | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Keys that the files landed since ``cutoff`` add or lower, upserted into the serving database."""
    stored = cal.history_from_rows(_rows_before(spark, root, cutoff))
    after = cal.history_from_rows(tables.calendar_rows(spark, root))
    target = work_dir(spark, root, "history_changes")
    changes = history_changes_of(stored, after)
    write_table(changes, target)
    out = read_stored(spark, target)
    url, options = (url, options) if url else (embedded_url(), EMBEDDED_DRIVER)
    serving, kind = stored.select(*HISTORY_COLUMNS), city_type(out)
    jdbc.jdbc_append(serving.where(F.lit(False)), url, "leadtime_history", options, kind)
    jdbc.jdbc_upsert(out.select(*cal.HISTORY_KEY, F.col("new_lead_time").alias("lead_time")), url,
                     "leadtime_history", cal.HISTORY_KEY, options, kind)
    return out


HISTORY_CHANGES_SQL = f"""WITH {NORMALIZED_CALENDAR},
before AS (SELECT city, listing_id, date, CAST(min(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END) AS INT) AS lead_time
           FROM normalized_calendar WHERE loaded_at < TIMESTAMP '2019-01-01 00:00:00' GROUP BY ALL),
after AS (SELECT city, listing_id, date, CAST(min(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END) AS INT) AS lead_time
           FROM normalized_calendar GROUP BY ALL)
SELECT a.city, a.listing_id, a.date, b.lead_time AS old_lead_time, a.lead_time AS new_lead_time
FROM after a LEFT JOIN before b USING (city, listing_id, date)
WHERE b.lead_time IS NULL OR a.lead_time <> b.lead_time"""


def refresh_cities(table: VersionedTable, rows: DataFrame, cities: list[str]) -> None:
    """Recompute the chosen cities from all their rows and replace only their partitions.

    The key filter is a prefix test on the object key, which the Parquet scan
    can use; the exact city comparison follows it.
    """
    prefix = None
    for c in cities:
        t = F.col("snapshot_key").startswith(c + "_")
        prefix = t if prefix is None else prefix | t
    picked = rows.where(prefix).where(snapshot_city("snapshot_key").isin(cities))
    table.replace_partitions(cal.history_from_rows(picked), drop_cities=cities)


def refresh_city_history(spark: SparkSession, root: str, cities: tuple[str, ...] = REFRESH_CITIES,
                         cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Rebuild the chosen cities' history; other cities' stored partitions stay as they are."""
    table = history_table(spark, work_dir(spark, root, "refreshed_history"))
    if table.version() == 0:
        table.replace_partitions(cal.history_from_rows(_rows_before(spark, root, cutoff)))
    refresh_cities(table, tables.calendar_rows(spark, root), list(cities))
    return table.read().select(*HISTORY_COLUMNS)


REFRESH_CITY_HISTORY_SQL = f"""WITH {NORMALIZED_CALENDAR},
before AS (SELECT city, listing_id, date, CAST(min(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END) AS INT) AS lead_time
           FROM normalized_calendar WHERE loaded_at < TIMESTAMP '2019-01-01 00:00:00' GROUP BY ALL),
after AS (SELECT city, listing_id, date, CAST(min(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END) AS INT) AS lead_time
           FROM normalized_calendar GROUP BY ALL)
SELECT * FROM before WHERE city NOT IN ('valdoria', 'são telmar')
UNION ALL SELECT * FROM after WHERE city IN ('valdoria', 'são telmar')"""


# ---- withdrawing files from the served history ------------------------------

def withdraw_files(table: VersionedTable, rows: DataFrame, withdrawn: F.Column) -> DataFrame:
    """Take the files that ``withdrawn`` marks among ``rows`` out of the served history; returns the changed keys.

    A stored minimum can't be lowered back, so it is worked out anew from the
    remaining files, but only for keys whose value a withdrawn file may have
    given.  Partitions with a changed key get a new base, all others keep their
    files, and one manifest commit shows the whole withdrawal.  A second run
    finds nothing to change.
    """
    marked = F.coalesce(withdrawn, F.lit(False))
    gone = cal.history_from_rows(rows.where(marked)).withColumnRenamed("lead_time", "gone")
    stored = table.read()
    if stored is None:
        return gone.select(*cal.HISTORY_KEY, F.lit(None).cast("int").alias("old_lead_time"), F.lit(None).cast("int").alias("new_lead_time")).limit(0)
    suspect = stored.join(gone, cal.HISTORY_KEY).where(F.col("gone") <= F.col("lead_time")).select(
        *cal.HISTORY_KEY, F.col("lead_time").alias("old_lead_time")).checkpoint()
    left = cal.history_from_rows(rows.where(~marked), only=suspect).withColumnRenamed("lead_time", "new_lead_time")
    changes = suspect.join(left, cal.HISTORY_KEY, "left").where(~F.col("new_lead_time").eqNullSafe(F.col("old_lead_time"))).checkpoint()
    touched = [(r["city"], r["b"]) for r in changes.select("city", bucket_of(F.col("listing_id"), table.buckets).alias("b")).distinct().collect()]
    if touched:
        kept = table.read(partitions=set(touched)).select(*HISTORY_COLUMNS).join(changes, cal.HISTORY_KEY, "left_anti")
        again = changes.where(F.col("new_lead_time").isNotNull()).select(*cal.HISTORY_KEY, F.col("new_lead_time").alias("lead_time"))
        table.replace_partitions(kept.unionByName(again), partitions=touched)
    return changes


def withdraw_snapshots(spark: SparkSession, root: str, scraped: tuple[dt.date, dt.date] = WITHDRAWN) -> DataFrame:
    """The stored history after the calendar files scraped between two dates were recalled."""
    rows = tables.calendar_rows(spark, root)
    table = history_table(spark, work_dir(spark, root, "corrected_history"))
    if table.version() == 0:
        table.replace_partitions(cal.history_from_rows(rows))
    withdraw_files(table, rows, snapshot_scrape_date("snapshot_key").between(*map(F.lit, scraped)))
    left = table.read()
    return _history(spark, root).limit(0) if left is None else left.select(*HISTORY_COLUMNS)


WITHDRAW_SNAPSHOTS_SQL = f"""WITH {NORMALIZED_CALENDAR}
SELECT city, listing_id, date, CAST(min(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END) AS INT) AS lead_time
FROM normalized_calendar WHERE scrape_date NOT BETWEEN DATE '2018-03-01' AND DATE '2018-05-31' GROUP BY ALL"""
