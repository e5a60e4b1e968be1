"""The lead-time history job and the jobs that derive directly from it."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.functions.keys import snapshot_city
from bookahead.operators import calendar as cal
from bookahead.plans.sql_views import LEAD_HISTORY, NORMALIZED_CALENDAR, TAGGED_CALENDAR
from bookahead.plans.workspace import work_dir
from bookahead.sources import tables
from bookahead.sources import filestore
from bookahead.sources.parquet_store import read_stored, write_table

HISTORY_COLUMNS = ["city", "listing_id", "date", "lead_time"]

LEAD_TIME_HISTORY_SQL = f"WITH {LEAD_HISTORY} SELECT * FROM history"

CALENDAR_REJECTS_SQL = f"""WITH {TAGGED_CALENDAR}
SELECT snapshot_key, listing_id_text AS listing_id, date_text AS date, available,
       CASE WHEN scrape_date IS NULL THEN 'bad_key'
            WHEN listing_id IS NULL THEN 'bad_listing_id' ELSE 'bad_date' END AS reason
FROM tagged_calendar
WHERE scrape_date IS NULL OR listing_id IS NULL OR date IS NULL"""

NORMALIZED_CALENDAR_SQL = f"""WITH {NORMALIZED_CALENDAR}
SELECT city, scrape_date, listing_id, date, available FROM normalized_calendar"""

OBSERVATION_LEAD_TIMES_SQL = f"""WITH {NORMALIZED_CALENDAR}
SELECT city, listing_id, date,
       CAST(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END AS INT) AS lead_time
FROM normalized_calendar"""

DISTINCT_OBSERVATIONS_SQL = f"SELECT DISTINCT * FROM ({OBSERVATION_LEAD_TIMES_SQL})"

USABLE_LEAD_TIMES_SQL = f"WITH {LEAD_HISTORY} SELECT * FROM usable"

MONTHLY_AVG_LEAD_TIME_SQL = f"""WITH {LEAD_HISTORY}
SELECT listing_id, CAST(month(date) AS INT) AS month, avg(lead_time) AS avg_lead_time, count(*) AS n
FROM usable GROUP BY ALL"""


def history_of(spark: SparkSession, root: str) -> DataFrame:
    """The history computed from the raw calendar rows (not stored)."""
    return cal.history_from_rows(tables.calendar_rows(spark, root))


def input_fingerprint(df: DataFrame) -> str:
    """A short digest of the files a scan reads, with their sizes and times: changed content gives another one."""
    sc = df.sparkSession.sparkContext
    conf, found = sc._jsc.hadoopConfiguration(), []
    for name in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode("utf-8")).hexdigest()[:16]


def city_groups_of(raw: DataFrame, groups: int, key_col: str = "snapshot_key") -> list[list[str]]:
    """The input's cities in ``groups`` contiguous groups of the sorted city list.

    Only the key column is scanned; the list has one entry per city.
    """
    cities = sorted(r["city"] for r in raw.select(snapshot_city(key_col).alias("city")).distinct().collect())
    n = max(1, min(groups, len(cities)))
    size = -(-len(cities) // n) if cities else 1
    return [cities[i:i + size] for i in range(0, len(cities), size)] or [[]]


def keys_of_cities(cities: list[str], key_col: str = "snapshot_key") -> F.Column:
    """Rows of exactly these cities, as key-prefix tests the Parquet scan can use.

    A city never holds ``_``, so a key starts with ``<city>_`` exactly when
    its city is that city.
    """
    cond = F.lit(False)
    for c in cities:
        cond = cond | F.col(key_col).startswith(c + "_")
    return cond


def store_history(spark: SparkSession, raw: DataFrame, target: str, city_groups: int = 1) -> DataFrame:
    """Compute and store the history and its rejects under ``target``.

    By default the input is read once.  For inputs too large to redo after a
    stop, cities are split into ``city_groups`` groups of the sorted city list; each
    group reads only keys of its cities (a prefix filter the scan can use to
    skip files) and its history is written to new partition folders, and a
    marker records which folders it wrote.  When every group of this input is done, one
    manifest commit makes exactly those folders the table: a rerun replaces
    the table as a whole and is never appended, readers see the previous
    version until the commit, and a rerun after a stop skips the groups whose
    markers exist, redoing only the rest.  Rejected rows go to their own
    table beside it.
    """
    from bookahead.plans.storage import history_table

    table = history_table(spark, f"{target}/history")
    written: dict[tuple[str, int], str] = {}
    if city_groups == 1:
        table.commit_bases(table.write_partitions(cal.history_from_rows(raw)))
        return _stored_history(spark, table, raw, target)
    fs, progress = filestore.filesystem(f"{target}/_progress/{input_fingerprint(raw)}")
    # markers serve the run that a stop cut short; a run that has committed leaves the next one a fresh folder
    runs = 0
    while filestore.exists(fs, f"{progress}/{runs}/committed"):
        runs += 1
    progress = f"{progress}/{runs}"
    for cities in city_groups_of(raw, city_groups):
        name = hashlib.sha1("\n".join(cities).encode("utf-8")).hexdigest()[:16] + ".json"
        marker = f"{progress}/{name}"
        if filestore.exists(fs, marker):
            with fs.open_input_stream(marker) as f:
                done = json.loads(f.read().decode("utf-8"))
            written.update({(e["city"], e["bucket"]): e["dir"] for e in done})
            continue
        parts = table.write_partitions(cal.history_from_rows(raw.where(keys_of_cities(cities))))
        body = json.dumps([{"city": c, "bucket": b, "dir": d} for (c, b), d in parts.items()]).encode("utf-8")
        filestore.publish(fs, progress, name, [body])
        written.update(parts)
    table.commit_bases(written)
    filestore.publish(fs, progress, "committed", [])
    return _stored_history(spark, table, raw, target)


def _stored_history(spark: SparkSession, table, raw: DataFrame, target: str) -> DataFrame:
    write_table(cal.calendar_rejects(raw), f"{target}/rejects")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "city string, listing_id bigint, date date, lead_time int")
    return out.select(*HISTORY_COLUMNS)


def build_leadtime_history(spark: SparkSession, root: str, city_groups: int = 1) -> DataFrame:
    """Every calendar snapshot to the stored lead-time history."""
    target = work_dir(spark, root, "leadtime")
    return store_history(spark, tables.calendar_rows(spark, root), target, city_groups)


REJECT_COLUMNS = ["snapshot_key", "listing_id", "date", "available", "reason"]


def calendar_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows the history cannot use, with the reason for each, stored next to the history."""
    target = work_dir(spark, root, "leadtime", "rejects")
    write_table(cal.calendar_rejects(tables.calendar_rows(spark, root)), target)
    return read_stored(spark, target, REJECT_COLUMNS)


def normalize_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed calendar rows tagged with their file's city and scrape date."""
    return cal.normalize_calendar(tables.calendar_rows(spark, root))


def observation_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Each typed observation with its lead; ``T``, `` t``, ``true`` and NULL are closed."""
    return cal.observation_lead_times(normalize_calendar(spark, root))


def distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated observations removed; the history's minimum is unchanged by it."""
    return cal.distinct_observations(observation_lead_times(spark, root))


def usable_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """History rows that may enter an average: not closed and strictly below ``cutoff``."""
    return cal.usable_lead_times(history_of(spark, root))


def monthly_avg_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean usable lead per listing and month of year, pooled over years and cities."""
    return cal.monthly_avg_lead_time(history_of(spark, root))
