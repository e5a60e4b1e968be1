"""Tell users when a night they asked about reopens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.operators import calendar as cal
from bookahead.operators import requests as rq
from bookahead.operators import transitions as tr
from bookahead.plans.service import LISTING_REQUESTS_SQL
from bookahead.plans.sql_views import NORMALIZED_CALENDAR
from bookahead.plans.workspace import work_dir
from bookahead.sources.parquet_store import path_exists
from bookahead.streaming.common import batch_folder, read_stream, read_upsert_log, run_to_end

REQUESTS = "request_id bigint, listing_id bigint, travel_date date, requested_at timestamp_ntz, block int"
NIGHTS = "city string, listing_id bigint, scrape_date date, open bigint, closed bigint, landed timestamp_ntz, block int"
LANDINGS = "city string, scrape_date date, landed timestamp_ntz, batch int"
ALERTS = "request_id bigint, city string, listing_id bigint, travel_date date, reopened_at timestamp_ntz"


def _landed(nights: DataFrame) -> DataFrame:
    return nights.groupBy("city", "scrape_date").agg(F.min("landed").alias("landed"))


def outbox_path(spark: SparkSession, root: str) -> str:
    """Where alerts wait for the notifier."""
    return work_dir(spark, root, "date_watch", "outbox")


def stream_date_watch(spark: SparkSession, root: str) -> DataFrame:
    """Alert everyone who asked about a listing and a travel date each time that night reopens.

    Requests and calendar files arrive in one stream, in any order.  Requests and
    nights are kept by 64 days of stay, nights packed.  Files that land from some moment on can
    only matter to later stays, so a micro-batch never reads the requests of
    days that had passed when its first file landed: those are forgotten.  Of the others it
    works out anew those whose listing and days it shows, and those whose snapshots take
    another place in the order of landing because of it.

    New alerts go to the outbox, which a notifier reads: an alert that is there is not written
    again, also after a restart.  The result holds the alerts that
    all files seen so far confirm.
    """
    base = work_dir(spark, root, "date_watch")
    asked, nights, landings, log = (f"{base}/{name}" for name in ("requests", "nights", "landings", "alerts"))
    outbox = outbox_path(spark, root)
    visits = read_stream(spark, root, "visits").select(F.struct("*").alias("visits"))
    calendar = read_stream(spark, root, "calendar_rows").select(
        F.struct("snapshot_key", "listing_id", "date", "available", "loaded_at").alias("calendar_rows"))
    # without the folders' own columns, unless they are asked for
    read = lambda path, schema: spark.read.schema(schema).parquet(path).select(*[c.split()[0] for c in schema.split(", ")])
    days = ["listing_id", "block"]

    def fold(df: DataFrame, batch_id: int) -> None:
        new_requests, new_nights = batch_folder(asked, batch_id), batch_folder(nights, batch_id)
        requests = rq.listing_requests(df.where("visits is not null").select("visits.*")).where("listing_id is not null and travel_date is not null")
        requests.select("*", cal.block_of("travel_date").alias("block")).hint("rebalance", "block").write.partitionBy("block").parquet(new_requests)
        rows = cal.normalize_calendar(df.where("calendar_rows is not null").select("calendar_rows.*"), keep=("loaded_at",))
        cal.packed_nights(rows, F.min("loaded_at").alias("landed")).drop("rows").hint("rebalance", "block").write.partitionBy("block").parquet(new_nights)
        arrived = read(new_nights, NIGHTS)
        _landed(arrived).write.parquet(batch_folder(landings, batch_id))

        # one row per snapshot and batch
        known = read(landings, LANDINGS)
        counted = rq.counted_snapshots(_landed(known))
        before = rq.counted_snapshots(_landed(known.where(F.col("batch") < batch_id)))
        place = ["city", "scrape_date", "landed"]
        moved = before.join(counted, place, "left_anti").unionByName(
            counted.join(before, place, "left_anti").join(known.where(F.col("batch") < batch_id), ["city", "scrape_date"], "left_semi"))

        asked_now = read(new_requests, REQUESTS)
        first = arrived.agg(F.min("landed")).first()[0]
        affected = asked_now
        if first is not None:
            live = F.col("block") >= cal.block_of(F.lit(first.date()))
            touched = arrived.where(live).select(*days)
            if moved.limit(1).count():
                touched = touched.unionByName(read(nights, NIGHTS).where(live).join(moved, ["city", "scrape_date"], "left_semi").select(*days))
            waiting = read(asked, REQUESTS).where(live)
            affected = affected.unionByName(waiting.join(touched.distinct(), days, "left_semi"))
        affected = affected.dropDuplicates(["request_id"])
        states = tr.states_of_nights(read(nights, NIGHTS), affected.withColumn("date", F.col("travel_date")))
        alerts = rq.reopening_alerts(affected, states, counted).groupBy("request_id").agg(
            F.collect_list(F.struct("city", "listing_id", "travel_date", "reopened_at")).alias("alerts"))
        result = batch_folder(log, batch_id)
        affected.select("request_id").join(alerts, "request_id", "left").write.parquet(result)

        fresh = spark.read.parquet(result).select("request_id", F.inline("alerts"))
        if path_exists(spark, outbox):
            fresh = fresh.join(read(outbox, ALERTS), ["request_id", "city", "reopened_at"], "left_anti")
        fresh.write.parquet(batch_folder(outbox, batch_id))

    run_to_end(visits.unionByName(calendar, allowMissingColumns=True).writeStream.foreachBatch(fold), f"{base}/checkpoint")
    out = read_upsert_log(spark, log, ["request_id"], ["alerts"])
    return spark.createDataFrame([], ALERTS) if out is None else out.select("request_id", F.inline("alerts"))


STREAM_DATE_WATCH_SQL = f"""WITH {NORMALIZED_CALENDAR}, req AS ({LISTING_REQUESTS_SQL}),
snaps AS (SELECT city, scrape_date, min(loaded_at) AS landed FROM normalized_calendar GROUP BY ALL),
counted AS (SELECT * FROM snaps s WHERE NOT EXISTS (
  SELECT 1 FROM snaps o WHERE o.city = s.city AND o.scrape_date > s.scrape_date AND o.landed <= s.landed)),
states AS (SELECT city, listing_id, date, scrape_date, bool_or(coalesce(available = 't', false)) AS is_open FROM normalized_calendar GROUP BY ALL),
steps AS (SELECT *, lag(is_open) OVER (PARTITION BY city, listing_id, date ORDER BY landed) AS was_open FROM states JOIN counted USING (city, scrape_date))
SELECT request_id, city, r.listing_id, travel_date, landed AS reopened_at
FROM req r JOIN steps s ON s.listing_id = r.listing_id AND s.date = r.travel_date
WHERE is_open AND NOT was_open AND landed > requested_at AND landed < travel_date"""
