"""Alerts for reopened nights, nights nobody can book, and answers of an earlier day."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import duckdb

from bookahead.operators import calendar as cal
from bookahead.operators import requests as rq
from bookahead.operators import transitions as tr
from bookahead.plans.workspace import work_dir
from bookahead.streaming import watch

from .helpers import bag

ROWS = "snapshot_key string, listing_id string, date string, available string, price string, minimum_nights string, loaded_at timestamp_ntz"
VISITS = "request_id long, url string, travel_date string, requested_at timestamp_ntz"


def test_alerts_are_sent_once_whatever_lands_first(spark, scratch):
    """Made-up snapshots and requests landing in turns over several runs; some snapshots land after later ones."""
    rng = random.Random(11)
    nights = []
    for city in "xy":
        for month in range(1, 8):
            landed = dt.datetime(2020, month, 2) + dt.timedelta(days=rng.choice([0, 0, 0, 40]))
            nights += [(f"{city}_2020-{month:02}-01_calendar.csv", str(i), f"2020-08-{d:02}", rng.choice("tf"), "$1", "1", landed)
                       for i in range(6) for d in range(1, 6)]
    visits = [(n, f"https://www.stayhub.example/rooms/{rng.randrange(8)}", f"2020-08-{rng.randrange(1, 7):02}", dt.datetime(2020, rng.randrange(1, 8), 15))
              for n in range(120)]
    calendar, asked = spark.createDataFrame(nights, ROWS), spark.createDataFrame(visits, VISITS)
    root = tempfile.mkdtemp(prefix="watch-", dir=scratch)
    land = lambda df, name: df.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    run = lambda: bag(watch.stream_date_watch(spark, root).collect())

    land(asked.where("request_id < 60"), "visits")
    land(calendar.where("snapshot_key like '%-02-01%' or snapshot_key like '%-05-01%'"), "calendar_rows")
    first = run()
    land(calendar.where("snapshot_key like '%-01-01%' or snapshot_key like '%-03-01%' or snapshot_key like '%-07-01%'"), "calendar_rows")
    run()
    land(asked.where("request_id >= 50"), "visits")
    # one snapshot lands in two parts
    land(calendar.where("snapshot_key like '%-04-01%' and listing_id < '3'"), "calendar_rows")
    run()
    land(calendar.where("snapshot_key like '%-06-01%' or snapshot_key like '%-04-01%' and listing_id >= '3'"), "calendar_rows")
    last = run()

    con = duck_for_parts(root)
    want = bag(con.execute(watch.STREAM_DATE_WATCH_SQL).fetchall())
    assert last == want != first and len(want) > 20
    assert run() == want
    # a stored row holds all nights of a listing in a snapshot, here five
    assert spark.read.parquet(work_dir(spark, root, "date_watch", "nights")).count() == len(nights) / 5
    outbox = spark.read.parquet(watch.outbox_path(spark, root)).select("request_id", "city", "reopened_at").collect()
    assert len(outbox) == len(set(outbox)) and {(r[0], r[1], r[4]) for r in want} <= {tuple(r) for r in outbox}


def duck_for_parts(root: str):
    con = duckdb.connect()
    for name in ("visits", "calendar_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    return con


def test_nights_in_gaps_shorter_than_the_stay(spark):
    def calendar(listing: str, opened: str, stays: str) -> list[tuple]:
        return [("x_2020-01-01_calendar.csv", listing, f"2020-02-{d:02}", a, "$1", s, None)
                for d, (a, s) in enumerate(zip(opened, stays, strict=True), 1) if a != "-"]

    rows = [
        *calendar("1", "fttfttttf", "133133333"),  # a gap of two for three nights, then one of four
        *calendar("2", "fttttfftt", "152511199"),  # from its second night the gap can be had; the last gap goes on
        *calendar("3", "tt-ttf", "221222"),  # a missing night is taken
        ("x_2020-01-01_calendar.csv", "4", "2020-02-01", "t", "$1", "0", None),
        ("x_2020-01-01_calendar.csv", "4", "2020-02-02", "f", "$1", None, None),
        ("x_2020-01-01_calendar.csv", "5", "2020-02-01", "t", "$1", " 9223372036854775807 ", None),
        ("x_2020-01-01_calendar.csv", "5", "2020-02-01", "t", "$1", "many", None),
        ("x_2020-01-01_calendar.csv", "5", "2020-02-02", None, "$1", "1", None),
    ]
    typed = cal.normalize_calendar(spark.createDataFrame(rows, ROWS), keep=("minimum_nights",))
    got = {(r.listing_id, r.date.day, r.min_stay) for r in tr.unbookable_open_nights(typed).collect()}
    assert got == {(1, 2, 3), (1, 3, 3), (2, 2, 5), (5, 1, 2**63 - 1)}
    assert tr.unbookable_open_nights(typed.limit(0)).count() == 0


def test_answers_of_an_earlier_day(spark):
    """One night seen closed, then open at 40 days, then at 9; a request between any two of them."""
    day = lambda m: dt.datetime(2019, m, 1)
    rows = [("x_2018-05-01_calendar.csv", "7", "2018-07-02", "f", "$1", "1", day(2)),
            ("x_2018-05-23_calendar.csv", "7", "2018-07-02", "t", "$1", "1", day(4)),
            ("x_2018-06-23_calendar.csv", "7", "2018-07-02", "t", "$1", "1", day(6)),
            ("x_2018-06-23_calendar.csv", "7", "2018-07-05", "t", "$1", "1", day(8))]
    visits = [(m, "https://www.stayhub.example/rooms/7", "2019-07-01", day(m)) for m in (1, 3, 4, 7, 9)]
    visits += [(20, "https://www.stayhub.example/rooms/x", None, day(9)), (9, *visits[-1][1:])]
    typed = cal.normalize_calendar(spark.createDataFrame(rows, ROWS), keep=("loaded_at",))
    got = rq.answers_as_of_request(rq.listing_requests(spark.createDataFrame(visits, VISITS)), typed)
    assert sorted(map(tuple, got.collect())) == [
        (1, None, None, "no_history", True), (3, 999, None, "closed", True), (4, 40, 40, "ok", True),
        (7, 9, 9, "ok", True), (9, 9, 10, "ok", False), (20, None, None, "no_history", False)]
