"""A hand-computed case for the history and the lookup answers."""

from __future__ import annotations

import datetime as dt

from bookahead.operators import calendar as cal
from bookahead.operators import requests as rq

D = dt.date

# made-up observations of one city: (listing_id, stay date, scrape date, available)
OBS = [
    (1, "2019-03-15", "2019-01-05", "t"), (1, "2019-03-15", "2019-02-05", "t"), (1, "2019-03-15", "2019-02-05", "t"),
    (1, "2019-03-15", "2019-03-05", "f"), (1, "2019-03-16", "2019-02-05", "f"), (1, "2019-03-16", "2019-03-05", "t"),
    (1, "2019-03-17", "2019-02-05", "T"), (1, "2019-03-17", "2019-03-05", None), (1, "2018-03-12", "2018-03-05", "t"),
    (1, "2019-04-02", "2019-03-05", "t"), (2, "2019-05-04", "2019-01-05", "t"), (2, "2019-05-05", "2019-01-05", "t"),
    (3, "2019-06-01", "2019-01-05", "f"), (4, "2019-03-03", "2019-03-05", "t"), (4, "2019-03-04", "2019-03-05", "t"),
]

# (listing, travel date, expected response, expected status)
ANSWERS = [
    (1, "2020-03-13", "38,18", "ok"), (1, "2020-03-14", "11,18", "ok"), (1, "2020-03-15", "999,18", "closed"),
    (1, "2020-03-31", "28,18", "ok"), (1, "2020-03-20", "", "no_history"), (2, "2020-05-03", "120,119", "ok"),
    (3, "2020-05-30", "999,", "closed"), (4, "2020-03-01", "-2,-1", "ok"), (9, "2020-03-13", "", "no_history"),
]


def raw_rows(spark):
    rows = [(f"porto_{s}_calendar.csv", str(lid), d, a) for lid, d, s, a in OBS]
    return spark.createDataFrame(rows, "snapshot_key string, listing_id string, date string, available string")


def test_history_values(spark):
    h = {(r.listing_id, r.date): r.lead_time for r in cal.history_from_rows(raw_rows(spark)).collect()}
    assert h[(1, D(2019, 3, 15))] == 38
    assert h[(1, D(2019, 3, 16))] == 11
    assert h[(1, D(2019, 3, 17))] == 999
    assert h[(2, D(2019, 5, 5))] == 120
    assert h[(4, D(2019, 3, 3))] == -2
    assert len(h) == 10


def test_golden_answers(spark):
    history = cal.history_from_rows(raw_rows(spark))
    req = spark.createDataFrame(
        [(i, lid, D.fromisoformat(t)) for i, (lid, t, _, _) in enumerate(ANSWERS)],
        "request_id bigint, listing_id bigint, travel_date date")
    got = {r.request_id: (r.response, r.status) for r in rq.answer_requests(req, history).collect()}
    assert got == {i: (resp, st) for i, (_, _, resp, st) in enumerate(ANSWERS)}


def test_lookup_ignores_city_and_takes_minimum(spark):
    rows = [("york_2019-01-01_calendar.csv", "5", "2019-01-06", "t"),
            ("yorkshire_2019-01-01_calendar.csv", "5", "2019-01-10", "t")]
    raw = spark.createDataFrame(rows, "snapshot_key string, listing_id string, date string, available string")
    both = raw.unionByName(spark.createDataFrame(
        [("yorkshire_2019-01-02_calendar.csv", "5", "2019-01-06", "t")], raw.schema))
    history = cal.history_from_rows(both)
    req = spark.createDataFrame([(1, 5, D(2020, 1, 5))], "request_id bigint, listing_id bigint, travel_date date")
    r = rq.answer_requests(req, history).collect()[0]
    assert r.lead_time == 4 and r.status == "ok"
