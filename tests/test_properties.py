"""Properties of the history and the answers on generated calendars."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bookahead.operators import calendar as cal
from bookahead.operators import requests as rq

SCHEMA = "snapshot_key string, listing_id string, date string, available string"

cities = st.sampled_from(["york", "yorkshire", "são x", "port aldine"])
days = st.integers(min_value=0, max_value=60)
row = st.tuples(cities, days, st.integers(min_value=1, max_value=4), days,
                st.sampled_from(["t", "f", "T", " t", None]))
junk = st.sampled_from([("york_2019-01-01_calendar.csv", "n/a", "2019-01-05", "t"),
                        ("york_2019-01-01_calendar.csv", "7", "2019-02-30", "t"),
                        ("notes.txt", "7", "2019-01-05", "t")])


def to_raw(rows):
    base = dt.date(2019, 1, 1)
    out = []
    for city, s, lid, d, avail in rows:
        scrape = base + dt.timedelta(days=s)
        stay = base + dt.timedelta(days=d)
        out.append((f"{city}_{scrape.isoformat()}_calendar.csv", str(lid), stay.isoformat(), avail))
    return out


def history(spark, raw_rows):
    return Counter(map(tuple, cal.history_from_rows(spark.createDataFrame(raw_rows, SCHEMA)).collect()))


common = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@common
@given(st.lists(row, min_size=1, max_size=40), st.lists(junk, max_size=3), st.randoms())
def test_order_and_repeats_do_not_matter(spark, rows, bad, rnd):
    raw = to_raw(rows) + bad
    shuffled = list(raw) + raw[: len(raw) // 2]
    rnd.shuffle(shuffled)
    assert history(spark, raw) == history(spark, shuffled)


@common
@given(st.lists(row, min_size=2, max_size=40), st.integers(min_value=1))
def test_minimum_of_partial_histories_is_the_full_history(spark, rows, cut):
    raw = to_raw(rows)
    k = cut % len(raw)
    a, b = history(spark, raw[:k]), history(spark, raw[k:])
    merged = {}
    for (c, lid, d, lead) in list(a) + list(b):
        merged[(c, lid, d)] = min(lead, merged.get((c, lid, d), lead))
    assert Counter((c, lid, d, lead) for (c, lid, d), lead in merged.items()) == history(spark, raw)


@common
@given(st.lists(row, min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(min_value=1, max_value=5), days), min_size=1, max_size=20))
def test_one_answer_per_request(spark, rows, reqs):
    hist = cal.history_from_rows(spark.createDataFrame(to_raw(rows), SCHEMA))
    req = spark.createDataFrame(
        [(i, lid, dt.date(2020, 1, 1) + dt.timedelta(days=d)) for i, (lid, d) in enumerate(reqs)],
        "request_id bigint, listing_id bigint, travel_date date")
    ans = rq.answer_requests(req, hist).collect()
    assert sorted(r.request_id for r in ans) == list(range(len(reqs)))
    for r in ans:
        assert (r.response == "") == (r.status == "no_history")
