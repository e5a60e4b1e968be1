"""Nights travel packed: few rows are shuffled, and results match counting by hand."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import functions as F

from bookahead.operators import calendar as cal
from bookahead.operators import models
from bookahead.operators import requests as rq
from bookahead.operators import transitions as tr
from tests.test_plans import _first_exchange_child, plan

DAY = dt.date(2019, 3, 1)


@contextmanager
def without_broadcasts(spark):
    """Plans as for tables too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def typed(spark, rows):
    """Typed calendar rows of one listing: ``(days from scrape to stay, available)``, scraped on DAY."""
    return spark.createDataFrame(
        [("a", DAY, 1, DAY + dt.timedelta(n), t, "$10.00", "2") for n, t in rows],
        "city string, scrape_date date, listing_id long, date date, available string, price string, minimum_nights string")


def raw_rows(spark):
    return spark.createDataFrame(
        [(f"a_2019-0{m}-01_calendar.csv", "1", f"2019-0{d}-10", t) for m, d, t in [(1, 5, "t"), (2, 5, "f"), (3, 5, "t"), (2, 6, "f")]]
        + [("a_2015-01-01_calendar.csv", "1", d, t) for d, t in [("2019-07-10", "t"), ("2019-07-10", "f"), ("2019-08-10", "t"), ("2014-12-30", "t")]],
        "snapshot_key string, listing_id string, date string, available string")


def test_large_sets_of_requested_listings_do_not_shuffle_calendar_rows(spark):
    with without_broadcasts(spark):
        p = plan(cal.history_from_rows(raw_rows(spark), only=spark.range(5).withColumnRenamed("id", "listing_id")))
    assert "HashAggregate" in p and "SortMergeJoin" in p
    scan = p.split("\n\n")[0].splitlines()
    below = [scan[i + 1] for i, line in enumerate(scan[:-1]) if "Exchange" in line]
    # only aggregated rows and the listings themselves are shuffled
    assert all("HashAggregate" in line or "Range" in line for line in below)


def test_rows_of_other_listings_are_passed_over_before_they_are_packed(spark):
    few = spark.range(0, 3000, 3)
    kept = {r["id"] for r in spark.range(3000).where(cal.may_be_among(F.col("id"), few)).collect()}
    assert kept >= set(range(0, 3000, 3)) and len(kept) < 1100

    with without_broadcasts(spark):
        history = cal.history_from_rows(raw_rows(spark), only=few.withColumnRenamed("id", "listing_id"))
        steps = history._jdf.queryExecution().optimizedPlan().treeString().splitlines()
        packing = max(i for i, line in enumerate(steps) if "Aggregate [city" in line)
        assert any("Filter" in line and "scalar-subquery" in line for line in steps[packing:])
        assert history.count() == 0


def test_answers_of_earlier_times_shuffle_packed_nights(spark):
    calendar = typed(spark, [(n, "t") for n in range(40)]).selectExpr("*", "timestamp_ntz '2019-03-02' AS loaded_at")
    requests = spark.sql("SELECT 1L AS request_id, 1L AS listing_id, date '2020-03-03' AS travel_date, timestamp_ntz '2020-01-01' AS requested_at")
    out = rq.answers_as_of_request(requests, calendar)
    with without_broadcasts(spark):
        assert "bit_or" in plan(out)
    # 364 days before the travel date is four days after the snapshot; March leads are 0 to 30
    assert [tuple(r) for r in out.collect()] == [(1, 4, 15, "ok", False)]


def test_history_of_leads_beyond_the_closed_marker(spark):
    got = {r["date"].isoformat(): r["lead_time"] for r in cal.history_from_rows(raw_rows(spark)).collect()}
    assert got == {
        "2019-05-10": 70, "2019-06-10": 999, "2019-07-10": 999,
        "2019-08-10": (dt.date(2019, 8, 10) - dt.date(2015, 1, 1)).days, "2014-12-30": -2}


def test_history_of_chosen_nights(spark):
    only = spark.createDataFrame([("a", 1, dt.date(2019, 5, 10))], "city string, listing_id long, date date")
    assert [r["lead_time"] for r in cal.history_from_rows(raw_rows(spark), only=only).collect()] == [70]


def test_a_year_of_nights_is_few_rows(spark):
    assert cal.packed_nights(typed(spark, [(n, "t") for n in range(365)])).count() <= 7


def test_model_cells_are_broadcast_on_large_tables(spark):
    with without_broadcasts(spark):
        p = plan(models.booking_probability_model(typed(spark, [(n, "t") for n in range(9)])))
    assert "SortMergeJoin" not in p


def test_occupancy_collects_no_dates(spark):
    out = tr.occupancy_by_snapshot(typed(spark, [(-1, "f"), (0, "t"), (1, "f"), (1, "f"), (29, "f"), (29, "t"), (30, "f")]))
    assert "collect_set" not in plan(out)
    assert [(r["days_30"], r["closed_30"]) for r in out.collect()] == [(3, 1)]


def test_completeness_counts_without_copying_rows(spark):
    out = tr.calendar_completeness(typed(spark, [(-1, "t"), (0, "t"), (0, "t"), (364, "f"), (365, "f"), (9000, "f")]))
    assert "Expand" not in plan(out)
    assert [(r["rows"], r["dates"], r["out_of_window"]) for r in out.collect()] == [(6, 5, 3)]


def test_unbookable_nights_need_one_shuffle(spark):
    out = tr.unbookable_open_nights(typed(spark, [(0, "t"), (1, "f"), (2, "t"), (3, "t"), (4, "f")]))
    assert plan(out).split("\n\n")[0].count("Exchange") == 1
    assert [r["date"] for r in out.collect()] == [DAY]


def test_price_changes_need_one_shuffle(spark):
    priced = typed(spark, [(0, "t")]).withColumn("price", cal.parse_price("price"))
    assert plan(tr.calendar_price_changes(priced)).split("\n\n")[0].count("Exchange") == 1


def test_booking_leads_are_compared_as_packed_nights(spark):
    from bookahead.operators import demand

    p = plan(demand.booking_lead_ranges(typed(spark, [(0, "t")])))
    assert "bit_or" in p and "HashAggregate" in _first_exchange_child(p)


def test_answers_share_the_history(spark):
    visits = spark.createDataFrame(
        [(1, "https://www.stayhub.example/rooms/1", "2020-05-08", dt.datetime(2020, 1, 1))],
        "request_id long, url string, travel_date string, requested_at timestamp_ntz")
    req = rq.listing_requests(visits)
    got = rq.answer_requests(req, cal.history_from_rows(raw_rows(spark), only=req.where("listing_id is not null").select("listing_id")))
    assert [(r["lead_time"], r["month_avg"], r["response"]) for r in got.collect()] == [(70, 70, "70,70")]


def test_newest_states_and_prices_travel_sixteen_nights_to_a_row(spark):
    row = lambda month, stay, t, price: ("a", dt.date(2019, month, 1), 1, stay, t, price)
    before_1970 = dt.date(1969, 12, 31)
    priced = spark.createDataFrame(
        [row(1, dt.date(2019, 5, 1), "t", "20"), row(2, dt.date(2019, 5, 1), "f", "9"), row(2, dt.date(2019, 5, 1), "f", "7"),
         row(1, dt.date(2019, 5, 2), "t", "5"), row(2, dt.date(2019, 5, 2), None, None), row(1, before_1970, "t", "3")],
        "city string, scrape_date date, listing_id long, date date, available string, price string",
    ).withColumn("price", cal.parse_price("price"))
    for out in (tr.latest_calendar_state(priced), tr.price_by_lead_band(priced)):
        shuffled_by = [line for line in plan(out).splitlines() if "hashpartitioning(city" in line]
        assert any("nights" in line for line in shuffled_by) and not any("date" in line for line in shuffled_by)
    got = {r["date"]: (r["scrape_date"].month, r["is_open"], r["price"] and int(r["price"])) for r in tr.latest_calendar_state(priced).collect()}
    assert got == {dt.date(2019, 5, 1): (2, False, 7), dt.date(2019, 5, 2): (2, False, None), before_1970: (1, True, 3)}
    bands = tr.price_by_lead_band(priced).groupBy().sum("n", "priced").first()
    assert tuple(bands) == (3, 2)
