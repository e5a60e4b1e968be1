"""Column functions on small hand-made rows, including odd ones.

All ids, keys, URLs and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bookahead.functions.advice import booking_status, format_response, parse_response, truncate_average
from bookahead.functions.keys import snapshot_city, snapshot_key_from_href, snapshot_kind, snapshot_scrape_date
from bookahead.functions.parse import parse_coordinate, parse_listing_id, parse_price, parse_ymd
from bookahead.functions.urls import invalid_url_reason, is_listing_page, listing_id_from_url


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_parse_ymd(spark):
    got = one(spark, [("2019-1-5",), ("2019",), ("2019-02-30",), ("19/03/2018",), ("",), (None,), ("2020-02-29",)],
              "t string", parse_ymd("t"))
    assert got == [dt.date(2019, 1, 5), None, None, None, None, None, dt.date(2020, 2, 29)]


def test_parse_listing_id(spark):
    got = one(spark, [("4294967297",), ("abc",), (" 2140000000",), ("",), ("12O45",), ("1e9",), (None,),
                      ("99999999999999999999",)], "t string", parse_listing_id("t"))
    assert got == [4294967297, None, 2140000000, None, None, None, None, None]


def test_parse_price_and_coordinate(spark):
    assert [float(x) if x is not None else None for x in
            one(spark, [("$1,250.00",), ("n/a",), (None,)], "t string", parse_price("t"))] == [1250.0, None, None]
    assert one(spark, [("51.2",), ("51,2",), ("-0.5",), ("",), ("NaN",)], "t string", parse_coordinate("t")) == [
        51.2, None, -0.5, None, None]


def test_snapshot_keys(spark):
    rows = [("brenna_2018-03-05_calendar.csv",), ("notes.txt",), ("são telmar_2019-07-02_listings.csv",)]
    df = spark.createDataFrame(rows, "k string").select(
        snapshot_city("k"), snapshot_scrape_date("k"), snapshot_kind("k")).collect()
    assert [tuple(r) for r in df] == [
        ("brenna", dt.date(2018, 3, 5), "calendar"),
        ("notes.txt", None, None),
        ("são telmar", dt.date(2019, 7, 2), "listings"),
    ]


def test_key_from_href(spark):
    got = one(spark, [("http://data.example.com/xx/porto/2019-01-05/data/calendar.csv.gz",),
                      ("http://d.example/r/port%20aldine/2019-01-05/data/listings.csv.gz",)],
              "h string", snapshot_key_from_href("h"))
    assert got == ["porto_2019-01-05_calendar.csv", "port aldine_2019-01-05_listings.csv"]


def test_url_rules(spark):
    urls = [("https://www.stayhub.example/rooms/12?x=1",), ("https://www.stayhub.example/rooms/plus/12",),
            ("https://www.stayhub.example/rooms/12/",), ("https://WWW.StayHub.example/rooms/7#f",),
            ("https://www.stayhub.example.evil.example/rooms/7",), ("https://stayhub.example/rooms/7",),
            ("https://www.stayhub.example/users/show/7",)]
    assert one(spark, urls, "u string", listing_id_from_url("u"))[:4] == [12, 12, None, 7]
    assert one(spark, urls, "u string", is_listing_page("u", "www.stayhub.example")) == [
        True, True, True, True, False, False, False]
    reasons = one(spark, [("/mirror/a/b/c/calendar.csv.gz",), ("mailto:x/a/b/c/calendar.csv.gz",),
                          ("http:///a/b/c/calendar.csv.gz",), ("http://d.example/bad path/c/calendar.csv.gz",),
                          ("https://d.example/a/b/c/calendar.csv.gz",)], "u string", invalid_url_reason("u"))
    assert reasons == ["relative", "bad_scheme", "no_host", "blank", None]


def test_answer_encoding(spark):
    rows = [(38, 18.67), (999, None), (None, 5.0), (-2, -1.5)]
    df = spark.createDataFrame(rows, "lead int, avg double").select(
        booking_status("lead").alias("s"), format_response("lead", truncate_average("avg")).alias("r"))
    assert [tuple(r) for r in df.collect()] == [("ok", "38,18"), ("closed", "999,"), ("no_history", ""), ("ok", "-2,-1")]
    lead, avg = parse_response(F.col("r"))
    back = spark.createDataFrame([("38,18",), ("999,",), ("",)], "r string").select(lead, avg).collect()
    assert [tuple(r) for r in back] == [(38, 18), (999, None), (None, None)]


def test_advice_sentences(spark):
    from bookahead.functions.advice import average_sentence, lead_sentence

    df = spark.createDataFrame(
        [("ok", 1, -3), ("ok", -2, None), ("closed", 999, 18), ("no_history", None, None)], "s string, lead int, avg int")
    got = [tuple(r) for r in df.select(lead_sentence("s", "lead"), average_sentence("s", "avg")).collect()]
    assert got == [
        ("Lead time for selected date is 1 days.", "Average monthly lead time is -3 days."),
        ("Lead time for selected date is -2 days.", None),
        ("Booking closed for selected date.", "Average monthly lead time is 18 days."),
        ("No historical data is available for this listing.", None)]


def test_paths_lie_where_spark_looks_for_them(spark):
    from bookahead.plans.workspace import shared_dir
    from bookahead.sources.filestore import arrow_uri

    assert shared_dir(spark).startswith("file:/")
    assert arrow_uri("s3a://bucket/a") == "s3://bucket/a" and arrow_uri("/data/s3a") == "/data/s3a"
