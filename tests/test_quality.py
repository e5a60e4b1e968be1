"""Approximate jobs within their error bounds; models above their quality bars."""

from __future__ import annotations

from pyspark.sql import functions as F

from bookahead.operators import calendar as cal
from bookahead.operators import models
from bookahead.operators import requests as rq
from bookahead.operators import summaries, transitions


def test_approx_percentiles_rank_error(spark, data_dir):
    h = cal.history_from_rows(spark.read.parquet(f"{data_dir}/sf0.01/calendar_rows.parquet"))
    approx = {r.city: r for r in summaries.approx_lead_time_percentiles(h).collect()}
    leads = {}
    for r in h.where("lead_time <> 999").select("city", "lead_time").collect():
        leads.setdefault(r.city, []).append(r.lead_time)
    for city, vals in leads.items():
        vals.sort()
        n = len(vals)
        a = approx[city]
        assert a.n == n
        for p, v in ((0.5, a.p50), (0.9, a.p90)):
            exact_rank = -(-int(p * n * 1000) // 1000)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= max(exact_rank, 1) <= hi + 0.01 * n


def test_approx_distinct_listings_error(spark, data_dir):
    c = cal.normalize_calendar(spark.read.parquet(f"{data_dir}/sf0.01/calendar_rows.parquet"))
    bad = transitions.approx_distinct_listings(c).where(F.abs(F.col("listings") - F.col("exact")) > 0.05 * F.col("exact") + 1)
    assert bad.count() == 0


def test_heavy_hitters(spark, data_dir):
    req = rq.listing_requests(spark.read.parquet(f"{data_dir}/sf0.01/visits.parquet"))
    got = {r.listing_id: (r.requests, r.total) for r in rq.approx_top_requested_listings(req).collect()}
    real = req.where("listing_id IS NOT NULL").groupBy("listing_id").agg(F.count_distinct("request_id").alias("c"))
    n = req.where("listing_id IS NOT NULL").select("request_id").distinct().count()
    for r in real.collect():
        if r.c >= 0.01 * n:
            assert r.listing_id in got and abs(got[r.listing_id][0] - r.c) <= 0.001 * n
        if r.c < 0.009 * n:
            assert r.listing_id not in got
    assert all(t == n for _, t in got.values())


def test_lead_time_model_beats_city_means(spark, data_dir):
    h = cal.history_from_rows(spark.read.parquet(f"{data_dir}/sf0.01/calendar_rows.parquet"))
    scored = models.lead_time_model(h)
    usable = cal.usable_lead_times(h)
    train = usable.where(F.col("date") < "2019-07-01")
    overall = train.agg(F.avg("lead_time")).first()[0]
    means = train.groupBy("city").agg(F.avg("lead_time").alias("m"))
    base = scored.join(means, "city", "left").select(
        F.avg(F.abs(F.col("lead_time") - F.coalesce("m", F.lit(overall))))).first()[0]
    mae = scored.select(F.avg(F.abs(F.col("lead_time") - F.col("predicted")))).first()[0]
    assert scored.where("predicted IS NULL").count() == 0
    assert mae <= 0.9 * base


def test_booking_model_auc(spark, data_dir):
    c = cal.normalize_calendar(spark.read.parquet(f"{data_dir}/sf0.01/calendar_rows.parquet"))
    scored = models.booking_probability_model(c)
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert models.roc_auc(scored) >= 0.65
