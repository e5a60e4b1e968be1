"""Reports over the lead-time history.

Each report is a grouped aggregate on a coarse key (city, month, band ...).
Spark computes them with map-side partial aggregation, so even a city holding
a third of the history is reduced to one partial row per scan task before the
shuffle.  Exact percentiles count values per (city, lead) -- a domain of at
most a few thousand leads -- instead of sorting a city's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.functions.bands import lead_band
from bookahead.operators.calendar import CLOSED, usable_lead_times
from bookahead.operators.stats import kth_of_counts


def lead_time_histogram(history: DataFrame) -> DataFrame:
    """History rows per city and lead-time band."""
    return history.groupBy("city", lead_band("lead_time").alias("band")).agg(F.count(F.lit(1)).alias("n"))


def _open_leads(history: DataFrame) -> DataFrame:
    return history.where(F.col("lead_time") != CLOSED).select("city", "lead_time")


def lead_time_percentiles(history: DataFrame, probs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank p50 and p90 of open leads per city, with their count.

    The open leads are counted per (city, lead) once -- a table of at most a
    few thousand rows per city -- and both the counts and the ranks come
    from that table.
    """
    counts = _open_leads(history).groupBy("city", "lead_time").agg(F.count(F.lit(1)).alias("cnt"))
    n = counts.groupBy("city").agg(F.sum("cnt").cast("bigint").alias("n"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    ranks = n.select(
        "city",
        F.explode(F.array(*[
            # exact decimal arithmetic: the rank never drifts by a floating-point ulp
            F.struct(F.lit(name).alias("name"),
                     F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(10,6)")).alias("k"))
            for name, p in zip(names, probs)
        ])).alias("r"),
    ).select("city", "r.name", "r.k")
    picked = kth_of_counts(counts, ["city"], "lead_time", ranks)
    wide = picked.groupBy("city").pivot("name", names).agg(F.first("value"))
    return n.join(wide, "city").select("city", "n", *[F.col(c).cast("int") for c in names])


def approx_lead_time_percentiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50 and p90 of open leads per city from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy`` of the count), so a hot city costs no more memory than a
    small one.  ``n`` is exact.
    """
    leads = _open_leads(history)
    q = F.percentile_approx("lead_time", [0.5, 0.9], accuracy)
    return leads.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def city_month_lead_summary(history: DataFrame) -> DataFrame:
    """Per city and stay month: listings, rows, closed rows, usable rows, mean usable lead."""
    usable = (F.col("lead_time") != CLOSED) & (F.col("lead_time") < 120)
    return history.groupBy("city", F.trunc("date", "month").alias("month_start")).agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lead_time") == CLOSED, 1)).alias("closed"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.avg(F.when(usable, F.col("lead_time"))).alias("avg_usable_lead"),
    )


def lead_time_yoy_change(history: DataFrame) -> DataFrame:
    """Mean usable lead per city, year and month, against the same month a year before."""
    monthly = usable_lead_times(history).groupBy(
        "city", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("lead_time").alias("avg_lead_time"))
    prev = monthly.select(
        "city", (F.col("year") + 1).alias("year"), "month", F.col("avg_lead_time").alias("prev_avg")
    )
    return monthly.join(prev, ["city", "year", "month"], "left").select(
        "city", F.col("year").cast("int"), F.col("month").cast("int"), "n", "avg_lead_time", "prev_avg",
        (F.col("avg_lead_time") - F.col("prev_avg")).alias("change"),
    )


def weekday_lead_profile(history: DataFrame) -> DataFrame:
    """Mean usable lead per city and stay weekday (1 = Monday ... 7 = Sunday)."""
    return usable_lead_times(history).groupBy(
        "city", (F.weekday("date") + 1).cast("int").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("lead_time").alias("avg_lead_time"))


def history_coverage(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per city: listings, rows, stay-date range and the snapshots that fed it."""
    h = history.groupBy("city").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    s = calendar.select("city", "scrape_date").distinct().groupBy("city").agg(F.count(F.lit(1)).alias("snapshots"))
    return h.join(s, "city", "left").select(
        "city", "listings", "rows", "first_date", "last_date", F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots")
    )


def prior_year_backtest(history: DataFrame, offset_days: int = 364) -> DataFrame:
    """How well the lead 364 days earlier predicts this year's, per city."""
    open_rows = history.where(F.col("lead_time") != CLOSED)
    actual = open_rows.select("city", "listing_id", "date", F.col("lead_time").alias("actual"))
    earlier = open_rows.select(
        "city", "listing_id", F.date_add("date", offset_days).alias("date"), F.col("lead_time").alias("predicted")
    )
    pairs = actual.join(earlier, ["city", "listing_id", "date"])
    diff = F.col("actual") - F.col("predicted")
    return pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(diff)).alias("mae"),
        F.avg(diff).alias("bias"),
        F.avg(F.when(diff == 0, 1.0).otherwise(0.0)).alias("exact_share"),
    )
