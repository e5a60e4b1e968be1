"""How far ahead stays are booked, and how full a city is compared with last year.

A snapshot only shows whether a night was still open, so the day of a booking
lies somewhere between two snapshots.  ``booking_lead_ranges`` turns every
listing's night into the range of leads it allows; ``lead_distribution`` finds
the distribution of leads under which all ranges of a city are most likely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.operators.transitions import city_snapshots_from, night_states, snapshot_states, through_snapshots

# how far the mean log-likelihood may stay below its maximum
TOLERANCE = 5e-5
MAX_ROUNDS = 200_000


def booking_lead_ranges(calendar: DataFrame) -> DataFrame:
    """``(city, low, high, n)``: how many nights were booked between ``low`` and ``high`` days ahead.

    Only snapshots up to the stay count.  A night last seen open was booked
    later or never: from 0 days to that snapshot's lead.  One last seen closed
    was booked after its last open snapshot and not after the next one; one that
    was never seen open, before its first snapshot (``high`` is null).
    """
    states = night_states(calendar.where(F.col("date") >= F.col("scrape_date")))
    nxt = F.lead("scrape_date").over(through_snapshots(states))
    opened = F.when(F.col("is_open"), F.struct("scrape_date", "next"))
    nights = states.withColumn("next", nxt).groupBy("listing_id", "date", "city", "block").agg(F.max(opened).alias("last"), F.min("scrape_date").alias("first"))
    low = F.when(F.col("last").isNull(), F.datediff("date", "first")).when(
        F.col("last.next").isNull(), 0).otherwise(F.datediff("date", "last.next"))
    return nights.groupBy("city", low.alias("low"), F.datediff("date", "last.scrape_date").alias("high")).agg(
        F.count(F.lit(1)).alias("n"))


def most_likely_shares(low: np.ndarray, high: np.ndarray, n: np.ndarray, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """``(leads, shares)`` that make ``n`` observations of each range ``low .. high`` most likely.

    Every round weighs a lead by how much the ranges holding it expect of it.
    No distribution is better by more than the largest weight less one, which
    tells when to stop.
    """
    leads = np.unique(low)
    first, last = np.searchsorted(leads, low), np.searchsorted(leads, high, "right")
    part = n / n.sum()
    share = np.full(len(leads), 1 / len(leads))
    for _ in range(MAX_ROUNDS):
        total = np.append(0, np.cumsum(share))
        pull = part / np.maximum(total[last] - total[first], 1e-300)
        weight = np.cumsum(np.bincount(first, pull, len(leads) + 1) - np.bincount(last, pull, len(leads) + 1))[:-1]
        if weight.max() - 1 <= tolerance:
            break
        share = share * np.maximum(weight, 0)
        share /= share.sum()
    return leads, share


def lead_distribution(ranges: DataFrame) -> DataFrame:
    """``(city, lead_days, share, n)`` from ``booking_lead_ranges``: the chance of each lead, and the city's nights.

    A city's different ranges are bounded by the days a calendar looks ahead,
    not by the number of its listings, so one task can hold them.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        high = rows.high.astype(float).fillna(np.inf).to_numpy()
        leads, share = most_likely_shares(rows.low.to_numpy(), high, rows.n.to_numpy())
        return pd.DataFrame({"city": rows.city.iloc[0], "lead_days": leads, "share": share, "n": rows.n.sum()})

    return ranges.groupBy("city").applyInPandas(fit, "city string, lead_days int, share double, n long")


def prior_year_snapshots(snapshots: DataFrame, days_back: int = 364, tolerance: int = 60) -> DataFrame:
    """``(city, scrape_date, prior_scrape)``: the snapshot nearest to the same weekday a year before.

    At most ``tolerance`` days off; of two equally near ones the earlier.
    Snapshots without one are left out.  Dates meet by stretches of
    ``tolerance`` days, so a snapshot is compared with its neighbours only.
    """
    stretch = lambda day: F.floor(F.unix_date(day) / tolerance)
    wanted = snapshots.select("city", "scrape_date", F.date_sub("scrape_date", days_back).alias("target")).select(
        "*", F.explode(F.sequence(stretch("target") - 1, stretch("target") + 1)).alias("stretch"))
    there = snapshots.select("city", F.col("scrape_date").alias("prior"), stretch("scrape_date").alias("stretch"))
    off = F.abs(F.datediff("prior", "target"))
    return wanted.join(there, ["city", "stretch"]).where(off <= tolerance).groupBy("city", "scrape_date").agg(
        F.min(F.struct(off.alias("off"), "prior")).alias("near")).select("city", "scrape_date", F.col("near.prior").alias("prior_scrape"))


def booking_pace(calendar: DataFrame, days_back: int = 364, tolerance: int = 60) -> DataFrame:
    """Closed share of every coming night per snapshot, beside that of the same weekday a year before."""
    ahead = snapshot_states(calendar.where(F.col("date") >= F.col("scrape_date")))
    # one row per snapshot and night: small enough to keep, and needed for both years
    shares = ahead.groupBy("city", "scrape_date", "date").agg(
        F.count(F.lit(1)).alias("listings"), F.avg((~F.col("is_open")).cast("int")).alias("closed_share")).checkpoint()
    before = shares.select("city", F.col("scrape_date").alias("prior_scrape"), F.date_add("date", days_back).alias("date"),
                           F.col("closed_share").alias("prior_closed_share"))
    prior = prior_year_snapshots(city_snapshots_from(calendar), days_back, tolerance)
    return shares.join(prior, ["city", "scrape_date"], "left").join(before, ["city", "prior_scrape", "date"], "left").select(
        "city", "scrape_date", "date", "listings", "closed_share", "prior_scrape", "prior_closed_share")
