"""When stays are booked, last year's pace, and the models, on small made-up calendars."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from bookahead.operators import demand, models

DAY = dt.date(2019, 3, 1)
CALENDAR = "city string, listing_id long, date date, scrape_date date, available string"


def at(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def likelihood(ranges, shares: dict[int, float]) -> float:
    total = sum(n for *_, n in ranges)
    return sum(n * np.log(max(1e-300, sum(s for x, s in shares.items() if a <= x <= b))) for a, b, n in ranges) / total


def test_ranges_of_open_booked_and_never_open_nights(spark):
    stay = at(100)
    rows = [
        ("a", 1, stay, at(10), "t"), ("a", 1, stay, at(50), "t"),                                    # still open: 0 to 50
        ("a", 2, stay, at(10), "t"), ("a", 2, stay, at(30), "f"), ("a", 2, stay, at(50), "f"),       # booked: 70 to 90
        ("a", 3, stay, at(30), None), ("a", 3, stay, at(50), "f"),                                   # never open: 70 or more
        ("a", 4, stay, at(10), "f"), ("a", 4, stay, at(30), "t"), ("a", 4, stay, at(50), "f"),       # reopened, then booked: 50 to 70
        ("a", 4, stay, at(50), "f"), ("a", 5, stay, at(101), "t"),                                   # a repeat, and a snapshot after the stay
    ]
    got = demand.booking_lead_ranges(spark.createDataFrame(rows, CALENDAR)).collect()
    assert {(r.low, r.high): r.n for r in got} == {(0, 50): 1, (70, 90): 1, (70, None): 1, (50, 70): 1}


@pytest.mark.parametrize("seed", range(6))
def test_no_distribution_on_a_fine_grid_is_more_likely(seed):
    rng = random.Random(seed)
    ranges = []
    for low in (0, 4, 9, 15):
        for _ in range(rng.randrange(1, 4)):
            ranges.append((low, low + rng.choice([0, 3, 6, 12, np.inf]), rng.randrange(1, 20)))
    leads, share = demand.most_likely_shares(*map(np.array, zip(*ranges, strict=True)))
    assert leads.tolist() == [0, 4, 9, 15] and abs(share.sum() - 1) < 1e-9 and share.min() >= 0
    steps = 40
    best = max(likelihood(ranges, dict(zip(leads, (a / steps, b / steps, c / steps, (steps - a - b - c) / steps), strict=True)))
               for a, b, c in itertools.product(range(steps + 1), repeat=3) if a + b + c <= steps)
    assert likelihood(ranges, dict(zip(leads, share, strict=True))) >= best - 1e-4


def test_prior_snapshot_is_the_nearest_within_reach(spark):
    days = {"tie": [0, 354, 374, 728], "far": [0, 364 + 61], "edge": [0, 364 + 60]}
    snapshots = spark.createDataFrame([(c, at(d)) for c, ds in days.items() for d in ds], "city string, scrape_date date")
    got = {(r.city, r.scrape_date): r.prior_scrape for r in demand.prior_year_snapshots(snapshots).collect()}
    assert got == {("tie", at(354)): at(0), ("tie", at(374)): at(0), ("tie", at(728)): at(354), ("edge", at(424)): at(0)}


def test_models_score_every_row_without_training_rows(spark):
    history = spark.createDataFrame([("a", 1, dt.date(2019, 8, d), d) for d in range(1, 9)], "city string, listing_id long, date date, lead_time int")
    got = models.lead_time_model(history).collect()
    assert len(got) == 8 and all(r.predicted is not None for r in got)
    calendar = spark.createDataFrame(
        [("a", 1, dt.date(2019, 12, 1), dt.date(2019, m, 1), "t" if m < 9 else "f") for m in (7, 8, 9)], CALENDAR)
    got = models.booking_probability_model(calendar).collect()
    assert len(got) == 2 and all(0 <= r.probability <= 1 for r in got)
