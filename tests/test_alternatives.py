"""The nearest open listings against comparing every pair."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from bookahead.operators import alternatives

NIGHT = dt.date(2020, 5, 1)
PLACE = "city string, date date, {} long, lat double, lon double"


def km(a, b) -> float:
    (p, q), (r, s) = [(math.radians(y), math.radians(x)) for y, x in (a, b)]
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


@pytest.mark.parametrize("centre", [(48.2, 16.3), (-17.0, 179.995), (89.2, 0.0)])
def test_equals_comparing_every_pair(spark, centre):
    # a dense centre, a sparse outskirt, a far outlier and several listings at one place
    rng = random.Random(2)
    around = lambda spread: (max(-90.0, min(90.0, centre[0] + rng.gauss(0, spread))), (centre[1] + rng.gauss(0, spread) + 180) % 360 - 180)
    places = [around(0.003) for _ in range(120)] + [around(0.2) for _ in range(40)] + [(-centre[0], 10.0)]
    places += [places[0]] * 5
    offers = [(i, p) for i, p in enumerate(places)]
    wanted = [(1000 + i, p) for i, p in enumerate([places[0], places[-6], *(around(0.2) for _ in range(25))])]
    got: dict = {}
    rows = alternatives.nearest_open(
        spark.createDataFrame([("x", NIGHT, i, *p) for i, p in wanted], PLACE.format("listing_id")),
        spark.createDataFrame([("x", NIGHT, i, *p) for i, p in offers], PLACE.format("alternative_id"))).collect()
    for r in rows:
        got.setdefault(r.listing_id, {})[r.rank] = (r.alternative_id, r.distance_km)
    for i, p in wanted:
        # distances that differ by rounding alone count as ties
        want = sorted((round(km(p, q), 9), j) for j, q in offers)[:3]
        assert [got[i][rank][0] for rank in (1, 2, 3)] == [j for _, j in want]
        assert [got[i][rank][1] for rank in (1, 2, 3)] == pytest.approx([d for d, _ in want], abs=1e-6)


def test_few_or_no_offers(spark):
    wanted = spark.createDataFrame([("x", NIGHT, 1, 0.0, 0.0), ("y", NIGHT, 1, 0.0, 0.0), ("z", NIGHT, 1, 0.0, 0.0)], PLACE.format("listing_id"))
    offers = spark.createDataFrame([("x", NIGHT, 2, 1.0, 1.0), ("x", NIGHT, 1, 0.0, 0.0), ("y", NIGHT, 1, 0.0, 0.0)], PLACE.format("alternative_id"))
    assert [(r.city, r.alternative_id, r.rank) for r in alternatives.nearest_open(wanted, offers).collect()] == [("x", 2, 1)]
