"""Links between old and new listing ids, and splits of occupancy series, on made-up data."""

from __future__ import annotations

import random

import numpy as np

from bookahead.operators import identities, occupancy


def test_only_returning_rentals_are_linked(spark):
    def seen(id_, months, name, lat, lon=10.0, kind="flat", price="$100"):
        return [(f"x_2019-{m:02}-01_listings.csv", str(id_), name, "h", "centre", kind, str(lat), str(lon), price) for m in months]

    rows = [
        *seen(1, (1, 2), "Quiet loft by the park", 50.0), *seen(7, (4, 5), "Quiet loft by the park", 50.002),         # the same
        *seen(2, (1, 2), "Sunny room near the sea", 50.001), *seen(8, (4, 5), "Sunny room near the sea", 50.2),       # too far away
        *seen(3, (1, 4), "Tiny house with a garden", 50.0), *seen(9, (4, 5), "Tiny house with a garden", 50.0),       # both at once
        *seen(4, (1, 2), "Old mill", 50.0, kind="house"), *seen(10, (4, 5), "Old mill", 50.0, kind="room"),           # another kind
        *seen(5, (1,), "Blue studio downtown", 50.0), *seen(11, (3,), "Blue studio downtown", 50.001),                # two that claim one
        *seen(12, (3,), "Blue studio downtown", 50.004), *seen(6, (1,), None, None), *seen(13, ("?",) * 0, "", 0),
    ]
    table = spark.createDataFrame(rows, "snapshot_key string, id string, name string, host_id string, neighbourhood string, "
                                        "room_type string, latitude string, longitude string, price string")
    assert sorted(tuple(r) for r in identities.listing_identity_links(table).collect()) == [("x", 1, 7), ("x", 5, 11)]
    assert identities.listing_identity_links(table.limit(0)).count() == 0


def cost(values, starts) -> float:
    ends = [*starts[1:], len(values)]
    return sum(0.02 + ((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends, strict=True))


def test_split_is_as_cheap_as_the_best_of_all():
    rng = random.Random(1)
    for n in (1, 2, 5, 9, 11):
        values = np.array([rng.choice([0.2, 0.5, 0.9]) + rng.gauss(0, 0.05) for _ in range(n)])
        every = [[0, *(i + 1 for i in range(n - 1) if mask >> i & 1)] for mask in range(1 << (n - 1))]
        assert abs(cost(values, occupancy.cheapest_split(values)) - min(cost(values, s) for s in every)) < 1e-12


def test_periods_cover_each_series(spark):
    rows = [("a", f"2019-{m:02}-01", 0.2 if m < 6 else 0.8) for m in range(1, 13)] + [("b", "2019-01-01", 0.5)]
    series = spark.createDataFrame(rows, "city string, day string, closed_share double").selectExpr("city", "date(day) AS scrape_date", "closed_share")
    got = sorted((r.city, r.first_scrape.month, r.last_scrape.month, r.snapshots, round(r.closed_share, 9)) for r in occupancy.occupancy_breaks(series).collect())
    assert got == [("a", 1, 5, 5, 0.2), ("a", 6, 12, 7, 0.8), ("b", 1, 1, 1, 0.5)]
