"""Withdrawing snapshot files from the stored history, versions of listings, and what is left to download."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from bookahead.operators import versions

ROWS = "snapshot_key string, listing_id string, date string, available string"


def calendar(spark):
    rows = [(f"{city}_2018-0{m}-01_calendar.csv", str(i), f"2018-07-{d:02}", "t" if (i + m + d) % 3 else "f")
            for city in ("a", "b", "c") for m in range(1, 7) for i in range(20) for d in range(1, 6)
            if (city, m) != ("b", 3) and (i < 18 or m == 3)]
    return spark.createDataFrame(rows, ROWS)


def test_versions_carry_values_and_skip_absences(spark):
    row = lambda month, name, host="h", kind="flat": (f"x_2019-0{month}-01_listings.csv", " 7 ", name, host, None, kind)
    rows = [row(1, "B"), row(1, "A"), row(2, None), row(4, "A"), row(5, "a"), row(5, "a"), row(6, "A", None),
            ("x_2019-07-01_calendar.csv", "7", "Z", None, None, None), ("x_2019-07-01_listings.csv", "n/a", "Z", None, None, None)]
    table = spark.createDataFrame(rows[::-1], "snapshot_key string, id string, name string, host_id string, neighbourhood string, room_type string")
    got = [(r.valid_from.month, r.valid_to and r.valid_to.month, r.name, r.host_id, r.neighbourhood) for r in
           versions.listing_versions(table).orderBy("valid_from").collect()]
    assert got == [(1, 5, "A", "h", None), (5, 6, "a", "h", None), (6, None, "A", "h", None)]
