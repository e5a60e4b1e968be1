"""Periods of steady occupancy: when demand in a city shifted, and older lead times stopped applying."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# what another period must save in squared differences
PERIOD_COST = 0.02


def occupancy_series(occupancy: DataFrame) -> DataFrame:
    """``(city, scrape_date, closed_share)`` from ``occupancy_by_snapshot``; snapshots without nights ahead are left out."""
    total = occupancy.groupBy("city", "scrape_date").agg(F.sum("closed_30").alias("closed"), F.sum("days_30").alias("days"))
    return total.where("days > 0").select("city", "scrape_date", (F.col("closed") / F.col("days")).alias("closed_share"))


def cheapest_split(values: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the cheapest split start.

    The cost is the sum of squared differences from each period's mean, plus
    ``period_cost`` a period.  The best split up to each value is built from the
    best ones before it.
    """
    shifted = values - values.mean()
    total, square = np.append(0, np.cumsum(shifted)), np.append(0, np.cumsum(shifted**2))
    best, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        spread = square[end] - square[:end] - (total[end] - total[:end]) ** 2 / (end - np.arange(end))
        costs = best[:end] + np.maximum(spread, 0) + period_cost
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    starts, end = [], len(values)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def occupancy_breaks(series: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Each city's periods with their first and last snapshot and mean closed share.

    A city's series has one value a snapshot, however many listings it has, so one task can hold it.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("scrape_date")
        period = np.zeros(len(rows), int)
        period[cheapest_split(rows.closed_share.to_numpy(), period_cost)] = 1
        return rows.groupby(period.cumsum()).agg(
            city=("city", "first"), first_scrape=("scrape_date", "first"), last_scrape=("scrape_date", "last"),
            snapshots=("closed_share", "size"), closed_share=("closed_share", "mean"))

    return series.groupBy("city").applyInPandas(split, "city string, first_scrape date, last_scrape date, snapshots long, closed_share double")
