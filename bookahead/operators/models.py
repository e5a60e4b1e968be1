"""Predictive models fitted with grouped aggregates.

Both models are hierarchical shrinkage estimators: a statistic is learned for
each cell of a fine grouping (for example city and week of year) and pulled
toward the same statistic of a coarser parent grouping in proportion to how
few training rows the cell has:

    estimate(cell) = (sum(cell) + m * estimate(parent)) / (n(cell) + m)

Fitting is one grouping-sets aggregate over the training rows (partial
aggregation, one shuffle); the fitted table has one row per cell, bounded by
cities x calendar buckets, so scoring joins small tables that adaptive
execution broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.operators.calendar import usable_lead_times
from bookahead.operators.transitions import DATE_KEY, night_states, _with_previous

SPLIT_DATE = dt.date(2019, 7, 1)
SHRINK = 20.0


def _fit(train: DataFrame, target: str, levels: list[list[str]]) -> DataFrame:
    """All levels in one pass: grouping sets over the training rows.

    Returns one small table with the grouping columns, ``gid`` (which level a
    row belongs to), and the target's ``s`` (sum) and ``n`` (count).
    """
    cols = list(dict.fromkeys(c for keys in levels for c in keys))
    sets = [[]] + levels
    return train.groupingSets(sets, *cols).agg(
        F.sum(target).cast("double").alias("s"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )


def _gid(keys: list[str], cols: list[str]) -> int:
    # grouping_id sets a bit for every column left out of the grouping, first column highest
    return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)


def _score(rows: DataFrame, fitted: DataFrame, levels: list[list[str]], shrink: float) -> DataFrame:
    """Join each level of the fitted table to ``rows`` and add the shrunk ``_estimate``.

    The overall mean is the prior of the coarsest level; each finer level is
    pulled toward the estimate of the level above it.  Without training rows
    every estimate is 0.
    """
    cols = list(dict.fromkeys(c for keys in levels for c in keys))
    # read once for each level
    fitted = fitted.checkpoint()
    # an aggregate of all rows has one row even if the table has none
    top = fitted.where(F.col("gid") == _gid([], cols)).agg((F.sum("s") / F.sum("n")).alias("_prior"))
    out = rows.crossJoin(F.broadcast(top))
    est = F.coalesce(F.col("_prior"), F.lit(0.0))
    for i, keys in enumerate(levels):
        level = fitted.where(F.col("gid") == _gid(keys, cols)).select(
            *keys, F.col("s").alias(f"s{i}"), F.col("n").alias(f"n{i}"))
        # a cell a row: small beside the rows it is joined to, whatever the planner makes of the input's size
        out = out.join(F.broadcast(level), keys, "left")
        s = F.coalesce(F.col(f"s{i}"), F.lit(0.0))
        n = F.coalesce(F.col(f"n{i}"), F.lit(0))
        est = (s + F.lit(shrink) * est) / (n + F.lit(shrink))
    return out.select("*", est.alias("_estimate"))


def lead_time_model(history: DataFrame, split: dt.date = SPLIT_DATE, shrink: float = SHRINK) -> DataFrame:
    """Predict usable lead times of stay dates from ``split`` on, learned from earlier stay dates.

    Features: city, month and ISO week of the stay date (the booking season),
    backed off to the city and then to all cities.  Returns every held-out
    usable row with its actual ``lead_time`` and ``predicted``.
    """
    usable = usable_lead_times(history).select(
        "city", "listing_id", "date", "lead_time",
        F.month("date").alias("month"), F.weekofyear("date").alias("week"),
    )
    train = usable.where(F.col("date") < F.lit(split))
    test = usable.where(F.col("date") >= F.lit(split))
    levels = [["city"], ["city", "month"], ["city", "week"]]
    scored = _score(test, _fit(train, "lead_time", levels), levels, shrink)
    return scored.select("city", "listing_id", "date", "lead_time", F.col("_estimate").cast("double").alias("predicted"))


def booking_pairs(calendar: DataFrame) -> DataFrame:
    """Consecutive snapshot pairs of a stay date that start open, labelled ``booked``."""
    pairs = _with_previous(night_states(calendar), ["is_open"]).where(F.col("prev_is_open"))
    return pairs.select(
        *DATE_KEY, F.col("prev_scrape").alias("open_scrape"), F.col("scrape_date").alias("next_scrape"),
        (~F.col("is_open")).alias("booked"),
    )


def booking_probability_model(calendar: DataFrame, split: dt.date = SPLIT_DATE, shrink: float = SHRINK) -> DataFrame:
    """Chance that an open stay date is booked before the next snapshot.

    Features: weeks from the open snapshot to the stay (capped), the city,
    and the weeks until the next snapshot; learned on pairs whose later
    snapshot is before ``split`` and scored on pairs starting on or after it.
    """
    def pairs(snapshots: F.Column) -> DataFrame:
        return booking_pairs(calendar.where(snapshots)).select(
            "*",
            F.floor(F.datediff("date", "open_scrape") / 7).alias("ahead"),
            F.floor(F.datediff("next_scrape", "open_scrape") / 7).alias("gap"),
            F.col("booked").cast("double").alias("y"),
        )

    # both snapshots of a pair lie on the same side of the split, so each side is compared by itself
    train = pairs(F.col("scrape_date") < F.lit(split))
    test = pairs(F.col("scrape_date") >= F.lit(split))
    levels = [["ahead"], ["city", "ahead"], ["city", "ahead", "gap"]]
    scored = _score(test, _fit(train, "y", levels), levels, shrink)
    return scored.select(
        "city", "listing_id", "date", "open_scrape", "booked", F.col("_estimate").cast("double").alias("probability")
    )


def mean_absolute_error(scored: DataFrame, actual: str, predicted: str) -> F.Column:
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def roc_auc(scored: DataFrame, label: str = "booked", score: str = "probability") -> float:
    """Area under the ROC curve by rank sums over score values (ties averaged)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = scored.select(F.col(score).alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(df)
