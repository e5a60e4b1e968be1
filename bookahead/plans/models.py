"""Model jobs: held-out predictions of lead times and booking chances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookahead.operators import calendar as cal
from bookahead.operators import models
from bookahead.sources import tables


def lead_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict usable lead times of stay dates from ``split`` on, learned from earlier stay dates."""
    return models.lead_time_model(cal.history_from_rows(tables.calendar_rows(spark, root)))


def booking_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that an open stay date is booked before the next snapshot."""
    return models.booking_probability_model(cal.normalize_calendar(tables.calendar_rows(spark, root)))
