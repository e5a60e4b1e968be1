"""Booking lead-time analytics on Spark.

From dated snapshots of short-term-rental availability calendars the library
works out how close to each stay date every listing was last seen available
(the lead-time history), answers listing and travel-date requests from it, and
covers the file work around it: finding dataset links in crawled index pages,
unpacking downloaded archives into a snapshot store, reading snapshot CSVs by
header, extracting listing coordinates and writing results to Parquet or JDBC.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function; the caller owns the ``SparkSession``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
