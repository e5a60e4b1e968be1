"""Jobs over the snapshot keys, the typed calendar and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookahead.operators import calendar as cal
from bookahead.operators import demand, occupancy
from bookahead.operators import snapshots as snap
from bookahead.operators import summaries as summ
from bookahead.operators import transitions as tr
from bookahead.plans.sql_views import (
    LEAD_HISTORY,
    NORMALIZED_CALENDAR,
    key_city,
    key_kind,
    key_scrape_date,
    listing_id,
)
from bookahead.sources import tables


def _calendar(spark, root):
    return cal.normalize_calendar(tables.calendar_rows(spark, root))


def _priced(spark, root):
    return cal.normalize_calendar_priced(tables.calendar_rows(spark, root))


def _history(spark, root):
    return cal.history_from_rows(tables.calendar_rows(spark, root))


# ---- snapshot keys -------------------------------------------------------

def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot file with its city, scrape date, kind and row count."""
    return snap.snapshot_catalog(tables.calendar_rows(spark, root), tables.listing_rows(spark, root))


SNAPSHOT_CATALOG_SQL = f"""
SELECT key, {key_city('key')} AS city, {key_scrape_date('key')} AS scrape_date, {key_kind('key')} AS kind,
       CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT snapshot_key AS key, count(*) AS n FROM calendar_rows GROUP BY 1
      UNION ALL SELECT snapshot_key, count(*) FROM listing_rows GROUP BY 1) GROUP BY key"""


def distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city texts over files of any kind."""
    return snap.distinct_cities(tables.calendar_rows(spark, root), tables.listing_rows(spark, root))


DISTINCT_CITIES_SQL = f"""
SELECT DISTINCT {key_city('snapshot_key')} AS city FROM calendar_rows
UNION SELECT DISTINCT {key_city('snapshot_key')} FROM listing_rows"""

SELECTED_CITY = "brenna"
SELECTED_KIND = "calendar"


def select_snapshots(spark: SparkSession, root: str, city: str = SELECTED_CITY, kind: str = SELECTED_KIND) -> DataFrame:
    """Distinct keys of one city and kind, matching the city exactly."""
    rows = tables.calendar_rows(spark, root) if kind == "calendar" else tables.listing_rows(spark, root)
    return snap.select_snapshots(rows, city, kind)


SELECT_SNAPSHOTS_SQL = f"""
SELECT DISTINCT snapshot_key AS key, {key_scrape_date('snapshot_key')} AS scrape_date FROM calendar_rows
WHERE {key_city('snapshot_key')} = 'brenna' AND suffix(snapshot_key, '_calendar.csv')"""


def latest_listing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each city's newest snapshot key of ``kind``: ``(city, scrape_date, key)``."""
    return snap.latest_snapshots(tables.listing_rows(spark, root), "listings")


LATEST_LISTING_SNAPSHOTS_SQL = f"""
SELECT city, max(scrape_date) AS scrape_date, arg_max(key, scrape_date) AS key FROM (
  SELECT DISTINCT {key_city('snapshot_key')} AS city, {key_scrape_date('snapshot_key')} AS scrape_date, snapshot_key AS key
  FROM listing_rows WHERE suffix(snapshot_key, '_listings.csv')) WHERE scrape_date IS NOT NULL GROUP BY city"""


def unmatched_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities in the keys that no dimension row names exactly, with file counts."""
    return snap.unmatched_cities(
        tables.calendar_rows(spark, root), tables.listing_rows(spark, root), tables.cities(spark, root)
    )


UNMATCHED_CITIES_SQL = f"""
SELECT city, CAST(sum(c) AS BIGINT) AS calendar_files, CAST(sum(l) AS BIGINT) AS listings_files FROM (
  SELECT {key_city('k')} AS city, 1 AS c, 0 AS l FROM (SELECT DISTINCT snapshot_key AS k FROM calendar_rows)
  UNION ALL SELECT {key_city('k')}, 0, 1 FROM (SELECT DISTINCT snapshot_key AS k FROM listing_rows))
WHERE city NOT IN (SELECT name FROM cities) GROUP BY city"""


def late_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Calendar files that landed more than ``min_delay_days`` after their scrape date."""
    return snap.late_snapshot_files(tables.calendar_rows(spark, root))


LATE_SNAPSHOT_FILES_SQL = f"""
SELECT key, {key_city('key')} AS city, {key_scrape_date('key')} AS scrape_date, landed,
       CAST(CAST(landed AS DATE) - {key_scrape_date('key')} AS INT) AS delay_days
FROM (SELECT snapshot_key AS key, min(loaded_at) AS landed FROM calendar_rows GROUP BY 1)
WHERE {key_scrape_date('key')} IS NOT NULL AND CAST(landed AS DATE) - {key_scrape_date('key')} > 30"""


def snapshot_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive calendar snapshots of each city."""
    return snap.snapshot_intervals(tables.calendar_rows(spark, root))


SNAPSHOT_INTERVALS_SQL = f"""
SELECT city, scrape_date, lag(scrape_date) OVER w AS prev_scrape,
       CAST(scrape_date - lag(scrape_date) OVER w AS INT) AS gap_days
FROM (SELECT DISTINCT {key_city('snapshot_key')} AS city, {key_scrape_date('snapshot_key')} AS scrape_date
      FROM calendar_rows WHERE suffix(snapshot_key, '_calendar.csv'))
WHERE scrape_date IS NOT NULL
WINDOW w AS (PARTITION BY city ORDER BY scrape_date)"""


# ---- history reports -----------------------------------------------------

def lead_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """History rows per city and lead-time band."""
    return summ.lead_time_histogram(_history(spark, root))


_BAND = """CASE WHEN lead_time = 999 THEN 'closed' WHEN lead_time < 0 THEN 'negative'
  WHEN lead_time <= 6 THEN '0-6' WHEN lead_time <= 13 THEN '7-13' WHEN lead_time <= 29 THEN '14-29'
  WHEN lead_time <= 59 THEN '30-59' WHEN lead_time <= 119 THEN '60-119' WHEN lead_time <= 364 THEN '120-364'
  ELSE '365+' END"""

LEAD_TIME_HISTOGRAM_SQL = f"WITH {LEAD_HISTORY} SELECT city, {_BAND} AS band, count(*) AS n FROM history GROUP BY ALL"


def lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank p50 and p90 of open leads per city, with their count."""
    return summ.lead_time_percentiles(_history(spark, root))


LEAD_TIME_PERCENTILES_SQL = f"""WITH {LEAD_HISTORY},
open_leads AS (SELECT city, lead_time, row_number() OVER (PARTITION BY city ORDER BY lead_time) AS r,
                      count(*) OVER (PARTITION BY city) AS n FROM history WHERE lead_time <> 999)
SELECT city, n, CAST(min(CASE WHEN r >= ceil(0.5 * n) THEN lead_time END) AS INT) AS p50,
       CAST(min(CASE WHEN r >= ceil(0.9 * n) THEN lead_time END) AS INT) AS p90
FROM open_leads GROUP BY city, n"""


def approx_lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """p50 and p90 of open leads per city from a mergeable quantile sketch."""
    return summ.approx_lead_time_percentiles(_history(spark, root))


def city_month_lead_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and stay month: listings, rows, closed rows, usable rows, mean usable lead."""
    return summ.city_month_lead_summary(_history(spark, root))


CITY_MONTH_LEAD_SUMMARY_SQL = f"""WITH {LEAD_HISTORY}
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month_start, count(DISTINCT listing_id) AS listings,
       count(*) AS rows, count(*) FILTER (WHERE lead_time = 999) AS closed,
       count(*) FILTER (WHERE lead_time <> 999 AND lead_time < 120) AS usable,
       avg(lead_time) FILTER (WHERE lead_time <> 999 AND lead_time < 120) AS avg_usable_lead
FROM history GROUP BY ALL"""


def lead_time_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Mean usable lead per city, year and month, against the same month a year before."""
    return summ.lead_time_yoy_change(_history(spark, root))


LEAD_TIME_YOY_CHANGE_SQL = f"""WITH {LEAD_HISTORY},
m AS (SELECT city, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(*) AS n,
             avg(lead_time) AS avg_lead_time FROM usable GROUP BY ALL)
SELECT a.city, a.year, a.month, a.n, a.avg_lead_time, b.avg_lead_time AS prev_avg,
       a.avg_lead_time - b.avg_lead_time AS change
FROM m a LEFT JOIN m b ON a.city = b.city AND a.month = b.month AND b.year = a.year - 1"""


def weekday_lead_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean usable lead per city and stay weekday (1 = Monday ... 7 = Sunday)."""
    return summ.weekday_lead_profile(_history(spark, root))


WEEKDAY_LEAD_PROFILE_SQL = f"""WITH {LEAD_HISTORY}
SELECT city, CAST(isodow(date) AS INT) AS weekday, count(*) AS n, avg(lead_time) AS avg_lead_time
FROM usable GROUP BY ALL"""


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per city: listings, rows, stay-date range and the snapshots that fed it."""
    return summ.history_coverage(_history(spark, root), _calendar(spark, root))


HISTORY_COVERAGE_SQL = f"""WITH {LEAD_HISTORY},
s AS (SELECT city, count(DISTINCT scrape_date) AS snapshots FROM normalized_calendar GROUP BY city)
SELECT h.city, count(DISTINCT listing_id) AS listings, count(*) AS rows, min(date) AS first_date,
       max(date) AS last_date, any_value(s.snapshots) AS snapshots
FROM history h JOIN s ON h.city = s.city GROUP BY h.city"""


def prior_year_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the lead 364 days earlier predicts this year's, per city."""
    return summ.prior_year_backtest(_history(spark, root))


PRIOR_YEAR_BACKTEST_SQL = f"""WITH {LEAD_HISTORY}
SELECT a.city, count(*) AS n, avg(abs(a.lead_time - b.lead_time)) AS mae, avg(a.lead_time - b.lead_time) AS bias,
       avg(CASE WHEN a.lead_time = b.lead_time THEN 1.0 ELSE 0.0 END) AS exact_share
FROM history a JOIN history b ON a.city = b.city AND a.listing_id = b.listing_id AND b.date = a.date - 364
WHERE a.lead_time <> 999 AND b.lead_time <> 999 GROUP BY a.city"""


# ---- snapshot-to-snapshot changes -----------------------------------------

def booking_events(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive snapshots where a stay date went from open to closed."""
    return tr.booking_events(_calendar(spark, root))


_STATES = f"""{NORMALIZED_CALENDAR},
states AS (SELECT city, listing_id, date, scrape_date, coalesce(bool_or(available = 't'), false) AS is_open,
                  min(price) AS price
           FROM normalized_calendar GROUP BY ALL),
pairs AS (SELECT *, lag(scrape_date) OVER w AS prev_scrape, lag(is_open) OVER w AS prev_open FROM states
          WINDOW w AS (PARTITION BY city, listing_id, date ORDER BY scrape_date))"""

BOOKING_EVENTS_SQL = f"""WITH {_STATES}
SELECT city, listing_id, date, prev_scrape AS open_scrape, scrape_date AS closed_scrape,
       CAST(date - prev_scrape AS INT) AS lead_upper FROM pairs WHERE prev_open AND NOT is_open"""


def reopened_dates(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive snapshots where a stay date went from closed to open."""
    return tr.reopened_dates(_calendar(spark, root))


REOPENED_DATES_SQL = f"""WITH {_STATES}
SELECT city, listing_id, date, prev_scrape AS closed_scrape, scrape_date AS open_scrape,
       CAST(date - scrape_date AS INT) AS days_before FROM pairs WHERE NOT prev_open AND is_open"""


def calendar_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price changes between consecutive snapshots that hold a price."""
    return tr.calendar_price_changes(_priced(spark, root))


CALENDAR_PRICE_CHANGES_SQL = f"""WITH {_STATES},
priced AS (SELECT *, lag(scrape_date) OVER w AS prev_s, lag(price) OVER w AS prev_price
           FROM states WHERE price IS NOT NULL
           WINDOW w AS (PARTITION BY city, listing_id, date ORDER BY scrape_date))
SELECT city, listing_id, date, scrape_date, prev_s AS prev_scrape, prev_price AS old_price, price AS new_price
FROM priced WHERE prev_price <> price"""


def latest_calendar_state(spark: SparkSession, root: str) -> DataFrame:
    """Each listing-date's state in the newest snapshot that shows it."""
    return tr.latest_calendar_state(_priced(spark, root))


LATEST_CALENDAR_STATE_SQL = f"""WITH {_STATES}
SELECT city, listing_id, date, scrape_date, is_open, price FROM (
  SELECT *, row_number() OVER (PARTITION BY city, listing_id, date ORDER BY scrape_date DESC) AS r FROM states)
WHERE r = 1"""


def price_by_lead_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean latest price per city and lead-time band of the history row."""
    return tr.price_by_lead_band(_priced(spark, root))


PRICE_BY_LEAD_BAND_SQL = f"""WITH {LEAD_HISTORY},
states AS (SELECT city, listing_id, date, scrape_date, min(price) AS price FROM normalized_calendar GROUP BY ALL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, listing_id, date ORDER BY scrape_date DESC) AS r
                          FROM states) WHERE r = 1)
SELECT h.city, {_BAND} AS band, count(*) AS n, count(l.price) AS priced, avg(CAST(l.price AS DOUBLE)) AS avg_price
FROM history h LEFT JOIN latest l USING (city, listing_id, date) GROUP BY ALL"""


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per city and weeks ahead of the stay, how often an open date is booked by the next snapshot."""
    return tr.booking_curve(_calendar(spark, root))


BOOKING_CURVE_SQL = f"""WITH {_STATES}
SELECT city, CAST(floor((date - prev_scrape) / 7) AS INT) AS weeks_ahead, count(*) AS open_pairs,
       count(*) FILTER (WHERE NOT is_open) AS booked,
       count(*) FILTER (WHERE NOT is_open) / count(*) AS booked_share
FROM pairs WHERE prev_open GROUP BY ALL"""


def occupancy_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and listing, how many of the next 30 stay dates were closed."""
    return tr.occupancy_by_snapshot(_calendar(spark, root))


OCCUPANCY_BY_SNAPSHOT_SQL = f"""WITH {NORMALIZED_CALENDAR},
d AS (SELECT city, scrape_date, listing_id, date, bool_or(available = 't') AS open_any,
             date - scrape_date BETWEEN 0 AND 29 AS inside FROM normalized_calendar GROUP BY ALL)
SELECT city, scrape_date, listing_id, CAST(count(*) FILTER (WHERE inside) AS INT) AS days_30,
       CAST(count(*) FILTER (WHERE inside AND NOT coalesce(open_any, false)) AS INT) AS closed_30
FROM d GROUP BY ALL"""


def calendar_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Listing calendars in a snapshot that are short, repeated or outside the window."""
    return tr.calendar_completeness(_calendar(spark, root))


CALENDAR_COMPLETENESS_SQL = f"""WITH {NORMALIZED_CALENDAR}
SELECT * FROM (
  SELECT city, scrape_date, listing_id, count(*) AS rows, count(DISTINCT date) AS dates,
         count(DISTINCT date) FILTER (WHERE date < scrape_date OR date > scrape_date + 364) AS out_of_window
  FROM normalized_calendar GROUP BY ALL)
WHERE dates < 365 OR rows > dates OR out_of_window > 0"""


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    """Listings that appear and disappear between consecutive snapshots of a city."""
    return tr.listing_churn(_calendar(spark, root))


LISTING_CHURN_SQL = f"""WITH {NORMALIZED_CALENDAR},
p AS (SELECT DISTINCT city, scrape_date, listing_id FROM normalized_calendar),
s AS (SELECT city, scrape_date, lag(scrape_date) OVER (PARTITION BY city ORDER BY scrape_date) AS prev
      FROM (SELECT DISTINCT city, scrape_date FROM p))
SELECT s.city, s.scrape_date,
  (SELECT count(*) FROM p WHERE p.city = s.city AND p.scrape_date = s.scrape_date) AS listings,
  (SELECT count(*) FROM p WHERE p.city = s.city AND p.scrape_date = s.scrape_date AND NOT EXISTS (
     SELECT 1 FROM p q WHERE q.city = s.city AND q.scrape_date = s.prev AND q.listing_id = p.listing_id)) AS new,
  (SELECT count(*) FROM p q WHERE q.city = s.city AND q.scrape_date = s.prev AND NOT EXISTS (
     SELECT 1 FROM p WHERE p.city = s.city AND p.scrape_date = s.scrape_date AND p.listing_id = q.listing_id)) AS gone
FROM s"""


def listing_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """First and last snapshot of each listing, how many show it and how many could."""
    return tr.listing_lifespans(_calendar(spark, root))


LISTING_LIFESPANS_SQL = f"""WITH {NORMALIZED_CALENDAR},
p AS (SELECT DISTINCT city, scrape_date, listing_id FROM normalized_calendar),
s AS (SELECT DISTINCT city, scrape_date FROM p),
l AS (SELECT city, listing_id, min(scrape_date) AS first_scrape, max(scrape_date) AS last_scrape,
             count(*) AS snapshots FROM p GROUP BY ALL)
SELECT l.*, (SELECT count(*) FROM s WHERE s.city = l.city AND s.scrape_date BETWEEN l.first_scrape AND l.last_scrape)
       AS city_snapshots FROM l"""


def approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per snapshot, beside the exact count."""
    return tr.approx_distinct_listings(_calendar(spark, root))


# ---- booking behaviour ----------------------------------------------------

def booking_lead_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many days ahead the stays of each city are booked, although snapshots only bound the day of a booking."""
    return demand.lead_distribution(demand.booking_lead_ranges(_calendar(spark, root)))


def booking_pace(spark: SparkSession, root: str) -> DataFrame:
    """How full each city is for its coming nights, beside the same weekday at the same time a year before."""
    return demand.booking_pace(_calendar(spark, root))


BOOKING_PACE_SQL = f"""WITH {NORMALIZED_CALENDAR},
states AS (SELECT city, scrape_date, date, listing_id, min(CASE WHEN available = 't' THEN 0 ELSE 1 END) AS closed
           FROM normalized_calendar WHERE date >= scrape_date GROUP BY city, scrape_date, date, listing_id),
shares AS (SELECT city, scrape_date, date, count(*) AS listings, avg(closed) AS closed_share FROM states GROUP BY ALL),
snaps AS (SELECT DISTINCT city, scrape_date FROM normalized_calendar),
prior AS (SELECT a.city, a.scrape_date, b.scrape_date AS prior_scrape FROM snaps a JOIN snaps b
          ON a.city = b.city AND abs(b.scrape_date - (a.scrape_date - 364)) <= 60
          QUALIFY row_number() OVER (PARTITION BY a.city, a.scrape_date
                                     ORDER BY abs(b.scrape_date - (a.scrape_date - 364)), b.scrape_date) = 1)
SELECT s.city, s.scrape_date, s.date, s.listings, s.closed_share, p.prior_scrape, b.closed_share AS prior_closed_share
FROM shares s LEFT JOIN prior p USING (city, scrape_date)
LEFT JOIN shares b ON b.city = s.city AND b.scrape_date = p.prior_scrape AND b.date = s.date - 364"""


def occupancy_breaks(spark: SparkSession, root: str) -> DataFrame:
    """When each city's occupancy shifted, as periods of steady occupancy."""
    return occupancy.occupancy_breaks(occupancy.occupancy_series(tr.occupancy_by_snapshot(_calendar(spark, root))))


def snapshot_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """How often each calendar snapshot contradicts those before and after it, to find faulty files worth withdrawing."""
    return tr.snapshot_contradictions(_calendar(spark, root))


SNAPSHOT_CONTRADICTIONS_SQL = f"""WITH {NORMALIZED_CALENDAR},
states AS (SELECT city, listing_id, date, scrape_date, bool_or(coalesce(available = 't', false)) AS is_open FROM normalized_calendar GROUP BY ALL),
sides AS (SELECT *, lag(is_open) OVER w AS earlier, lead(is_open) OVER w AS later FROM states
          WINDOW w AS (PARTITION BY city, listing_id, date ORDER BY scrape_date))
SELECT city, scrape_date, count(*) FILTER (WHERE earlier = later) AS compared,
       count(*) FILTER (WHERE earlier = later AND is_open <> earlier) AS contradicted
FROM sides GROUP BY ALL"""


def unbookable_open_nights(spark: SparkSession, root: str) -> DataFrame:
    """Nights shown as open that nobody can book, because the free gap is shorter than the minimum stay."""
    return tr.unbookable_open_nights(cal.normalize_calendar(tables.calendar_rows(spark, root), keep=("minimum_nights",)))


UNBOOKABLE_OPEN_NIGHTS_SQL = f"""WITH {NORMALIZED_CALENDAR},
nights AS (SELECT city, scrape_date, listing_id, date, bool_or(coalesce(available = 't', false)) AS is_open,
                  coalesce(min(n) FILTER (WHERE n >= 1), 1) AS min_stay
           FROM (SELECT *, {listing_id('minimum_nights')} AS n FROM normalized_calendar) GROUP BY ALL),
-- the first night from each one on that is taken: shown closed, or missing before the calendar's end
sides AS (SELECT *, max(date) OVER (PARTITION BY city, scrape_date, listing_id) AS last,
                 lead(date) OVER (PARTITION BY city, scrape_date, listing_id ORDER BY date) AS next FROM nights),
ends AS (SELECT *, min(CASE WHEN NOT is_open THEN date WHEN next > date + 1 THEN date + 1 END)
                   OVER (PARTITION BY city, scrape_date, listing_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS taken FROM sides)
SELECT city, scrape_date, listing_id, date, min_stay FROM ends e
WHERE is_open AND taken IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ends s WHERE s.city = e.city AND s.scrape_date = e.scrape_date AND s.listing_id = e.listing_id
  AND s.taken = e.taken AND s.is_open AND s.date <= e.date AND s.min_stay <= s.taken - s.date)"""
