"""Jobs that answer the browser extension's listing lookups in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.functions.advice import average_sentence, lead_sentence
from bookahead.operators import calendar as cal
from bookahead.operators import requests as rq
from bookahead.plans.sql_views import LEAD_HISTORY, ymd
from bookahead.plans.workspace import work_dir
from bookahead.sources import tables
from bookahead.sources.parquet_store import read_stored, write_table

ANSWER_COLUMNS = ["request_id", "listing_id", "travel_date", "lead_time", "month_avg", "status", "response"]


def _requests(spark, root):
    return rq.listing_requests(tables.visits(spark, root))


def _history(spark, root):
    return cal.history_from_rows(tables.calendar_rows(spark, root))


def listing_requests(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root)


_URI = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"
_HOST = f"regexp_replace(regexp_replace(regexp_extract(url, '{_URI}', 4), '^.*@', ''), ':[0-9]*$', '')"
_PATH = f"regexp_extract(url, '{_URI}', 5)"
_LAST = f"regexp_extract({_PATH}, '[^/]*$', 0)"

LISTING_REQUESTS_SQL = f"""
SELECT DISTINCT request_id,
       CASE WHEN regexp_matches({_LAST}, '^[0-9]+$') THEN TRY_CAST({_LAST} AS BIGINT) END AS listing_id,
       {ymd('travel_date')} AS travel_date, requested_at
FROM visits WHERE lower({_HOST}) = 'www.stayhub.example' AND starts_with({_PATH}, '/rooms/')"""

_REQ_AND_HISTORY = f"""{LEAD_HISTORY},
req AS ({LISTING_REQUESTS_SQL}),
lookup AS (SELECT listing_id, date, min(lead_time) AS lead_time FROM history GROUP BY ALL),
monthly AS (SELECT listing_id, month(date) AS month, avg(lead_time) AS avg_lead FROM usable GROUP BY ALL),
answers AS (
  SELECT r.request_id, r.listing_id, r.travel_date, r.requested_at, CAST(l.lead_time AS INT) AS lead_time,
         CASE WHEN l.lead_time IS NOT NULL THEN CAST(trunc(m.avg_lead) AS INT) END AS month_avg
  FROM req r LEFT JOIN lookup l ON l.listing_id = r.listing_id AND l.date = r.travel_date - 364
             LEFT JOIN monthly m ON m.listing_id = r.listing_id AND m.month = month(r.travel_date)),
final AS (
  SELECT *, CASE WHEN lead_time IS NULL THEN 'no_history' WHEN lead_time = 999 THEN 'closed' ELSE 'ok' END AS status,
         CASE WHEN lead_time IS NULL THEN '' ELSE CAST(lead_time AS VARCHAR) || ',' || coalesce(CAST(month_avg AS VARCHAR), '') END AS response
  FROM answers)"""


def _history_for(spark, root, requests):
    """The history of the requested listings only (semi-joined before the aggregate)."""
    wanted = requests.where(F.col("listing_id").isNotNull()).select("listing_id")
    return cal.history_from_rows(tables.calendar_rows(spark, root), only=wanted)


def prior_year_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The minimum lead over all cities at the listing and ``travel_date - 364``."""
    req = _requests(spark, root)
    return rq.prior_year_lookup(req, _history_for(spark, root, req))


PRIOR_YEAR_LOOKUP_SQL = f"""WITH {_REQ_AND_HISTORY}
SELECT r.request_id, r.listing_id, r.travel_date, CAST(r.travel_date - 364 AS DATE) AS looked_date,
       CAST(l.lead_time AS INT) AS lead_time
FROM req r LEFT JOIN lookup l ON l.listing_id = r.listing_id AND l.date = r.travel_date - 364
WHERE r.listing_id IS NOT NULL AND r.travel_date IS NOT NULL"""


def answers_of(spark: SparkSession, root: str) -> DataFrame:
    """Answers with the request time kept (not stored)."""
    req = _requests(spark, root)
    return rq.answer_requests(req, _history_for(spark, root, req))


def answer_visits(spark: SparkSession, root: str) -> DataFrame:
    """Answer every listing-page request and store the answers table."""
    target = work_dir(spark, root, "answers")
    write_table(answers_of(spark, root).select(*ANSWER_COLUMNS), target)
    return read_stored(spark, target, ANSWER_COLUMNS)


ANSWER_VISITS_SQL = f"""WITH {_REQ_AND_HISTORY}
SELECT request_id, listing_id, travel_date, lead_time, month_avg, status, response FROM final"""


def advice_messages(spark: SparkSession, root: str) -> DataFrame:
    """The sentences that the reader of each answer sees: one for the travel date, one for the month."""
    return answers_of(spark, root).select(
        "request_id", "status", lead_sentence("status", "lead_time").alias("lead_text"),
        average_sentence("status", "month_avg").alias("avg_text"))


ADVICE_MESSAGES_SQL = f"""WITH {_REQ_AND_HISTORY}
SELECT request_id, status,
       CASE status WHEN 'no_history' THEN 'No historical data is available for this listing.'
                   WHEN 'closed' THEN 'Booking closed for selected date.'
                   ELSE 'Lead time for selected date is ' || lead_time || ' days.' END AS lead_text,
       CASE WHEN status <> 'no_history' THEN 'Average monthly lead time is ' || month_avg || ' days.' END AS avg_text
FROM final"""


def parse_answer_responses(spark: SparkSession, root: str) -> DataFrame:
    """Read response strings back into lead, average and advice kind."""
    return rq.parse_answer_responses(answers_of(spark, root))


PARSE_ANSWER_RESPONSES_SQL = f"""WITH {_REQ_AND_HISTORY}
SELECT request_id, lead_time, month_avg, status AS kind FROM final"""


def request_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Answered requests per request day by status."""
    return rq.request_status_daily(answers_of(spark, root))


REQUEST_STATUS_DAILY_SQL = f"""WITH {_REQ_AND_HISTORY}
SELECT CAST(requested_at AS DATE) AS day, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'closed') AS closed,
       count(*) FILTER (WHERE status = 'no_history') AS no_history, count(*) AS total
FROM final GROUP BY ALL"""


def unanswered_request_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request counted under its first failing check."""
    return rq.unanswered_request_reasons(tables.visits(spark, root), answers_of(spark, root))


UNANSWERED_REQUEST_REASONS_SQL = f"""WITH {_REQ_AND_HISTORY},
v AS (SELECT DISTINCT request_id, url FROM visits)
SELECT CASE WHEN coalesce(lower({_HOST}) <> 'www.stayhub.example', true) THEN 'other_host'
            WHEN NOT coalesce(starts_with({_PATH}, '/rooms/'), false) THEN 'not_listing_page'
            WHEN f.listing_id IS NULL THEN 'bad_listing_id'
            WHEN f.travel_date IS NULL THEN 'bad_travel_date'
            WHEN f.status = 'no_history' THEN 'no_history' ELSE 'answered' END AS reason, count(*) AS requests
FROM v LEFT JOIN final f USING (request_id) GROUP BY ALL"""


def top_requested_listings(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` listings asked about most (ties by smaller id), ranked from 1."""
    return rq.top_requested_listings(_requests(spark, root))


TOP_REQUESTED_LISTINGS_SQL = f"""WITH req AS ({LISTING_REQUESTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY requests DESC, listing_id) AS INT) AS rank, listing_id, requests
FROM (SELECT listing_id, count(DISTINCT request_id) AS requests FROM req WHERE listing_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""


def approx_top_requested_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings drawing at least ``share`` of the requests, from one frequent-items sketch."""
    return rq.approx_top_requested_listings(_requests(spark, root))


def answers_as_of_request(spark: SparkSession, root: str) -> DataFrame:
    """What each user was really told, from the files that had landed when they asked, and whether it would differ today."""
    return rq.answers_as_of_request(_requests(spark, root), cal.normalize_calendar(tables.calendar_rows(spark, root), keep=("loaded_at",)))


ANSWERS_AS_OF_REQUEST_SQL = f"""WITH {_REQ_AND_HISTORY},
known AS (SELECT request_id, city, c.date, min(CASE WHEN available = 't' THEN c.date - scrape_date ELSE 999 END) AS lead_time,
                 any_value(travel_date) AS travel_date
          FROM req r JOIN normalized_calendar c ON c.listing_id = r.listing_id AND c.loaded_at <= r.requested_at
               AND (c.date = r.travel_date - 364 OR month(c.date) = month(r.travel_date)) GROUP BY ALL),
told AS (SELECT request_id, CAST(min(lead_time) FILTER (WHERE date = travel_date - 364) AS INT) AS lead_time,
                CAST(trunc(avg(lead_time) FILTER (WHERE lead_time < 120 AND month(date) = month(travel_date))) AS INT) AS month_avg
         FROM known GROUP BY request_id),
then_ AS (SELECT request_id, t.lead_time, CASE WHEN t.lead_time IS NOT NULL THEN t.month_avg END AS month_avg,
                 CASE WHEN t.lead_time IS NULL THEN 'no_history' WHEN t.lead_time = 999 THEN 'closed' ELSE 'ok' END AS status
          FROM req LEFT JOIN told t USING (request_id))
SELECT t.*, (t.lead_time, t.month_avg, t.status) IS DISTINCT FROM (f.lead_time, f.month_avg, f.status) AS changed
FROM then_ t JOIN final f USING (request_id)"""
