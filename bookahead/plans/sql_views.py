"""Expected-result SQL for checking the jobs, written for DuckDB over the raw
tables registered as views under their table names.

Each fragment is a plain SQL text; the statements beside the jobs combine
them.  They state what a job returns independently of its Spark plan.
"""

# a stay or scrape date text as a date: four-digit year, one- or two-digit month and day
_YMD = (
    "CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
    "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
)


def ymd(x: str) -> str:
    return _YMD.format(x=x)


def listing_id(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def decimal_number(x: str, type_: str = "DOUBLE") -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({x} AS {type_}) END"
    )


def price(x: str) -> str:
    return decimal_number(f"regexp_replace({x}, '[$,]', '', 'g')", "DECIMAL(12,2)")


def key_city(k: str) -> str:
    return f"split_part({k}, '_', 1)"


def key_scrape_date(k: str) -> str:
    return ymd(f"split_part({k}, '_', 2)")


def key_kind(k: str) -> str:
    return (
        f"CASE WHEN suffix({k}, '_calendar.csv') THEN 'calendar' "
        f"WHEN suffix({k}, '_listings.csv') THEN 'listings' END"
    )


TAGGED_CALENDAR = f"""
tagged_calendar AS (
  SELECT snapshot_key, listing_id AS listing_id_text, date AS date_text, available, price AS price_text, minimum_nights, loaded_at,
         {key_city('snapshot_key')} AS city,
         {key_scrape_date('snapshot_key')} AS scrape_date,
         {listing_id('listing_id')} AS listing_id,
         {ymd('date')} AS date,
         {price('price')} AS price
  FROM calendar_rows
)"""

NORMALIZED_CALENDAR = f"""{TAGGED_CALENDAR},
normalized_calendar AS (
  SELECT city, scrape_date, listing_id, date, available, price, minimum_nights, loaded_at
  FROM tagged_calendar
  WHERE scrape_date IS NOT NULL AND listing_id IS NOT NULL AND date IS NOT NULL
)"""

LEAD_HISTORY = f"""{NORMALIZED_CALENDAR},
history AS (
  SELECT city, listing_id, date,
         CAST(min(CASE WHEN available = 't' THEN date - scrape_date ELSE 999 END) AS INT) AS lead_time
  FROM normalized_calendar GROUP BY city, listing_id, date
),
usable AS (SELECT * FROM history WHERE lead_time <> 999 AND lead_time < 120)"""
