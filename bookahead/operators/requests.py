"""Listing lookups: browser requests in, prior-year lead-time advice out.

A request names a listing page and a travel date.  The answer is the
listing's lead time exactly 364 days before the travel date (the same
weekday), over all cities, together with the listing's mean usable lead time
in the travel date's month pooled over all years; ``"<lead>,<avg>"`` or ``""``
when the lookup finds nothing.

Only the requested listings matter, so the history is semi-joined with the
requested listing ids before anything is aggregated; Catalyst pushes that
semi-join below the history's aggregate, and adaptive execution broadcasts
the id set when it is small and shuffles it otherwise.  A listing drawing a
large share of the requests is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookahead.functions.advice import booking_status, format_response, parse_response, truncate_average
from bookahead.functions.parse import month_of_year, parse_ymd, prior_year_date
from bookahead.functions.urls import is_listing_page, listing_id_from_url, url_host, url_path
from bookahead.operators.calendar import CLOSED, HISTORY_KEY, USABLE_CUTOFF, by_block, packed_nights, unpack_nights, usable_lead_times

SITE_HOST = "www.stayhub.example"
LISTING_PREFIX = "/rooms/"
PRIOR_YEAR_DAYS = 364


def distinct_requests(visits: DataFrame) -> DataFrame:
    """One row per request id.

    A logged copy is identical to its original, so whole-row de-duplication
    (a hash aggregate on the row) gives one row per id.
    """
    return visits.dropDuplicates()


def listing_requests(visits: DataFrame, host: str = SITE_HOST, prefix: str = LISTING_PREFIX) -> DataFrame:
    """Requests made on the site's listing pages, as (listing id, travel date)."""
    kept = visits.where(is_listing_page("url", host, prefix))
    return distinct_requests(kept).select(
        "request_id",
        listing_id_from_url("url").alias("listing_id"),
        parse_ymd("travel_date").alias("travel_date"),
        "requested_at",
    )


def prior_year_lookup(requests: DataFrame, history: DataFrame, offset_days: int = PRIOR_YEAR_DAYS) -> DataFrame:
    """The minimum lead over all cities at the listing and ``travel_date - 364``.

    Only requests with a listing id and a travel date; NULL lead when nothing
    was recorded.  No nearby date is tried.
    """
    req = requests.where(F.col("listing_id").isNotNull() & F.col("travel_date").isNotNull()).select(
        "request_id", "listing_id", "travel_date", prior_year_date("travel_date", offset_days).alias("looked_date")
    )
    wanted = req.select("listing_id").distinct()
    lookup = (
        history.join(wanted, "listing_id", "left_semi")
        .groupBy("listing_id", F.col("date").alias("looked_date"))
        .agg(F.min("lead_time").alias("lead_time"))
    )
    return req.join(lookup, ["listing_id", "looked_date"], "left").select(
        "request_id", "listing_id", "travel_date", "looked_date", F.col("lead_time").cast("int")
    )


def answer_requests(requests: DataFrame, history: DataFrame, offset_days: int = PRIOR_YEAR_DAYS) -> DataFrame:
    """Answer every request: prior-year lead, the travel month's average, status and response.

    A request with no listing id or travel date, or whose lookup finds
    nothing, is ``no_history`` with an empty response; the average is only
    given with a hit.
    """
    req = requests.select(
        "request_id", "listing_id", "travel_date", *[c for c in ["requested_at"] if c in requests.columns],
        prior_year_date("travel_date", offset_days).alias("looked_date"),
        month_of_year("travel_date").alias("month"),
    )
    wanted = req.where(F.col("listing_id").isNotNull()).select("listing_id").distinct()
    h = history.join(wanted, "listing_id", "left_semi")
    lookup = h.groupBy("listing_id", F.col("date").alias("looked_date")).agg(F.min("lead_time").alias("lead_time"))
    monthly = usable_lead_times(h).groupBy("listing_id", F.month("date").alias("month")).agg(
        F.avg("lead_time").alias("avg_lead")
    )
    joined = req.join(lookup, ["listing_id", "looked_date"], "left").join(monthly, ["listing_id", "month"], "left")
    month_avg = F.when(F.col("lead_time").isNotNull(), truncate_average("avg_lead"))
    return joined.select(
        "request_id", "listing_id", "travel_date",
        *[c for c in ["requested_at"] if c in requests.columns],
        F.col("lead_time").cast("int").alias("lead_time"),
        month_avg.alias("month_avg"),
    ).select(
        "*",
        booking_status("lead_time").alias("status"),
        format_response("lead_time", "month_avg").alias("response"),
    )


def answers_as_of_request(requests: DataFrame, calendar: DataFrame, offset_days: int = PRIOR_YEAR_DAYS) -> DataFrame:
    """What each request was answered from the files that had landed by then, and whether today's answer differs.

    ``calendar`` carries ``loaded_at``.  A night's lead only falls as files land,
    so the history of all times is kept as the steps by which leads fell: per
    listing and night for the lookup, and per listing and month as changes of
    the average's sum and count.  A request meets one row of each, whose list
    has at most one entry for each landing, and adds up the entries of its time.
    Nights are shuffled packed and unpacked where all files of a listing's days meet.
    """
    req = requests.select(
        "request_id", "listing_id", "requested_at", prior_year_date("travel_date", offset_days).alias("looked_date"),
        month_of_year("travel_date").alias("month"))
    wanted = req.where(F.col("listing_id").isNotNull()).select("listing_id").distinct()
    packed = by_block(packed_nights(calendar, by=("loaded_at",)).join(wanted, "listing_id", "left_semi"))
    shown = lambda state: F.getbit(state, F.col("bit")) == 1
    lead = F.least(F.when(shown("open"), F.datediff("date", "scrape_date")), F.when(shown("closed"), F.lit(CLOSED)))
    night = [*HISTORY_KEY, "block"]
    landed = unpack_nights(packed.withColumn("shown", F.col("open").bitwiseOR(F.col("closed"))), "shown").groupBy(
        *night, "loaded_at").agg(F.min(lead).alias("lead"))
    so_far = Window.partitionBy(*night).orderBy(F.asc_nulls_last("loaded_at"))
    falls = landed.select(*night, "loaded_at", F.min("lead").over(so_far).alias("lead")).select(
        "*", F.lag("lead").over(so_far).alias("was")).where("was is null or lead < was")

    lookup = falls.groupBy("listing_id", F.col("date").alias("looked_date")).agg(F.collect_list(F.struct("loaded_at", "lead")).alias("leads"))
    usable = lambda c: F.when((F.col(c) != CLOSED) & (F.col(c) < USABLE_CUTOFF), F.col(c))
    change = lambda f: (f(usable("lead")) - f(usable("was"))).cast("long")
    monthly = falls.groupBy("listing_id", month_of_year("date").alias("month"), "loaded_at").agg(
        F.sum(change(lambda c: F.coalesce(c, F.lit(0)))).alias("days"), F.sum(change(lambda c: c.isNotNull().cast("int"))).alias("nights"),
    ).groupBy("listing_id", "month").agg(F.collect_list(F.struct("loaded_at", "days", "nights")).alias("months"))

    def answer(known) -> tuple[Column, Column]:
        months = known("months")
        total = lambda name: F.aggregate(F.transform(months, lambda s: s[name]), F.lit(0).cast("long"), lambda a, b: a + b)
        lead = F.array_min(F.transform(known("leads"), lambda s: s["lead"]))
        return lead, F.when(lead.isNotNull(), truncate_average(F.try_divide(total("days"), total("nights"))))

    lead, average = answer(lambda steps: F.filter(steps, lambda s: s["loaded_at"] <= F.col("requested_at")))
    lead_today, average_today = answer(F.col)
    joined = req.join(lookup, ["listing_id", "looked_date"], "left").join(monthly, ["listing_id", "month"], "left")
    return joined.select(
        "request_id", lead.alias("lead_time"), average.alias("month_avg"), booking_status(lead).alias("status"),
        # the status follows from the lead
        (~(lead.eqNullSafe(lead_today) & average.eqNullSafe(average_today))).alias("changed"))


def counted_snapshots(landings: DataFrame) -> DataFrame:
    """Snapshots ``(city, scrape_date, landed)`` without those that a later one of their city had overtaken when they landed."""
    by_then = Window.partitionBy("city").orderBy("landed")
    return landings.select("*", F.max("scrape_date").over(by_then).alias("newest")).where("scrape_date = newest").drop("newest")


def reopening_alerts(requests: DataFrame, states: DataFrame, landings: DataFrame) -> DataFrame:
    """A row each time a requested night reopens between the request and the travel date.

    ``states`` are nights by snapshot, ``landings`` the snapshots that count
    with the time each landed, which is when users can be told.
    """
    through = Window.partitionBy(*HISTORY_KEY).orderBy("scrape_date")
    steps = states.join(landings, ["city", "scrape_date"]).select(
        "city", "listing_id", F.col("date").alias("travel_date"), F.col("landed").alias("reopened_at"),
        (F.col("is_open") & ~F.lag("is_open").over(through)).alias("reopened")).where("reopened")
    return requests.join(steps, ["listing_id", "travel_date"]).where(
        (F.col("reopened_at") > F.col("requested_at")) & (F.col("reopened_at") < F.col("travel_date").cast("timestamp_ntz"))
    ).select("request_id", "city", "listing_id", "travel_date", "reopened_at")


def requests_then_booked(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Per request and city, whether the night was open when the user asked and taken afterwards.

    ``open_scrape`` is the newest snapshot up to the day of the request, if it
    shows the night open; ``closed_scrape`` the first one after that day and up to
    the stay that shows it taken.  Either is null otherwise.
    """
    asked = requests.select("request_id", "listing_id", "travel_date", F.to_date("requested_at").alias("asked"))
    seen = asked.join(states.withColumnRenamed("date", "travel_date"), ["listing_id", "travel_date"])
    before = F.max(F.when(F.col("scrape_date") <= F.col("asked"), F.struct("scrape_date", "is_open")))
    after = F.min(F.when((F.col("scrape_date") > F.col("asked")) & (F.col("scrape_date") <= F.col("travel_date")) & ~F.col("is_open"), F.col("scrape_date")))
    found = seen.groupBy("request_id", "city", "listing_id", "travel_date").agg(before.alias("before"), after.alias("closed_scrape"))
    return found.select(
        "request_id", "city", "listing_id", "travel_date", F.when(F.col("before.is_open"), F.col("before.scrape_date")).alias("open_scrape"), "closed_scrape")


def parse_answer_responses(answers: DataFrame) -> DataFrame:
    """Read response strings back into lead, average and advice kind."""
    lead, avg = parse_response("response")
    return answers.select("request_id", lead.alias("lead_time"), avg.alias("month_avg")).select(
        "*", booking_status("lead_time").alias("kind")
    )


def request_status_daily(answers: DataFrame) -> DataFrame:
    """Answered requests per request day by status."""
    day = F.to_date("requested_at").alias("day")
    return answers.groupBy(day).agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "closed", 1)).alias("closed"),
        F.count(F.when(F.col("status") == "no_history", 1)).alias("no_history"),
        F.count(F.lit(1)).alias("total"),
    )


def unanswered_request_reasons(visits: DataFrame, answers: DataFrame, host: str = SITE_HOST,
                               prefix: str = LISTING_PREFIX) -> DataFrame:
    """Every distinct request counted under its first failing check."""
    req = distinct_requests(visits).select("request_id", "url")
    status = answers.select("request_id", "listing_id", "travel_date", "status")
    j = req.join(status, "request_id", "left")
    reason = (
        F.when(F.coalesce(F.lower(url_host("url")) != host.lower(), F.lit(True)), F.lit("other_host"))
        .when(~F.coalesce(url_path("url").startswith(prefix), F.lit(False)), F.lit("not_listing_page"))
        .when(F.col("listing_id").isNull(), F.lit("bad_listing_id"))
        .when(F.col("travel_date").isNull(), F.lit("bad_travel_date"))
        .when(F.col("status") == "no_history", F.lit("no_history"))
        .otherwise(F.lit("answered"))
    )
    return j.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("requests"))


def top_requested_listings(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` listings asked about most (ties by smaller id), ranked from 1.

    ``orderBy(...).limit(n)`` plans as a per-task top-n with one small merge,
    not a global sort.
    """
    counts = requests.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count_distinct("request_id").alias("requests")
    )
    top = counts.orderBy(F.desc("requests"), F.asc("listing_id")).limit(n)
    # at most n rows remain, so ranking them in one small array is bounded
    ranked = top.select(F.struct((-F.col("requests")).alias("neg"), "listing_id", "requests").alias("s")).agg(
        F.array_sort(F.collect_list("s")).alias("all")
    )
    return ranked.select(F.posexplode("all").alias("pos", "s")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), "s.listing_id", "s.requests"
    )


def approx_top_requested_listings(requests: DataFrame, share: float = 0.01, max_tracked: int = 10000) -> DataFrame:
    """Listings drawing at least ``share`` of the requests, from one frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_tracked`` counters per task and
    merges them, so memory does not grow with the number of listings; with
    10,000 counters a count is off by well under 0.1 % of all requests.
    """
    req = requests.where(F.col("listing_id").isNotNull())
    k = int(2 / share)
    sketch = req.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(listing_id, {k}, {max_tracked})").alias("top"),
    )
    return sketch.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("listing_id"), F.col("t.count").alias("requests"), "total"
    ).where(F.col("requests") >= F.col("total") * F.lit(share * 0.95))
