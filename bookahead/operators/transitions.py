"""How listings and their stay dates change from one snapshot to the next.

A listing-date's *state* in a snapshot is open when any of its rows there has
``available`` exactly ``t``; its price is the smallest readable price there.
Comparisons of consecutive snapshots are windows partitioned by
(city, listing, stay date) over the per-snapshot states: such a partition
holds at most one row per snapshot, so no partition grows with a city's size.
Openness is shuffled as packed nights, a bit each, and unpacked where all
snapshots of a night meet; rows with a price are shuffled once, to the task of their night.
The newest states and prices are aggregated with 16 nights to a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from bookahead.functions.bands import lead_band
from bookahead.functions.parse import parse_nights
from bookahead.operators.calendar import (
    BLOCK_DAYS, CLOSED, aggregate_nights, block_nights, block_of, by_block, lead_time_expr, packed_nights, unpack_nights,
)

DATE_KEY = ["city", "listing_id", "date"]


def night_states(calendar: DataFrame) -> DataFrame:
    """:func:`snapshot_states` with the ``block`` that a night is packed in, by which rows are spread over the tasks."""
    packed = by_block(packed_nights(calendar)).withColumn("shown", F.col("open").bitwiseOR(F.col("closed")))
    return unpack_nights(packed, "shown").select(*DATE_KEY, "block", "scrape_date", (F.getbit("open", F.col("bit")) == 1).alias("is_open"))


def snapshot_states(calendar: DataFrame) -> DataFrame:
    """One row per (city, listing, stay date, scrape date): ``is_open``."""
    return night_states(calendar).drop("block")


def states_of_nights(packed: DataFrame, nights: DataFrame) -> DataFrame:
    """:func:`snapshot_states` of the given ``nights(listing_id, date)`` only, looked up in packed rows.

    No other night is unpacked.  A snapshot's packed rows may lie in several parts.
    """
    wanted = nights.select("listing_id", "date").distinct().withColumn("block", block_of("date"))
    bit = F.pmod(F.unix_date("date"), F.lit(BLOCK_DAYS))
    shown = packed.join(wanted, ["listing_id", "block"]).where(F.getbit(F.col("open").bitwiseOR(F.col("closed")), bit) == 1)
    return shown.groupBy(*DATE_KEY, "scrape_date").agg(F.max(F.getbit("open", bit) == 1).alias("is_open"))


def _by_night(calendar: DataFrame) -> DataFrame:
    """All rows of a night in one task, so that what follows needs no other shuffle."""
    return calendar.repartition("listing_id", "date", "city")


def through_snapshots(states: DataFrame) -> WindowSpec:
    """A night's snapshots in order; ids come first since they tell rows apart soonest when sorting."""
    return Window.partitionBy(*[c for c in ("listing_id", "date", "city", "block") if c in states.columns]).orderBy("scrape_date")


def _with_previous(states: DataFrame, cols: list[str]) -> DataFrame:
    w = through_snapshots(states)
    return states.select(
        "*", F.lag("scrape_date").over(w).alias("prev_scrape"), *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols]
    )


def booking_events(calendar: DataFrame) -> DataFrame:
    """Consecutive snapshots where a stay date went from open to closed.

    ``lead_upper`` bounds the booking lead: it happened less than that many
    days before the stay.
    """
    pairs = _with_previous(night_states(calendar), ["is_open"])
    return pairs.where(F.col("prev_is_open") & ~F.col("is_open")).select(
        *DATE_KEY,
        F.col("prev_scrape").alias("open_scrape"),
        F.col("scrape_date").alias("closed_scrape"),
        F.datediff("date", "prev_scrape").cast("int").alias("lead_upper"),
    )


def reopened_dates(calendar: DataFrame) -> DataFrame:
    """Consecutive snapshots where a stay date went from closed to open."""
    pairs = _with_previous(night_states(calendar), ["is_open"])
    return pairs.where(~F.col("prev_is_open") & F.col("is_open")).select(
        *DATE_KEY,
        F.col("prev_scrape").alias("closed_scrape"),
        F.col("scrape_date").alias("open_scrape"),
        F.datediff("date", "scrape_date").cast("int").alias("days_before"),
    )


def calendar_price_changes(priced_calendar: DataFrame) -> DataFrame:
    """Price changes between consecutive snapshots that hold a price."""
    priced = priced_calendar.where(F.col("price").isNotNull()).select(*DATE_KEY, "scrape_date", "price")
    states = _by_night(priced).groupBy(*DATE_KEY, "scrape_date").agg(F.min("price").alias("price"))
    pairs = _with_previous(states, ["price"])
    return pairs.where(F.col("prev_price") != F.col("price")).select(
        *DATE_KEY, "scrape_date", "prev_scrape",
        F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
    )


# more than twice the largest price in cents
_PRICES = 2 * 10**12


def _newest() -> dict:
    """The newest snapshot's openness and smallest price, each packed behind its day into one number.

    The maximum of a number is kept in place while rows are hashed; that of a
    structure would make Spark sort all rows first.
    """
    day = F.unix_date("scrape_date").cast("long")
    cents = (F.col("price") * 100).cast("long")
    return {
        "state": (F.max, day * 2 + F.coalesce((F.col("available") == "t").cast("long"), F.lit(0))),
        "cheapest": (F.max, day * _PRICES + (_PRICES // 2 - cents)),
    }


def _newest_price() -> F.Column:
    """The price packed by ``_newest``, if the newest snapshot has one."""
    rest = F.pmod("cheapest", F.lit(_PRICES))
    day, newest = F.col("cheapest") - rest, (F.col("state") - F.pmod("state", F.lit(2))) / 2
    return F.when(day == newest.cast("long") * _PRICES, ((_PRICES // 2 - rest).cast("decimal(14,0)") / 100).cast("decimal(12,2)"))


def latest_calendar_state(priced_calendar: DataFrame) -> DataFrame:
    """Each listing-date's state in the newest snapshot that shows it.

    Landing order plays no part: only the scrape date decides.  One grouped
    aggregate with partial aggregation, no window.
    """
    return aggregate_nights(priced_calendar, **_newest()).select(
        *DATE_KEY,
        F.date_from_unix_date(F.floor(F.col("state") / 2).cast("int")).alias("scrape_date"),
        (F.pmod("state", F.lit(2)) == 1).alias("is_open"),
        _newest_price().alias("price"),
    )


def price_by_lead_band(priced_calendar: DataFrame) -> DataFrame:
    """Mean latest price per city and lead-time band of the history row.

    The history lead and the latest price share the key (city, listing, stay
    date), so both come from one aggregate instead of a join.
    """
    per_date = aggregate_nights(priced_calendar, lead_time=(F.min, lead_time_expr(CLOSED)), **_newest()).select(
        "city", "lead_time", _newest_price().alias("price"))
    return per_date.groupBy("city", lead_band("lead_time").alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("priced"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def booking_curve(calendar: DataFrame) -> DataFrame:
    """Per city and weeks ahead of the stay, how often an open date is booked by the next snapshot.

    Every consecutive snapshot pair of a listing-date that starts open counts
    once under ``weeks_ahead = (date - open snapshot) // 7``
    (negative when the stay lies before the snapshot); ``booked`` counts the pairs whose later snapshot shows it closed.
    """
    pairs = _with_previous(night_states(calendar), ["is_open"]).where(F.col("prev_is_open"))
    weeks = F.floor(F.datediff("date", "prev_scrape") / 7).cast("int")
    return pairs.groupBy("city", weeks.alias("weeks_ahead")).agg(
        F.count(F.lit(1)).alias("open_pairs"),
        F.count(F.when(~F.col("is_open"), 1)).alias("booked"),
    ).withColumn("booked_share", F.col("booked") / F.col("open_pairs"))


def occupancy_by_snapshot(calendar: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per snapshot and listing, how many of the next 30 stay dates were closed.

    Nights are counted as bits, so repeated rows count once.
    """
    scraped = F.unix_date("scrape_date")
    inside = block_nights(scraped, scraped + F.lit(horizon_days - 1))
    shut = F.col("closed").bitwiseAND(F.bitwise_not("open"))
    return packed_nights(calendar).groupBy("city", "scrape_date", "listing_id").agg(
        F.sum(F.bit_count(F.col("open").bitwiseOR(F.col("closed")).bitwiseAND(inside))).cast("int").alias("days_30"),
        F.sum(F.bit_count(shut.bitwiseAND(inside))).cast("int").alias("closed_30"),
    )


def calendar_completeness(calendar: DataFrame, window_days: int = 365) -> DataFrame:
    """Listing calendars in a snapshot that are short, repeated or outside the window."""
    scraped, shown = F.unix_date("scrape_date"), F.col("open").bitwiseOR(F.col("closed"))
    outside = F.bitwise_not(block_nights(scraped, scraped + F.lit(window_days - 1)))
    agg = packed_nights(calendar).groupBy("city", "scrape_date", "listing_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.bit_count(shown)).alias("dates"),
        F.sum(F.bit_count(shown.bitwiseAND(outside))).alias("out_of_window"),
    )
    return agg.where(
        (F.col("dates") < window_days) | (F.col("rows") > F.col("dates")) | (F.col("out_of_window") > 0)
    )


def _presence(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (city, scrape_date, listing_id) with the snapshot's index in its city,
    and the (city, scrape_date, idx) table of the city's snapshots.

    The index window runs over one row per snapshot, so a city's partition is
    as small as its snapshot count.
    """
    snaps = city_snapshots_from(calendar)
    w = Window.partitionBy("city").orderBy("scrape_date")
    indexed = snaps.withColumn("idx", F.row_number().over(w))
    present = calendar.select("city", "scrape_date", "listing_id").distinct()
    return present.join(indexed, ["city", "scrape_date"]), indexed


def city_snapshots_from(calendar: DataFrame) -> DataFrame:
    """Distinct (city, scrape_date) among typed calendar rows."""
    return calendar.select("city", "scrape_date").distinct()


def listing_churn(calendar: DataFrame) -> DataFrame:
    """Listings that appear and disappear between consecutive snapshots of a city.

    Each listing's presences are ordered by the snapshot index; a gap before a
    presence makes it new, a gap after it makes the listing gone at the next
    snapshot.  The window is per (city, listing), bounded by the snapshot count.
    """
    present, indexed = _presence(calendar)
    w = Window.partitionBy("city", "listing_id").orderBy("idx")
    marked = present.select(
        "city", "listing_id", "idx",
        F.lag("idx").over(w).alias("prev_idx"),
        F.lead("idx").over(w).alias("next_idx"),
    )
    new_gone = marked.select(
        "city", "idx",
        F.when(F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("idx") - 1), 1).otherwise(0).alias("new"),
        F.lit(0).alias("gone"), F.lit(1).alias("listings"),
    ).unionByName(
        marked.where(F.col("next_idx").isNull() | (F.col("next_idx") != F.col("idx") + 1)).select(
            "city", (F.col("idx") + 1).alias("idx"), F.lit(0).alias("new"), F.lit(1).alias("gone"), F.lit(0).alias("listings")
        )
    )
    counts = new_gone.groupBy("city", "idx").agg(
        F.sum("listings").cast("bigint").alias("listings"),
        F.sum("new").cast("bigint").alias("new"),
        F.sum("gone").cast("bigint").alias("gone"),
    )
    return indexed.join(counts, ["city", "idx"]).select("city", "scrape_date", "listings", "new", "gone")


def listing_lifespans(calendar: DataFrame) -> DataFrame:
    """First and last snapshot of each listing, how many show it and how many could."""
    present, _ = _presence(calendar)
    return present.groupBy("city", "listing_id").agg(
        F.min("scrape_date").alias("first_scrape"),
        F.max("scrape_date").alias("last_scrape"),
        F.count(F.lit(1)).alias("snapshots"),
        (F.max("idx") - F.min("idx") + 1).cast("bigint").alias("city_snapshots"),
    )


def snapshot_contradictions(calendar: DataFrame) -> DataFrame:
    """Per snapshot the nights whose nearest states before and after agree, and how many of them it shows otherwise."""
    states = night_states(calendar)
    through = through_snapshots(states)
    sides = states.select(
        "city", "scrape_date", "is_open", F.lag("is_open").over(through).alias("earlier"), F.lead("is_open").over(through).alias("later"))
    agree = F.col("earlier") == F.col("later")
    return sides.groupBy("city", "scrape_date").agg(
        F.count_if(agree).alias("compared"), F.count_if(agree & (F.col("is_open") != F.col("earlier"))).alias("contradicted"))


# longer than any gap in a calendar; keeps sums of days and stays within 64 bits
_ENDLESS = 10**9


def unbookable_open_nights(calendar: DataFrame) -> DataFrame:
    """Open nights that no permitted stay includes, with each night's own minimum stay.

    ``calendar`` carries the raw ``minimum_nights``.  A stay is permitted when all
    its nights are open and it is as long as its first night asks.  A night is
    out of reach when every stay that starts at it or before it, in the same
    stretch of open nights, would run past the stretch's end.  A stretch that
    lasts to the end of the listing's calendar may go on beyond it, so all its nights can be
    booked.  Windows hold one listing's calendar in one snapshot.
    """
    listing = ["listing_id", "scrape_date", "city"]
    # one shuffle brings a calendar together for the aggregate and all windows
    nights = calendar.repartition(*listing).groupBy(*listing, "date").agg(
        F.coalesce(F.max(F.col("available") == "t"), F.lit(False)).alias("is_open"),
        F.coalesce(F.min(parse_nights("minimum_nights")), F.lit(1)).alias("min_stay"),
    ).select("*", F.unix_date("date").alias("day"))
    # windows in the order of days share one sort
    by_day = Window.partitionBy(*listing).orderBy("day")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opened = nights.select("*", F.max("day").over(whole).alias("last")).where("is_open")
    # neighbouring days keep the same distance from their rank
    stretches = opened.select("*", (F.col("day") - F.row_number().over(by_day)).alias("stretch"))
    stretch = Window.partitionBy(*listing, "stretch")
    earliest_leave = F.min(F.col("day") + F.least("min_stay", F.lit(_ENDLESS))).over(stretch.orderBy("day"))
    return stretches.select("*", earliest_leave.alias("leave")).select("*", F.max("day").over(stretch).alias("end")).where(
        "end < last and leave > end + 1").select("city", "scrape_date", "listing_id", "date", "min_stay")


def approx_distinct_listings(calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per snapshot, beside the exact count."""
    return calendar.groupBy("city", "scrape_date").agg(
        F.approx_count_distinct("listing_id", rsd).alias("listings"),
        F.count_distinct("listing_id").alias("exact"),
    )


__all__ = [
    "approx_distinct_listings", "booking_events", "calendar_completeness", "calendar_price_changes",
    "city_snapshots_from", "latest_calendar_state", "listing_churn", "listing_lifespans",
    "occupancy_by_snapshot", "price_by_lead_band", "reopened_dates", "snapshot_contradictions", "snapshot_states",
    "unbookable_open_nights",
]
