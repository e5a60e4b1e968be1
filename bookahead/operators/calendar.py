"""From raw calendar rows to the lead-time history.

A calendar snapshot file lists, for every listing alive on its scrape date, the
stay dates ahead and whether each was open (``available`` exactly ``t``).  The
lead of an observation is ``stay date - scrape date`` when open, else the closed
marker 999; the history keeps, per city, listing and stay date, the smallest
lead over all snapshots: how close to the stay the date was last seen open.

All steps are narrow except the history's aggregation, which Spark runs as a
partial aggregate on each scan task, one shuffle and a final aggregate, so
repeated rows and snapshots collapse before they cross the network.  Its key
(city, listing, 16 stay dates) has no hot value even when one city holds a
large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.functions.keys import snapshot_city, snapshot_scrape_date
from bookahead.functions.parse import parse_listing_id, parse_price, parse_ymd

CLOSED = 999
USABLE_CUTOFF = 120

HISTORY_KEY = ["city", "listing_id", "date"]


def tag_calendar(raw: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Add the typed key, id and dates to raw rows without dropping any.

    Adds ``city``, ``scrape_date``, ``listing_id_value`` and ``date_value``;
    the raw text columns stay for the rejects report.
    """
    return raw.select(
        "*",
        snapshot_city(key_col).alias("city"),
        snapshot_scrape_date(key_col).alias("scrape_date"),
        parse_listing_id("listing_id").alias("listing_id_value"),
        parse_ymd("date").alias("date_value"),
    )


def counted_rows_condition() -> F.Column:
    return (
        F.col("scrape_date").isNotNull()
        & F.col("listing_id_value").isNotNull()
        & F.col("date_value").isNotNull()
    )


def _counted_rows(tagged: DataFrame, extra: list[F.Column]) -> DataFrame:
    """Keep counted rows with their typed columns, parsing each row once.

    A plain filter on the parsed values would be pushed below the projection
    and parse every row twice; generating zero or one row per input keeps the
    parse in one projection.
    """
    row = F.struct(
        "city", "scrape_date", F.col("listing_id_value").alias("listing_id"), F.col("date_value").alias("date"),
        "available", *extra,
    )
    return tagged.select(F.inline(F.when(counted_rows_condition(), F.array(row))))


def normalize_calendar(raw: DataFrame, key_col: str = "snapshot_key", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed calendar rows tagged with their file's city and scrape date.

    Rows whose key has no scrape date, or whose listing id or stay date do not
    parse, are left out (see :func:`calendar_rejects`); repeats are kept and
    ``available`` and the raw columns named in ``keep`` are carried unchanged.
    """
    tagged = tag_calendar(raw.select(key_col, "listing_id", "date", "available", *keep), key_col)
    return _counted_rows(tagged, [F.col(c) for c in keep])


def normalize_calendar_priced(raw: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """:func:`normalize_calendar` plus the nightly ``price`` as a decimal."""
    tagged = tag_calendar(raw.select(key_col, "listing_id", "date", "available", "price"), key_col)
    return _counted_rows(tagged, [parse_price("price").alias("price")])


def calendar_rejects(raw: DataFrame, key_col: str = "snapshot_key") -> DataFrame:
    """Raw rows the history cannot use, each with the first failing reason.

    ``bad_key`` (no scrape date in the key), ``bad_listing_id`` or ``bad_date``.
    Every raw row lands in exactly one of :func:`normalize_calendar` or here.
    """
    tagged = tag_calendar(raw.select(key_col, "listing_id", "date", "available"), key_col)
    reason = (
        F.when(F.col("scrape_date").isNull(), F.lit("bad_key"))
        .when(F.col("listing_id_value").isNull(), F.lit("bad_listing_id"))
        .when(F.col("date_value").isNull(), F.lit("bad_date"))
    )
    return (
        tagged.select(F.col(key_col).alias("snapshot_key"), "listing_id", "date", "available", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def lead_time_expr(closed: int = CLOSED) -> F.Column:
    """Days from scrape to stay when ``available`` is exactly ``t``, else ``closed``."""
    return F.when(
        F.col("available") == "t", F.datediff("date", "scrape_date")
    ).otherwise(F.lit(closed)).cast("int")


def observation_lead_times(calendar: DataFrame, closed: int = CLOSED) -> DataFrame:
    """Each typed observation with its lead; ``T``, `` t``, ``true`` and NULL are closed."""
    return calendar.select("city", "listing_id", "date", lead_time_expr(closed).alias("lead_time"))


def distinct_observations(observations: DataFrame) -> DataFrame:
    """Repeated observations removed; the history's minimum is unchanged by it."""
    return observations.dropDuplicates(["city", "listing_id", "date", "lead_time"])


def lead_time_history(observations: DataFrame) -> DataFrame:
    """Smallest lead per city, listing and stay date; 999 takes part in the minimum."""
    return observations.groupBy(*HISTORY_KEY).agg(F.min("lead_time").cast("int").alias("lead_time"))


# nights held in one number, a bit each
BLOCK_DAYS = 64


def block_of(date: F.Column | str) -> F.Column:
    """The number of the 64 days that a night is packed with."""
    return F.floor(F.unix_date(date) / BLOCK_DAYS).cast("int")


def packed_nights(calendar: DataFrame, *more: F.Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Which nights each snapshot shows open, and which closed, as bits of two numbers for every 64 days.

    A calendar file names the nights of a listing one by one, so a scan task turns
    up to 64 rows into one before anything is shuffled.  A night that
    repeated rows show both open and closed has both bits.  ``more`` are further aggregates of the rows,
    ``by`` further columns that tell packed rows apart.
    """
    day = F.unix_date("date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day.bitwiseAND(F.lit(BLOCK_DAYS - 1)))
    is_open = F.coalesce(F.col("available") == "t", F.lit(False))
    return calendar.groupBy("listing_id", "scrape_date", "city", block_of("date").alias("block"), *by).agg(
        F.bit_or(F.when(is_open, bit).otherwise(F.lit(0).cast("long"))).alias("open"),
        F.bit_or(F.when(~is_open, bit).otherwise(F.lit(0).cast("long"))).alias("closed"),
        F.count(F.lit(1)).alias("rows"),
        *more,
    )


def block_nights(first: F.Column, last: F.Column) -> F.Column:
    """The bits of a packed row's nights from day ``first`` through day ``last``."""
    start = F.col("block") * BLOCK_DAYS
    low, high = F.greatest(first - start, F.lit(0)), F.least(last - start, F.lit(BLOCK_DAYS - 1))
    every = F.lit(-1).cast("long")
    bits = F.call_function("shiftleft", every, low).bitwiseAND(F.call_function("shiftrightunsigned", every, F.lit(BLOCK_DAYS - 1) - high))
    return F.when(low <= high, bits).otherwise(F.lit(0).cast("long"))


def by_block(packed: DataFrame) -> DataFrame:
    """``packed`` with all snapshots of a listing's 64 days in one task.

    The number of tasks is the session's: adaptive execution would choose it by the
    packed size, but the nights are unpacked there.
    """
    tasks = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(tasks, "listing_id", "block", "city")


def unpack_nights(packed: DataFrame, bits: str) -> DataFrame:
    """A row with its ``date`` and ``bit`` for each night marked in column ``bits``."""
    every = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))).alias("bit"))
    return every.where(F.getbit(bits, F.col("bit")) == 1).withColumn(
        "date", F.date_from_unix_date(F.col("block") * BLOCK_DAYS + F.col("bit")))


# numbers of 64 bits in the sieve of `may_be_among`: 2 MB, however many ids there are
SIEVE_WORDS = 1 << 18


def may_be_among(value: F.Column, ids: DataFrame) -> F.Column:
    """True where ``value`` is in the only column of ``ids``, and false for most other values.

    Each id sets one of 16 million bits, chosen by its hash.  So rows can be passed over before
    they are worked on, also when there are too many ids to broadcast; an exact join has to follow.
    """
    place = lambda v: F.pmod(F.xxhash64(v), F.lit(64 * SIEVE_WORDS))
    word = lambda p: F.call_function("shiftright", p, F.lit(6)).cast("int")
    bit = lambda p: p.bitwiseAND(F.lit(63)).cast("int")
    marked = ids.select(place(F.col(ids.columns[0])).alias("place")).select(
        word(F.col("place")).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("place"))).alias("bits"))
    empty = ids.sparkSession.range(SIEVE_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = marked.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    sieve = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("all")).select(F.col("all.bits"))
    return F.getbit(F.get(sieve.scalar(), word(place(value))), bit(place(value))) == 1


# nights that one row of the history's aggregate holds
ROW_NIGHTS = 16


def history_from_rows(raw: DataFrame, key_col: str = "snapshot_key", closed: int = CLOSED,
                      only: DataFrame | None = None) -> DataFrame:
    """Raw calendar rows straight to the history.

    The smallest lead of a night comes from the newest snapshot that shows it
    open, or is ``closed`` if that is less and some row shows it closed.  A row of the
    aggregate holds this for 16 neighbouring nights, so far fewer rows are hashed and
    shuffled than there are nights.

    ``only`` (columns ``listing_id`` and optionally ``city`` and ``date``) restricts
    the history to those listings or nights.  Most calendar rows of other listings are passed over
    when they are read.  A small ``only`` is then broadcast and applied to the calendar rows; a large
    one meets the aggregated rows, so calendar rows are never shuffled for it.
    """
    if only is not None:
        raw = raw.where(may_be_among(parse_listing_id("listing_id"), only.select("listing_id")))
    first = lambda day: F.floor(F.unix_date(day) / ROW_NIGHTS).cast("int")
    is_open = F.coalesce(F.col("available") == "t", F.lit(False))
    rows = normalize_calendar(raw, key_col).select(
        "city", "listing_id", first("date").alias("nights"), F.pmod(F.unix_date("date"), F.lit(ROW_NIGHTS)).alias("night"),
        F.when(is_open, F.col("scrape_date")).alias("opened"))
    bit = F.call_function("shiftleft", F.lit(1), F.col("night"))
    packed = rows.groupBy("city", "listing_id", "nights").agg(
        F.bit_or(F.when(F.col("opened").isNull(), bit).otherwise(0)).alias("shut"),
        *[F.max(F.when(F.col("night") == i, F.col("opened"))).alias(f"opened{i}") for i in range(ROW_NIGHTS)])
    wanted = None if only is None else only.select(*[c for c in HISTORY_KEY if c in only.columns]).distinct()
    if wanted is not None:
        near = wanted.withColumn("nights", first("date")).drop("date").distinct() if "date" in wanted.columns else wanted
        packed = packed.join(near, near.columns, "left_semi")
    nights = packed.select(
        "city", "listing_id", "nights", "shut", F.posexplode(F.array(*[f"opened{i}" for i in range(ROW_NIGHTS)])).alias("night", "opened"))
    date = F.date_from_unix_date(F.col("nights") * ROW_NIGHTS + F.col("night"))
    lead = F.least(F.datediff(date, "opened"), F.when(F.getbit("shut", F.col("night")) == 1, F.lit(closed)))
    history = nights.select("city", "listing_id", date.alias("date"), lead.cast("int").alias("lead_time")).where("lead_time is not null")
    return history.join(wanted, wanted.columns, "left_semi") if wanted is not None and "date" in wanted.columns else history


def aggregate_nights(calendar: DataFrame, **values: tuple) -> DataFrame:
    """``calendar`` grouped by city, listing and stay date, each of ``values`` an aggregate and the number it takes.

    Like :func:`history_from_rows` it hashes and shuffles 16 neighbouring nights as one row.
    A night without any number in the first of ``values`` is left out.
    """
    day = F.unix_date("date")
    rows = calendar.select(
        "city", "listing_id", F.floor(day / ROW_NIGHTS).cast("int").alias("nights"), F.pmod(day, F.lit(ROW_NIGHTS)).alias("night"),
        *[value.alias(name) for name, (_, value) in values.items()])
    packed = rows.groupBy("city", "listing_id", "nights").agg(*[
        aggregate(F.when(F.col("night") == i, F.col(name))).alias(f"{name}{i}")
        for name, (aggregate, _) in values.items() for i in range(ROW_NIGHTS)])
    night = lambda i: F.struct(F.lit(i).alias("night"), *[F.col(f"{name}{i}").alias(name) for name in values])
    return packed.select("city", "listing_id", "nights", F.inline(F.array(*map(night, range(ROW_NIGHTS))))).where(
        F.col(next(iter(values))).isNotNull()).select(
        "city", "listing_id", F.date_from_unix_date(F.col("nights") * ROW_NIGHTS + F.col("night")).alias("date"), *values)


def usable_lead_times(history: DataFrame, cutoff: int = USABLE_CUTOFF, closed: int = CLOSED) -> DataFrame:
    """History rows that may enter an average: not closed and strictly below ``cutoff``."""
    return history.where((F.col("lead_time") != closed) & (F.col("lead_time") < cutoff))


def monthly_avg_lead_time(history: DataFrame, cutoff: int = USABLE_CUTOFF, closed: int = CLOSED) -> DataFrame:
    """Mean usable lead per listing and month of year, pooled over years and cities."""
    return (
        usable_lead_times(history, cutoff, closed)
        .groupBy("listing_id", F.month("date").alias("month"))
        .agg(F.avg("lead_time").alias("avg_lead_time"), F.count(F.lit(1)).alias("n"))
    )
