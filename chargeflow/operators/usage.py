"""How charging sessions used the stations, and what they would have paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions.tariff import gain_pct
from chargeflow.functions.timeparts import utc_date, utc_hour
from chargeflow.operators.ingest import site_zones

OVERLOADED, UNDERUTILIZED = 0.80, 0.30
# Offsets from UTC are whole quarters of an hour, so a quarter lies in one local hour.
QUARTER, DAY = 900, 86_400


def session_repricing(sessions: DataFrame, quote: DataFrame, flat: float = config.DEFAULTS.base_price) -> DataFrame:
    """Per site and local month, what sessions earn at their slot's quoted price and at the flat price.

    ``sessions`` come from ``in_local_time`` and ``quote`` prices local slots. Exports of one session count once: the
    latest disconnection, then the most energy, then the latest connection. Sessions without a slot pay the flat price.
    """
    latest = F.max(F.struct("disconnect_ts", "kwh", "connect_ts", "local_ts", "hour_of_day", "day_of_week"))
    once = sessions.filter(F.col("connect_ts").isNotNull()).groupBy("site_id", "session_id").agg(latest.alias("s"))
    prices = quote.select("site_id", "hour_of_day", "day_of_week", "price", F.lit(True).alias("_slot"))
    paid = once.select("site_id", "s.*").join(prices, ["site_id", "hour_of_day", "day_of_week"], "left")
    return paid.groupBy("site_id", F.trunc(utc_date(F.col("local_ts")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_slot").isNull()).alias("unpriced_sessions"),
        F.sum("kwh").alias("kwh"),
        F.sum(flat * F.col("kwh")).alias("revenue_flat"),
        F.sum(F.coalesce("price", F.lit(flat)) * F.col("kwh")).alias("revenue_dynamic"),
    ).withColumn("gain_pct", F.when(F.col("revenue_flat") > 0, gain_pct(F.col("revenue_dynamic"), F.col("revenue_flat")))
                 .otherwise(0.0))


def station_label() -> F.Column:
    """One spelling for labels that differ in case, surrounding white space or kind of hyphen."""
    return F.translate(F.regexp_replace(F.upper("station_id"), r"(?U)^\s+|\s+$", ""), "‐", "-")


def _by_local_hour(spans: DataFrame, sites: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Hours that the spans [start, stop) (epoch seconds) of each key spend in each local hour of day.

    A span is taken day by day. A whole day without a change of the clock gives an hour to each hour of day; only the
    other days are taken by quarters of an hour. So a date far in the future costs days, not quarters.
    """
    local = lambda second: F.from_utc_timestamp(F.timestamp_seconds(second), F.coalesce("zone", F.lit("UTC")))
    offset = lambda second: F.unix_seconds(local(second)) - second
    days = spans.join(site_zones(sites), "site_id", "left").withColumn(
        "_day", F.explode(F.sequence(F.floor(F.col("start") / DAY), F.ceil(F.col("stop") / DAY) - 1)))
    first, last = F.col("_day") * DAY, (F.col("_day") + 1) * DAY
    days = days.withColumns({"start": F.greatest("start", first), "stop": F.least("stop", last)}).withColumn(
        "_whole", (F.col("stop") - F.col("start") == DAY) & (offset(first) == offset(last)))
    whole = days.filter("_whole").groupBy(*keys).agg(F.count(F.lit(1)).alias("_days")).select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"), (F.col("_days") * 3600.0).alias("_seconds"))
    quarters = days.filter("NOT _whole").withColumn("_quarter", F.explode(F.sequence(
        F.floor(F.col("start") / QUARTER), F.ceil(F.col("stop") / QUARTER) - 1)))
    begin = F.col("_quarter") * QUARTER
    parts = quarters.select(*keys, utc_hour(local(begin)).alias("hour_of_day"),
                            (F.least("stop", begin + QUARTER) - F.greatest("start", begin)).alias("_seconds"))
    return whole.unionByName(parts).groupBy(*keys, "hour_of_day").agg((F.sum("_seconds") / 3600).alias(name))


def station_utilization(sessions: DataFrame, sites: DataFrame) -> DataFrame:
    """Charging time over available time per station and local hour of day, with a status.

    Spellings of a label that differ in case, surrounding white space or kind of hyphen are one station. Overlapping
    sessions and repeated exports count once. A site is available from its first connection to its last disconnection.
    """
    used = sessions.filter(F.col("disconnect_ts") > F.col("connect_ts")).select(
        "site_id", station_label().alias("station_id"),
        (F.unix_micros("connect_ts") / 1e6).alias("start"), (F.unix_micros("disconnect_ts") / 1e6).alias("stop"),
    ).groupBy("site_id", "station_id", "start").agg(F.max("stop").alias("stop"))
    # Sessions that overlap or touch the ones before them belong to the same span of charging.
    station = Window.partitionBy("site_id", "station_id").orderBy("start")
    before = F.max("stop").over(station.rowsBetween(Window.unboundedPreceding, -1))
    opened = used.withColumn("_new", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
    spans = opened.withColumn("_span", F.sum("_new").over(station)).groupBy("site_id", "station_id", "_span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"))
    periods = used.groupBy("site_id").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))

    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    every = spans.select("site_id", "station_id").distinct().select("site_id", "station_id", hours)
    charging = _by_local_hour(spans, sites, ["site_id", "station_id"], "charging_hours")
    available = _by_local_hour(periods, sites, ["site_id"], "available_hours")
    u = F.col("utilization")
    return (
        every.join(charging, ["site_id", "station_id", "hour_of_day"], "left")
        .join(available, ["site_id", "hour_of_day"], "left")
        .na.fill(0.0, ["charging_hours", "available_hours"])
        .withColumn("utilization", F.try_divide("charging_hours", "available_hours"))
        .withColumn("status", F.when(u > OVERLOADED, "overloaded").when(u < UNDERUTILIZED, "underutilized")
                    .when(u.isNotNull(), "normal"))
        .select("site_id", "station_id", "hour_of_day", "charging_hours", "available_hours", "utilization", "status")
    )


def station_profiles(sessions: DataFrame) -> DataFrame:
    """Per station its number of ``sessions`` (from ``in_local_time``) and ``counts``: those that connect in each hour of day on
    weekdays, then in each on weekends."""
    hours = sessions.filter(F.col("connect_ts").isNotNull()).groupBy(
        "site_id", station_label().alias("station_id"), (F.col("is_weekend") * 24 + F.col("hour_of_day")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = F.map_from_entries(F.collect_list(F.struct("hour", "n")))  # 48 entries at most
    return hours.groupBy("site_id", "station_id").agg(F.sum("n").alias("sessions"), counts.alias("_n")).select(
        "site_id", "station_id", "sessions",
        F.expr("transform(sequence(0, 47), h -> coalesce(try_element_at(_n, h), 0L))").alias("counts"))


def _distance(shares: list[float]) -> F.Column:
    """Euclidean distance of a station's shares of sessions from ``shares``."""
    squares = F.zip_with("counts", F.lit(shares), lambda n, s: F.pow(n / F.col("sessions") - s, 2))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))


def station_usage_groups(stations: DataFrame) -> DataFrame:
    """Two groups of stations by when they are used: the first with the lower share of weekend sessions, as fleets have.

    ``stations`` are ``station_profiles`` in a written table. Groups start around the station least like the average one and the
    station least like that one. Then the profile of each group, the shares over all its sessions, and the nearest group
    of each station are found in turn until nothing changes. A step is one aggregate of two rows.
    """
    def shares(df: DataFrame) -> dict[int, list[float]]:
        totals = df.groupBy("_group").agg(*[F.sum(F.col("counts")[h]).alias(f"h{h}") for h in range(48)]).collect()
        return {r["_group"]: [n / sum(r[1:]) for n in r[1:]] for r in totals}

    def furthest(point: list[float]) -> list[float]:
        row = stations.orderBy(_distance(point).desc(), "site_id", "station_id").first()
        return [n / row["sessions"] for n in row["counts"]]

    centres = shares(stations.withColumn("_group", F.lit(0)))
    if centres:
        one = furthest(centres[0])
        centres = {0: one, 1: furthest(one)}
    before = None
    while centres and centres != before:
        before = centres
        nearer = (_distance(centres[1]) < _distance(centres[0]) - 1e-12).cast("int") if len(centres) > 1 else F.lit(0)
        grouped = stations.withColumn("_group", nearer)
        centres = shares(grouped)
    if not centres:
        grouped = stations.withColumn("_group", F.lit(0))
    order = sorted(centres, key=lambda g: sum(centres[g][24:]))
    number, distance = F.lit(None).cast("int"), F.lit(None).cast("double")
    for k, group in enumerate(order):
        number = F.when(F.col("_group") == group, k + 1).otherwise(number)
        distance = F.when(F.col("_group") == group, _distance(centres[group])).otherwise(distance)
    weekend = F.aggregate(F.slice("counts", 25, 24), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return grouped.select("site_id", "station_id", "sessions", (weekend / F.col("sessions")).alias("weekend_share"),
                          number.alias("usage_group"), distance.alias("distance"))
