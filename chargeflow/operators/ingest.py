"""Cleaning and de-duplication of the raw feeds, and validation of run requests."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions.timeparts import calendar_columns, clock_instant, parse_instant

SESSION_COLUMNS = [
    "session_id", "site_id", "station_id", "connect_ts", "disconnect_ts", "kwh",
    "hour_of_day", "day_of_week", "is_weekend",
]


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Cleaned sessions: rows without an id dropped, nothing de-duplicated.

    Station defaults to 'unknown' and energy to 0; connection and disconnection
    text is parsed to UTC instants (unparseable text gives NULL); the UTC hour,
    weekday (Monday 0) and weekend flag come from the connection time.
    """
    parsed = raw.filter(F.col("session_id").isNotNull()).select(
        F.col("session_id"),
        F.col("site_id"),
        F.coalesce(F.col("station_id"), F.lit("unknown")).alias("station_id"),
        parse_instant(F.col("connection_time")).alias("connect_ts"),
        parse_instant(F.col("disconnect_time")).alias("disconnect_ts"),
        F.coalesce(F.col("kwh_delivered"), F.lit(0.0)).alias("kwh"),
    )
    return parsed.withColumns(calendar_columns(F.col("connect_ts"))).select(*SESSION_COLUMNS)


def site_zones(sites: DataFrame) -> DataFrame:
    """(site_id, zone): each site's IANA time zone, or UTC where the name is missing or unknown."""
    zone = F.when(F.col("time_zone").isin(*sorted(available_timezones())), F.col("time_zone")).otherwise("UTC")
    return sites.select("site_id", zone.alias("zone"))


def in_local_time(sessions: DataFrame, sites: DataFrame) -> DataFrame:
    """Cleaned sessions with ``local_ts``, the wall-clock time of connection at the site, and calendar parts from it.

    Sites without an IANA zone name, and sessions of unknown sites, keep UTC.
    """
    local = sessions.join(site_zones(sites), "site_id", "left").withColumn(
        "local_ts", F.from_utc_timestamp("connect_ts", F.coalesce("zone", F.lit("UTC"))))
    return local.withColumns(calendar_columns(F.col("local_ts"))).drop("zone")


def session_quality_report(raw: DataFrame) -> DataFrame:
    """Per site: raw rows, rows cleaning drops or defaults, unusable times, reversed
    sessions, and rows whose id is repeated anywhere in the table.

    Repeated ids are found by counting (id, site) pairs first, so exact copies
    collapse in the map-side partial aggregate before anything is shuffled by id.
    """
    kept = F.col("session_id").isNotNull()
    connect = parse_instant(F.col("connection_time"))
    disconnect = parse_instant(F.col("disconnect_time"))
    per_site = raw.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~kept).alias("null_id_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & F.col("station_id").isNull()).alias("unknown_station_rows"),
        F.count_if(kept & F.col("kwh_delivered").isNull()).alias("null_kwh_rows"),
        F.count_if(kept & connect.isNull()).alias("bad_connect_rows"),
        F.count_if(kept & disconnect.isNull()).alias("bad_disconnect_rows"),
        F.count_if(kept & (disconnect < connect)).alias("reversed_rows"),
    )
    id_site = (
        raw.filter(kept)
        .groupBy("session_id", "site_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    id_totals = id_site.groupBy("session_id").agg(F.sum("rows").alias("id_rows"))
    repeated = (
        id_site.join(id_totals.filter(F.col("id_rows") > 1), "session_id")
        .groupBy("site_id")
        .agg(F.sum("rows").alias("repeated_id_rows"))
    )
    return per_site.join(repeated, "site_id", "left").select(
        "site_id", "raw_rows", "null_id_rows", "kept_rows", "unknown_station_rows",
        "null_kwh_rows", "bad_connect_rows", "bad_disconnect_rows", "reversed_rows",
        F.coalesce(F.col("repeated_id_rows"), F.lit(0)).cast("long").alias("repeated_id_rows"),
    )


def tick_times(clock: DataFrame) -> DataFrame:
    """Tick to UTC time, calendar parts, and the tick's 1-based position by time."""
    from pyspark.sql import Window

    with_ts = clock.select(
        "tick",
        clock_instant(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                      F.col("minute"), F.col("second")).alias("ts"),
    ).withColumns(calendar_columns(F.col("ts")))
    # The clock has one row per 5-minute tick (about 105k a year), so one ordered
    # window over it is cheap; it is never applied to readings.
    order = Window.orderBy(F.col("ts").asc_nulls_last(), F.col("tick"))
    return with_ts.withColumn("position", F.row_number().over(order).cast("long"))


def clock_times(clock: DataFrame) -> DataFrame:
    """(tick, ts) with ts read as UTC; ticks whose parts form no time are kept with NULL."""
    return clock.select(
        "tick",
        clock_instant(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                      F.col("minute"), F.col("second")).alias("ts"),
    )


CURRENT_READING_COLUMNS = [
    "site_id", "zone_id", "tick", "ts", "occupancy", "volume", "received_at",
    "charger_count", "fast_count", "area_km2", "is_cbd", "dynamic_pricing",
    "hour_of_day", "day_of_week", "is_weekend",
]


def latest_reading_per_key(readings: DataFrame) -> DataFrame:
    """One row per (zone_id, tick): the latest arrival, then the largest occupancy,
    then the largest volume (NULL lowest).

    ``max`` over a struct orders field by field with NULL lowest, which is the
    tie-break wanted. It is a partial aggregate, so resends and copies collapse
    on the map side before the shuffle by (zone_id, tick).
    """
    best = F.max(F.struct("received_at", "occupancy", "volume", "site_id")).alias("r")
    return readings.groupBy("zone_id", "tick").agg(best).select(
        F.col("r.site_id").alias("site_id"),
        "zone_id",
        "tick",
        F.col("r.occupancy").alias("occupancy"),
        F.col("r.volume").alias("volume"),
        F.col("r.received_at").alias("received_at"),
    )


def attach_clock_and_zones(readings: DataFrame, clock: DataFrame, zones: DataFrame) -> DataFrame:
    """Left lookups of the tick's UTC time and the zone's attributes, plus calendar parts."""
    times = clock_times(clock)
    attrs = zones.select("zone_id", "charger_count", "fast_count", "area_km2", "is_cbd",
                         "dynamic_pricing")
    joined = readings.join(times, "tick", "left").join(attrs, "zone_id", "left")
    return joined.withColumns(calendar_columns(F.col("ts"))).select(*CURRENT_READING_COLUMNS)


def current_readings(readings: DataFrame, clock: DataFrame, zones: DataFrame) -> DataFrame:
    """The current reading per zone and tick with clock time and zone attributes."""
    return attach_clock_and_zones(latest_reading_per_key(readings), clock, zones)


def reading_quality_report(readings: DataFrame, clock: DataFrame, zones: DataFrame) -> DataFrame:
    """Per site: resent rows, corrected keys, late rows, rows unknown to the clock or
    the zone table, NULL measures and overloaded rows."""
    times = clock_times(clock).withColumn("clocked", F.lit(True))
    caps = zones.select("zone_id", "charger_count", F.lit(True).alias("zone_known"))
    tagged = readings.join(times, "tick", "left").join(caps, "zone_id", "left")
    tick_end = F.col("ts") + F.expr("INTERVAL 300 SECONDS")
    late = F.col("ts").isNotNull() & (
        F.unix_micros("received_at") - F.unix_micros(tick_end) > 3600 * 1_000_000
    )
    per_site = tagged.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("clocked").isNull()).alias("unclocked_rows"),
        F.count_if(F.col("zone_known").isNull()).alias("unknown_zone_rows"),
        F.count_if(F.col("occupancy").isNull()).alias("null_occupancy_rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
        F.count_if(F.col("occupancy") > F.col("charger_count")).alias("overloaded_rows"),
    )
    # Distinct rows per site: copies collapse in the partial aggregate.
    distinct_rows = (
        readings.groupBy("site_id", "zone_id", "tick", "occupancy", "volume", "received_at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_key = distinct_rows.groupBy("site_id", "zone_id", "tick").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    repeats = per_key.groupBy("site_id").agg(
        (F.sum("rows") - F.sum("versions")).alias("exact_repeat_rows"),
        F.count_if(F.col("versions") >= 2).alias("corrected_keys"),
    )
    return per_site.join(repeats, "site_id", "left").select(
        "site_id", "raw_rows",
        F.coalesce("exact_repeat_rows", F.lit(0)).cast("long").alias("exact_repeat_rows"),
        F.coalesce("corrected_keys", F.lit(0)).cast("long").alias("corrected_keys"),
        "late_rows", "unclocked_rows", "unknown_zone_rows", "null_occupancy_rows",
        "null_volume_rows", "overloaded_rows",
    )


RUN_SETTING_COLUMNS = config.TariffParams.names()
RUN_COLUMNS = ["run_id", "site_id", *RUN_SETTING_COLUMNS, "split_seed", "advice_enabled",
               "is_valid", "reason"]


def validate_run_params(runs: DataFrame, defaults: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """One row per run id with NULL settings defaulted, ``is_valid`` and the first
    failing check as ``reason`` ('bounds', 'baseline', 'thresholds', 'epsilon',
    'alpha', 'beta').

    Resubmitted runs are exact copies, so ``dropDuplicates`` on the id keeps
    one; it is an aggregate, so copies collapse before the shuffle.
    """
    filled = runs.dropDuplicates(["run_id"]).select(
        "run_id", "site_id",
        *[F.coalesce(F.col(c), F.lit(float(getattr(defaults, c)))).alias(c) for c in RUN_SETTING_COLUMNS],
        "split_seed", "advice_enabled",
    )
    c = F.col
    lo_e, hi_e = config.EPSILON_RANGE
    lo_a, hi_a = config.ALPHA_RANGE
    lo_b, hi_b = config.BETA_RANGE
    checks = [
        ("bounds", (c("price_floor") > 0) & (c("price_floor") < c("price_cap"))),
        ("baseline", (c("price_floor") <= c("base_price")) & (c("base_price") <= c("price_cap"))),
        ("thresholds", (c("low_threshold") > 0) & (c("low_threshold") < c("high_threshold"))
         & (c("high_threshold") < 1)),
        ("epsilon", c("epsilon").between(lo_e, hi_e)),
        ("alpha", c("alpha").between(lo_a, hi_a)),
        ("beta", c("beta").between(lo_b, hi_b)),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return filled.withColumn("reason", reason).withColumn(
        "is_valid", F.col("reason").isNull()
    ).select(*RUN_COLUMNS)


def valid_runs(runs: DataFrame) -> DataFrame:
    """Valid runs of ``validate_run_params``."""
    return validate_run_params(runs).filter(F.col("is_valid"))
