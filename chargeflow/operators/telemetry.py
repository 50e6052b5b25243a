"""Zone telemetry: per-tick utilization and pressure, rolling volume, the blended
site utilization and its hourly and hour-of-week profiles.

All inputs are current readings (one per zone and tick, see
``ingest.current_readings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions.numeric import safe_ratio
from chargeflow.functions.timeparts import calendar_columns, hour_floor, weekend_flag

SLOT = ["site_id", "hour_of_day", "day_of_week"]


def zone_utilization(current: DataFrame) -> DataFrame:
    """occupancy / charger_count, not capped at 1; NULL without a positive capacity."""
    return current.withColumn(
        "utilization", safe_ratio(F.col("occupancy"), F.col("charger_count").cast("double"))
    )


def zone_pressure(current: DataFrame) -> DataFrame:
    """Queue proxy max(occupancy / capacity - 1, 0) and density occupancy / area,
    each 0 when a term is missing or its divisor is 0."""
    ratio = safe_ratio(F.col("occupancy"), F.col("charger_count").cast("double"))
    return current.withColumns({
        "queue_length_proxy": F.coalesce(F.greatest(ratio - 1.0, F.lit(0.0)), F.lit(0.0)),
        "occupancy_density": F.coalesce(safe_ratio(F.col("occupancy"), F.col("area_km2")), F.lit(0.0)),
    })


def rolling_zone_volume(current: DataFrame, ticks: int = config.ROLLING_TICKS) -> DataFrame:
    """Mean non-NULL volume of the zone's readings with tick in [tick - 35, tick].

    A zone has one reading a tick, about 105,000 a year, so its history is a small window partition. Readings that
    come partitioned by zone aren't shuffled again.
    """
    frame = Window.partitionBy("zone_id").orderBy("tick").rangeBetween(-(ticks - 1), 0)
    return current.withColumn("rolling_3h_volume", F.avg("volume").over(frame))


def blend(util: F.Column) -> F.Column:
    """0.4 x mean + 0.6 x exact 90th percentile of the non-NULL values of a group."""
    return config.BLEND_MEAN_WEIGHT * F.avg(util) + config.BLEND_P90_WEIGHT * F.percentile(util, 0.9)


def blended_tick_utilization(zone_util: DataFrame) -> DataFrame:
    """Per (site, tick), the blend of the zones' utilizations.

    ``percentile`` keeps a value -> count map per group and merges partial maps,
    so its buffer grows with the distinct ratios of a site (bounded by charger
    counts), not with the number of zones, and hot sites are pre-aggregated on
    the map side.
    """
    util = F.col("utilization")
    return (
        zone_util.filter(util.isNotNull())
        .groupBy("site_id", "tick", "ts")
        .agg(F.count(util).alias("zones"), blend(util).alias("u"))
    )


def blended_dealt_utilization(zone_util: DataFrame) -> DataFrame:
    """As ``blended_tick_utilization``, for rows that are already dealt by site and tick.

    Equal utilizations are counted first, by hash and without a shuffle. A site's zones have few distinct ratios, so
    the exact percentile, which is slow per row, then meets few rows however many zones report.
    """
    util, zones = F.col("utilization"), F.col("zones")
    mean = F.sum(util * zones) / F.sum(zones)
    p90 = F.percentile(util, 0.9, zones)
    return (
        zone_util.filter(util.isNotNull())
        .groupBy("site_id", "tick", "ts", "utilization").agg(F.count(F.lit(1)).alias("zones"))
        .groupBy("site_id", "tick", "ts")
        .agg(F.sum(zones).alias("zones"), (config.BLEND_MEAN_WEIGHT * mean + config.BLEND_P90_WEIGHT * p90).alias("u"))
    )


def approx_tick_utilization(zone_util: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``blended_tick_utilization`` with a sketch-based 90th percentile
    (relative rank error 1 / accuracy), for sites with very many distinct ratios."""
    util = F.col("utilization")
    return (
        zone_util.filter(util.isNotNull())
        .groupBy("site_id", "tick")
        .agg(
            F.count(util).alias("zones"),
            F.avg(util).alias("u_mean"),
            F.percentile_approx(util, 0.9, accuracy).alias("p90_approx"),
        )
        .withColumn(
            "u",
            config.BLEND_MEAN_WEIGHT * F.col("u_mean") + config.BLEND_P90_WEIGHT * F.col("p90_approx"),
        )
        .select("site_id", "tick", "zones", "u_mean", "p90_approx", "u")
    )


def hourly_utilization(blended: DataFrame) -> DataFrame:
    """Mean blended utilization per site and UTC clock hour (clocked ticks only)."""
    return (
        blended.filter(F.col("ts").isNotNull())
        .groupBy("site_id", hour_floor(F.col("ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("ticks"), F.avg("u").alias("u_hour"))
        .withColumns(calendar_columns(F.col("hour_start")))
        .select("site_id", "hour_start", "ticks", "u_hour", "hour_of_day", "day_of_week", "is_weekend")
    )


def slot_utilization(hourly: DataFrame) -> DataFrame:
    """Mean of hourly means per hour-of-week slot (weeks weigh equally, not ticks)."""
    return (
        hourly.groupBy(*SLOT)
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("u_hour").alias("zone_utilization"))
        .select(*SLOT, weekend_flag(F.col("day_of_week")).alias("is_weekend"), "hours",
                "zone_utilization")
    )


def volume_slots(rolling: DataFrame) -> DataFrame:
    """Total delivered volume and mean rolling volume per slot (clocked readings)."""
    return (
        rolling.filter(F.col("ts").isNotNull())
        .groupBy(*SLOT)
        .agg(
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
            F.avg("rolling_3h_volume").alias("rolling_3h_volume"),
        )
        .select(*SLOT, weekend_flag(F.col("day_of_week")).alias("is_weekend"), "total_volume",
                "rolling_3h_volume")
    )


def lowest_zone(flag: str) -> F.Column:
    """The lowest zone id whose flag is known, with the flag as ``v`` (a min over structs)."""
    return F.min(F.when(F.col(flag).isNotNull(), F.struct(F.col("zone_id"), F.col(flag).alias("v"))))


def occupancy_slots(pressure: DataFrame) -> DataFrame:
    """Mean queue proxy, density, capacity and fast chargers per slot (clocked rows),
    and each zone flag taken from the lowest zone id whose flag is known."""

    return (
        pressure.filter(F.col("ts").isNotNull())
        .groupBy(*SLOT)
        .agg(
            F.avg("queue_length_proxy").alias("queue_length_proxy"),
            F.avg("occupancy_density").alias("occupancy_density"),
            F.avg("charger_count").alias("mean_capacity"),
            F.avg("fast_count").alias("mean_fast_count"),
            *[lowest_zone(flag)["v"].alias(flag) for flag in ZONE_FLAGS],
        )
        .select(*SLOT, weekend_flag(F.col("day_of_week")).alias("is_weekend"), "queue_length_proxy",
                "occupancy_density", "mean_capacity", "mean_fast_count", "is_cbd", "dynamic_pricing")
    )


#: Columns of the telemetry profile that are means over readings, and what they are means of.
PROFILE_MEANS = {"rolling_3h_volume": "rolling_3h_volume", "queue_length_proxy": "queue_length_proxy",
                 "occupancy_density": "occupancy_density", "mean_capacity": "charger_count",
                 "mean_fast_count": "fast_count"}
ZONE_FLAGS = ("is_cbd", "dynamic_pricing")


PROFILE_SUMS = ["total_volume", *(f"{name}_{part}" for name in PROFILE_MEANS for part in ("sum", "count"))]


def hourly_sums(current: DataFrame) -> DataFrame:
    """Current readings to one row per site and clock hour, from which any period can be profiled.

    ``u`` is the mean blended utilization of the hour's ticks. Sums and counts of the other measures add up over hours, and
    zone flags keep the lowest zone that knows them. The rolling volume of an hour's first ticks needs the three hours before.
    """
    readings = zone_pressure(zone_utilization(rolling_zone_volume(current))).filter(F.col("ts").isNotNull())
    sums = {"total_volume": F.sum("volume")}
    for name, measure in PROFILE_MEANS.items():
        sums |= {f"{name}_sum": F.sum(measure), f"{name}_count": F.count(measure)}
    ticks = readings.groupBy("site_id", "tick", "ts").agg(
        blend(F.col("utilization")).alias("u"),
        *[total.alias(name) for name, total in sums.items()],
        *[lowest_zone(flag).alias(flag) for flag in ZONE_FLAGS],
    )
    return ticks.groupBy("site_id", hour_floor(F.col("ts")).alias("hour_start")).agg(F.avg("u").alias("u"), *_carried())


def _carried() -> list[F.Column]:
    return [F.sum(name).alias(name) for name in PROFILE_SUMS] + [F.min(flag).alias(flag) for flag in ZONE_FLAGS]


def profile_of_hours(hours: DataFrame) -> DataFrame:
    """Hourly sums to the per-slot telemetry row (utilization, volume, occupancy); missing values become 0.

    Slots without any utilization have no row.
    """
    by_slot = hours.withColumns(calendar_columns(F.col("hour_start"))).groupBy(*SLOT).agg(
        F.avg("u").alias("zone_utilization"), *_carried())
    means = [F.coalesce(F.try_divide(f"{name}_sum", f"{name}_count"), F.lit(0.0)).alias(name) for name in PROFILE_MEANS]
    return by_slot.filter(F.col("zone_utilization").isNotNull()).select(
        *SLOT, weekend_flag(F.col("day_of_week")).alias("is_weekend"), "zone_utilization",
        F.coalesce("total_volume", F.lit(0.0)).alias("total_volume"), *means,
        *[F.coalesce(F.col(flag)["v"], F.lit(0)).alias(flag) for flag in ZONE_FLAGS],
    )


def telemetry_profile(current: DataFrame) -> DataFrame:
    """Current readings to the per-slot telemetry row in one pass: ticks fold into hours and hours into slots."""
    return profile_of_hours(hourly_sums(current))


def measured_queues(current: DataFrame) -> DataFrame:
    """Per slot, the largest number of cars waiting at the site in any tick: those above capacity, over all zones."""
    waiting = F.when(F.col("charger_count") > 0, F.greatest(F.col("occupancy") - F.col("charger_count"), F.lit(0.0)))
    known = F.when(F.col("occupancy").isNotNull(), waiting)
    per_tick = current.filter(F.col("ts").isNotNull()).groupBy(*SLOT, "tick").agg(
        F.sum(F.coalesce(known, F.lit(0.0))).alias("queue"))
    return per_tick.groupBy(*SLOT).agg(F.max("queue").alias("q_measured"))
