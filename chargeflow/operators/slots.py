"""Session profiles and the hour-of-week slot base that joins them to telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions.numeric import safe_ratio
from chargeflow.functions.tariff import queue_estimate
from chargeflow.functions.timeparts import utc_date, weekend_flag
from chargeflow.operators.ingest import in_local_time

SLOT = ["site_id", "hour_of_day", "day_of_week"]

SLOT_BASE_COLUMNS = [
    "site_id", "time_step", "hour_of_day", "day_of_week", "is_weekend", "is_peak_hour",
    "session_count", "session_kwh", "session_avg_kwh", "session_revenue", "zone_utilization",
    "total_volume", "rolling_3h_volume", "queue_length_proxy", "occupancy_density",
    "mean_capacity", "mean_fast_count", "is_cbd", "dynamic_pricing",
]


def quantile_threshold_hours(per_hour: DataFrame, measure: str, q: float = config.PEAK_QUANTILE) -> DataFrame:
    """Rows of (site_id, hour_of_day, measure) whose measure reaches the site's
    q-quantile (linear interpolation) of the measure over its hours.

    Inputs hold at most 24 rows per site, so the per-site window is small.
    """
    site = Window.partitionBy("site_id")
    return (
        per_hour.withColumn("threshold", F.percentile(F.col(measure), q).over(site))
        .filter(F.col(measure) >= F.col("threshold"))
    )


def session_peak_hours(sessions: DataFrame, q: float = config.PEAK_QUANTILE) -> DataFrame:
    """Hours of day whose session count reaches the site's upper quartile of hourly counts."""
    per_hour = (
        sessions.filter(F.col("connect_ts").isNotNull())
        .groupBy("site_id", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return quantile_threshold_hours(per_hour, "sessions", q).select(
        "site_id", "hour_of_day", "sessions", "threshold"
    )


def session_slots(sessions: DataFrame, base_price: float = config.DEFAULTS.base_price) -> DataFrame:
    """Per slot: session count, total and mean kWh, peak-hour flag and flat revenue."""
    per_slot = sessions.filter(F.col("connect_ts").isNotNull()).groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("kwh").alias("session_kwh"),
        F.avg("kwh").alias("session_avg_kwh"),
    )
    # The peak hours of session_peak_hours, from the slots' counts: each hour's total enters the quantile once.
    hour = Window.partitionBy("site_id", "hour_of_day")
    timed = per_slot.withColumns({
        "_sessions": F.sum("session_count").over(hour),
        "_first": F.row_number().over(hour.orderBy("day_of_week")) == 1,
    })
    hourly = F.when(F.col("_first"), F.col("_sessions"))
    threshold = F.percentile(hourly, config.PEAK_QUANTILE).over(Window.partitionBy("site_id"))
    return timed.withColumn("_threshold", threshold).select(
        *SLOT,
        weekend_flag(F.col("day_of_week")).alias("is_weekend"),
        (F.col("_sessions") >= F.col("_threshold")).cast("int").alias("is_peak_hour"),
        "session_count",
        "session_kwh",
        "session_avg_kwh",
        (F.col("session_kwh") * float(base_price)).alias("session_revenue"),
    )


def build_slot_base(sess_slots: DataFrame, tele_slots: DataFrame) -> DataFrame:
    """Inner join of session and telemetry slots on (site, hour, weekday).

    The two sources cover different dates, so they meet by hour of week only.
    ``time_step`` ranks a site's slots by hour, then weekday (not chronological).
    A site has at most 168 slots, so the per-site window is bounded.
    """
    joined = sess_slots.join(tele_slots.drop("is_weekend"), SLOT, "inner")
    order = Window.partitionBy("site_id").orderBy("hour_of_day", "day_of_week")
    return joined.withColumn("time_step", (F.row_number().over(order) - 1).cast("int")).select(
        *SLOT_BASE_COLUMNS
    )


def by_site_step() -> Window:
    return Window.partitionBy("site_id").orderBy("time_step")


def prepare_slots(base: DataFrame) -> DataFrame:
    """Revenue per kWh (0 without energy) and utilization and queue carried forward
    in time_step order within the site (leading NULLs stay)."""
    upto = by_site_step().rowsBetween(Window.unboundedPreceding, 0)
    return base.select(
        "site_id",
        "time_step",
        F.when(F.col("session_kwh") > 0, F.col("session_revenue") / F.col("session_kwh"))
        .otherwise(F.lit(0.0)).alias("revenue_per_kwh"),
        F.last("zone_utilization", ignorenulls=True).over(upto).alias("zone_utilization_filled"),
        F.last("queue_length_proxy", ignorenulls=True).over(upto).alias("queue_filled"),
    )


def slot_session_ratios(base: DataFrame) -> DataFrame:
    """Revenue and energy per session; NULL for slots without sessions."""
    count = F.col("session_count").cast("double")
    return base.select(
        "site_id",
        "time_step",
        safe_ratio(F.col("session_revenue"), count).alias("revenue_per_session"),
        safe_ratio(F.col("session_kwh"), count).alias("kwh_per_session"),
    )


def slot_queue_estimate(base: DataFrame, measured: str | None = None) -> DataFrame:
    """Queue estimate per slot from utilization, and its site mean as the baseline queue.

    With ``measured`` (a column of observed queue lengths) a slot uses the
    observed value when it is positive and the estimate otherwise, and the
    baseline is the site mean of the observed column.
    """
    q = queue_estimate(F.col("zone_utilization"))
    site = Window.partitionBy("site_id")
    if measured is None:
        return base.select("site_id", "time_step", q.alias("queue_estimate")).withColumn(
            "baseline_queue", F.avg("queue_estimate").over(site))
    observed = F.col(measured)
    return base.select(
        "site_id", "time_step",
        F.when(observed > 0, observed).otherwise(q).alias("queue_estimate"),
        F.avg(observed).over(site).alias("baseline_queue"),
    )


def utilization_peak_hours(base: DataFrame, q: float = config.PEAK_QUANTILE) -> DataFrame:
    """Hours whose mean slot utilization reaches the site's upper quartile of hourly means."""
    per_hour = base.groupBy("site_id", "hour_of_day").agg(
        F.avg("zone_utilization").alias("mean_utilization")
    )
    return quantile_threshold_hours(per_hour.filter(F.col("mean_utilization").isNotNull()),
                                    "mean_utilization", q).select(
        "site_id", "hour_of_day", "mean_utilization", "threshold"
    )


def calibrate_thresholds(base: DataFrame) -> DataFrame:
    """Discount and surge thresholds as the site's lower and upper quartiles of utilization."""
    u = F.col("zone_utilization")
    qs = F.percentile(u, F.array(F.lit(0.25), F.lit(0.75)))
    return (
        base.filter(u.isNotNull())
        .groupBy("site_id")
        .agg(qs.alias("q"))
        .select("site_id", F.col("q")[0].alias("low_threshold"), F.col("q")[1].alias("high_threshold"))
    )


def approx_calibrate_thresholds(zone_util: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of all zone utilizations of a site, for fleet-scale
    thresholds: a mergeable sketch per site, so a site holding a third of all
    readings is still summarised on the map side."""
    u = F.col("utilization")
    return (
        zone_util.filter(u.isNotNull())
        .groupBy("site_id")
        .agg(
            F.count(u).alias("readings"),
            F.percentile_approx(u, [0.25, 0.75], accuracy).alias("q"),
        )
        .select("site_id", "readings", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q75"))
    )


def daily_sketches(zone_util: DataFrame, size: int = 2000) -> DataFrame:
    """(site_id, date, sketch): the distribution of a site's zone utilizations on each day, as a KLL sketch.

    A sketch takes some ten kilobytes however many zones report. Readings without a clock time have no date and are left out.
    """
    u = F.col("utilization")
    return (zone_util.filter(u.isNotNull() & F.col("ts").isNotNull())
            .groupBy("site_id", utc_date(F.col("ts")).alias("date")).agg(F.kll_sketch_agg_double(u, size).alias("sketch")))


def thresholds_of_sketches(sketches: DataFrame, *by: str) -> DataFrame:
    """Discount and surge thresholds of each group ``by``: the quartiles of all its utilizations, from merged sketches.

    Thresholds are utilizations that occur. Their ranks are within 0.005 of 0.25 and 0.75.
    """
    quartile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return (sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
            .select(*by, F.kll_sketch_get_n_double("sketch").alias("readings"),
                    quartile(0.25).alias("low_threshold"), quartile(0.75).alias("high_threshold")))


def standin_forecast(base: DataFrame) -> DataFrame:
    """Adds u_pred: the previous slot's utilization by time_step (the first slot's
    own), clipped to [0, 1] -- a model-free forecast."""
    from chargeflow.functions.numeric import clip

    u = F.col("zone_utilization")
    prev = F.lag(u, 1).over(by_site_step())
    first = F.row_number().over(by_site_step()) == 1
    return base.withColumn("u_pred", clip(F.when(first, u).otherwise(prev), 0.0, 1.0))


def local_session_slots(sessions: DataFrame, sites: DataFrame,
                        base_price: float = config.DEFAULTS.base_price) -> DataFrame:
    """Session count, energy and flat revenue per site and *local* hour-of-week
    slot, using each site's time zone (NULL or unknown site: UTC).

    UTC slots put a morning peak in Berlin and one in Los Angeles in different
    hours of the week; local slots line them up for pricing. The site table
    has one row per site, so the lookup is a small join Spark broadcasts by
    size.
    """
    local = in_local_time(sessions.filter(F.col("connect_ts").isNotNull()), sites).join(
        sites.select("site_id", "time_zone"), "site_id", "left")
    return local.groupBy("site_id", "time_zone", "hour_of_day", "day_of_week", "is_weekend").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("kwh").alias("session_kwh"),
        F.avg("kwh").alias("session_avg_kwh"),
        (F.sum("kwh") * float(base_price)).alias("session_revenue"),
    )
