"""Profiles of the slot base: descriptive statistics, daily and weekly shapes,
peak analysis, histograms, bands and correlations. Every profile is per site."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.tariff import Terms

UTIL = "zone_utilization"


def describe_slots(base: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column.

    The base is unpivoted to (site, column, value) so one grouped aggregate
    covers all columns; each group holds at most 168 values.
    """
    numeric = [f.name for f in base.schema.fields if isinstance(f.dataType, NumericType)]
    long = base.unpivot(["site_id"], [F.col(c).cast("double").alias(c) for c in numeric],
                        "column", "value")
    v = F.col("value")
    qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long.groupBy("site_id", "column").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        qs.alias("q"),
        F.max(v).alias("max"),
    ).select(
        "site_id", "column", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"), "max",
    )


def headline_totals(base: DataFrame, ratios: DataFrame) -> DataFrame:
    """Totals and means of sessions, energy and revenue; utilization spread; step
    range; unweighted means of the per-session ratios."""
    joined = base.join(ratios, ["site_id", "time_step"], "left")
    return joined.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("session_count").cast("long").alias("total_sessions"),
        F.sum("session_kwh").alias("total_kwh"),
        F.sum("session_revenue").alias("total_revenue"),
        F.avg("session_count").alias("mean_sessions"),
        F.avg("session_kwh").alias("mean_kwh"),
        F.avg("session_revenue").alias("mean_revenue"),
        F.avg(F.col(UTIL)).alias("mean_u"),
        F.stddev_samp(F.col(UTIL)).alias("std_u"),
        F.min(F.col(UTIL)).alias("min_u"),
        F.max(F.col(UTIL)).alias("max_u"),
        F.min("time_step").alias("min_step"),
        F.max("time_step").alias("max_step"),
        F.avg("revenue_per_session").alias("mean_revenue_per_session"),
        F.avg("kwh_per_session").alias("mean_kwh_per_session"),
    )


def intraday_profile(base: DataFrame) -> DataFrame:
    """Per hour of day: mean and spread of sessions and utilization, mean revenue, energy."""
    return base.groupBy("site_id", "hour_of_day").agg(
        F.avg("session_count").alias("mean_sessions"),
        F.stddev_samp("session_count").alias("std_sessions"),
        F.avg(F.col(UTIL)).alias("mean_u"),
        F.stddev_samp(F.col(UTIL)).alias("std_u"),
        F.avg("session_revenue").alias("mean_revenue"),
        F.sum("session_kwh").alias("total_kwh"),
    )


def weekend_profile(base: DataFrame) -> DataFrame:
    """Weekday against weekend, per hour and overall (hour_of_day NULL), in one
    grouping-sets aggregate."""
    return base.groupingSets(
        [["site_id", "is_weekend", "hour_of_day"], ["site_id", "is_weekend"]],
        "site_id", "is_weekend", "hour_of_day",
    ).agg(
        F.avg("session_count").alias("mean_sessions"),
        F.avg(F.col(UTIL)).alias("mean_u"),
    ).select("site_id", "is_weekend", "hour_of_day", "mean_sessions", "mean_u")


def weekday_profile(base: DataFrame) -> DataFrame:
    return base.groupBy("site_id", "day_of_week").agg(
        F.count(F.lit(1)).alias("slots"), F.avg("session_count").alias("mean_sessions")
    )


def peak_comparison(base: DataFrame) -> DataFrame:
    """Peak against off-peak means, uplift in percent and the peak shares."""
    peak = F.col("is_peak_hour") == 1
    agg = base.groupBy("site_id").agg(
        F.avg(F.when(peak, F.col("session_count"))).alias("peak_sessions"),
        F.avg(F.when(~peak, F.col("session_count"))).alias("off_sessions"),
        F.avg(F.when(peak, F.col(UTIL))).alias("peak_u"),
        F.avg(F.when(~peak, F.col(UTIL))).alias("off_u"),
        F.avg(F.when(peak, F.col("session_revenue"))).alias("peak_revenue"),
        F.avg(F.when(~peak, F.col("session_revenue"))).alias("off_revenue"),
        (F.count_if(peak) / F.count(F.lit(1))).alias("peak_slot_share"),
        F.sum(F.when(peak, F.col("session_count")).otherwise(0)).alias("_peak_sessions"),
        F.sum("session_count").alias("_all_sessions"),
    )

    def uplift(p: str, o: str) -> F.Column:
        return F.when(F.col(o) != 0, (F.col(p) / F.col(o) - 1.0) * 100.0)

    return agg.select(
        "site_id", "peak_sessions", "off_sessions", "peak_u", "off_u", "peak_revenue", "off_revenue",
        uplift("peak_sessions", "off_sessions").alias("sessions_uplift_pct"),
        uplift("peak_u", "off_u").alias("u_uplift_pct"),
        uplift("peak_revenue", "off_revenue").alias("revenue_uplift_pct"),
        "peak_slot_share",
        F.try_divide(F.col("_peak_sessions").cast("double"), F.col("_all_sessions")).alias("peak_session_share"),
    )


def peak_hour_list(base: DataFrame) -> DataFrame:
    """Sorted distinct flagged hours and their number (at most 24 per site)."""
    hours = F.sort_array(F.collect_set(F.when(F.col("is_peak_hour") == 1, F.col("hour_of_day"))))
    return base.groupBy("site_id").agg(hours.alias("peak_hours")).select(
        "site_id", "peak_hours", F.size("peak_hours").alias("peak_hour_count")
    )


def session_heatmap(base: DataFrame) -> DataFrame:
    """Hour x weekday matrix of mean sessions (pivot over the seven fixed weekdays)."""
    pivoted = base.groupBy("site_id", "hour_of_day").pivot("day_of_week", list(range(7))).agg(
        F.avg("session_count")
    )
    return pivoted.select("site_id", "hour_of_day", *[F.col(str(d)).alias(f"d{d}") for d in range(7)])


HISTOGRAM_MEASURES = ("zone_utilization", "revenue_per_session", "kwh_per_session")


def slot_histograms(base: DataFrame, ratios: DataFrame, bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from the site's min to max per measure, the last bin closed;
    empty bins are kept with count 0.

    Per-site min and max come from a window (a site has at most 168 slots), and
    the full bin grid comes from ``sequence`` so empty bins need no join.
    """
    joined = base.join(ratios, ["site_id", "time_step"], "left")
    long = joined.unpivot(["site_id"], [F.col(m).cast("double").alias(m) for m in HISTOGRAM_MEASURES],
                          "measure", "value").filter(F.col("value").isNotNull())
    site_measure = Window.partitionBy("site_id", "measure")
    v = F.col("value")
    lo, hi = F.min(v).over(site_measure), F.max(v).over(site_measure)
    with_bin = long.withColumns({"_lo": lo, "_hi": hi})
    width = (F.col("_hi") - F.col("_lo")) / bins
    # The position is rounded to 9 places before flooring, so a value on a bin
    # edge lands in the upper bin whatever order its inputs were summed in.
    position = F.round((v - F.col("_lo")) / width, 9)
    bin_no = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor(position) + 1, F.lit(bins))
    ).cast("int")
    per_bin = with_bin.groupBy("site_id", "measure", "_lo", "_hi", bin_no.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = (
        per_bin.select("site_id", "measure", "_lo", "_hi").distinct()
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    )
    full = grid.join(per_bin, ["site_id", "measure", "_lo", "_hi", "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    return full.select(
        "site_id", "measure", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


UTILIZATION_BANDS = (("discount", 0.0, config.STRATUM_LOW), ("neutral", config.STRATUM_LOW, config.STRATUM_HIGH),
                     ("surge", config.STRATUM_HIGH, 1.0))


def utilization_bands(base: DataFrame) -> DataFrame:
    """Slots per band (0, .3], (.3, .8], (.8, 1]; shares over all of the site's slots."""
    aggs = [F.count(F.lit(1)).alias("_slots")]
    for name, lo, hi in UTILIZATION_BANDS:
        aggs.append(F.count_if((F.col(UTIL) > lo) & (F.col(UTIL) <= hi)).alias(name))
    per_site = base.groupBy("site_id").agg(*aggs)
    long = per_site.unpivot(["site_id", "_slots"], [b[0] for b in UTILIZATION_BANDS], "band", "count")
    return long.select("site_id", "band", F.col("count").cast("long").alias("count"),
                       (F.col("count") / F.col("_slots")).alias("share"))


def _regime_counts(df: DataFrame, keys: list[str], regime_col: F.Column) -> DataFrame:
    """Count and share of each of the three regimes per key, zeros included; rows
    with another or NULL regime stay in the denominator."""
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(regime_col == r).alias(r) for r in T.REGIMES],
    )
    long = per_key.unpivot([*keys, "_rows"], list(T.REGIMES), "regime", "count")
    return long.select(*keys, "regime", F.col("count").cast("long").alias("count"),
                       (F.col("count") / F.col("_rows")).alias("share"))


def regime_distribution(base: DataFrame, params: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """Slots per pricing regime; NULL utilization counts as neutral."""
    reg = F.coalesce(T.regime(F.col(UTIL), Terms.literal(params)), F.lit(T.NEUTRAL))
    return _regime_counts(base, ["site_id"], reg)


def outcome_regime_distribution(outcomes: DataFrame) -> DataFrame:
    """Priced steps per regime for each run; NULL regimes stay in the denominator."""
    return _regime_counts(outcomes, ["run_id"], F.col("regime"))


def split_regime_distribution(split: DataFrame, base: DataFrame,
                              params: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """Regimes (NULL utilization as neutral) in the train and test parts of each site."""
    joined = split.join(base.select("site_id", "time_step", "zone_utilization"), ["site_id", "time_step"])
    reg = F.coalesce(T.regime(F.col(UTIL), Terms.literal(params)), F.lit(T.NEUTRAL))
    counted = _regime_counts(joined, ["site_id", "split"], reg)
    # Both parts appear for every site, even if one were empty.
    grid = (joined.select("site_id").distinct()
            .withColumn("split", F.explode(F.array(F.lit("train"), F.lit("test"))))
            .withColumn("regime", F.explode(F.array(*[F.lit(r) for r in T.REGIMES]))))
    return grid.join(counted, ["site_id", "split", "regime"], "left").select(
        "site_id", "split", "regime",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("share"), F.lit(0.0)).alias("share"),
    )


CORRELATION_MEASURES = (
    "session_count", "session_kwh", "session_avg_kwh", "session_revenue", "zone_utilization",
    "total_volume", "rolling_3h_volume", "queue_length_proxy", "occupancy_density",
)


def _pair_stats(x: F.Column, y: F.Column) -> list[F.Column]:
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return [F.count(xs), F.covar_samp(xs, ys), F.stddev_samp(xs), F.stddev_samp(ys)]


def pearson(n: F.Column, cov: F.Column, sx: F.Column, sy: F.Column) -> F.Column:
    """Pearson r from pairwise-masked moments; NULL with < 2 pairs or a constant side."""
    return F.when((n >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))


def slot_correlations(base: DataFrame, measures: tuple[str, ...] = CORRELATION_MEASURES) -> DataFrame:
    """Pairwise-complete Pearson correlations of the nine measures (all 81 ordered pairs).

    Each slot is expanded to one row per ordered pair of measures (a site has
    at most 168 x 81 such rows), and one grouped aggregate per (site, x, y)
    takes the moments over the slots where both values exist.
    """
    pairs = [F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).cast("double").alias("xv"),
                      F.col(b).cast("double").alias("yv"))
             for a, b in itertools.product(measures, measures)]
    long = base.select("site_id", F.explode(F.array(*pairs)).alias("p")).select(
        "site_id", "p.x", "p.y", "p.xv", "p.yv")
    n, cov, sx, sy = _pair_stats(F.col("xv"), F.col("yv"))
    return long.groupBy("site_id", "x", "y").agg(
        n.alias("n"), pearson(n, cov, sx, sy).alias("r"))


def sessions_revenue_r2(base: DataFrame) -> DataFrame:
    n, cov, sx, sy = _pair_stats(F.col("session_count"), F.col("session_revenue"))
    return base.groupBy("site_id").agg(F.pow(pearson(n, cov, sx, sy), 2).alias("r2"))


def cumulative_revenue(base: DataFrame) -> DataFrame:
    """Running flat revenue in time_step order (at most 168 rows per site window)."""
    upto = Window.partitionBy("site_id").orderBy("time_step").rowsBetween(Window.unboundedPreceding, 0)
    return base.select("site_id", "time_step", "session_revenue",
                       F.sum("session_revenue").over(upto).alias("cumulative_revenue"))


def summary_table(base: DataFrame, ratios: DataFrame) -> DataFrame:
    """Thirteen formatted headline metrics per site as (metric, value) text rows.

    Numbers are rounded before formatting so the text does not depend on how
    a formatter breaks ties.
    """
    joined = base.join(ratios, ["site_id", "time_step"], "left")
    peak_hours = F.sort_array(F.collect_set(F.when(F.col("is_peak_hour") == 1, F.col("hour_of_day"))))
    agg = joined.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("session_count").alias("sessions"),
        F.sum("session_kwh").alias("kwh"),
        F.sum("session_revenue").alias("revenue"),
        F.avg(F.col(UTIL)).alias("mean_u"),
        F.max(F.col(UTIL)).alias("max_u"),
        F.min(F.col(UTIL)).alias("min_u"),
        F.stddev_samp(F.col(UTIL)).alias("std_u"),
        F.avg("revenue_per_session").alias("rps"),
        F.avg("kwh_per_session").alias("kps"),
        peak_hours.alias("peaks"),
        F.count_if(F.col(UTIL) < config.DEFAULTS.low_threshold).alias("low_slots"),
        F.count_if(F.col(UTIL) > config.DEFAULTS.high_threshold).alias("high_slots"),
    )

    def num(c: str, digits: int) -> F.Column:
        return F.coalesce(F.format_number(F.round(F.col(c), digits), digits), F.lit("n/a"))

    def pct(c: str) -> F.Column:
        return F.coalesce(F.concat(F.format_number(F.round(F.col(c) * 100.0, 2), 2), F.lit("%")), F.lit("n/a"))

    rows = [
        ("Slots analysed", F.col("slots").cast("string")),
        ("Total sessions", F.col("sessions").cast("string")),
        ("Total energy (kWh)", num("kwh", 2)),
        ("Total flat revenue", num("revenue", 2)),
        ("Mean utilization", pct("mean_u")),
        ("Peak utilization", pct("max_u")),
        ("Lowest utilization", pct("min_u")),
        ("Utilization volatility", pct("std_u")),
        ("Mean revenue per session", num("rps", 2)),
        ("Mean energy per session (kWh)", num("kps", 2)),
        ("Peak hours", F.concat_ws(", ", F.transform("peaks", lambda h: h.cast("string")))),
        ("Slots below discount threshold", F.col("low_slots").cast("string")),
        ("Slots above surge threshold", F.col("high_slots").cast("string")),
    ]
    entries = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(k).alias("metric"), v.alias("value"))
                        for i, (k, v) in enumerate(rows)])
    return agg.select("site_id", F.explode(entries).alias("e")).select("site_id", "e.rank", "e.metric", "e.value")


def full_summary(base: DataFrame, ratios: DataFrame) -> DataFrame:
    """The thirteen headline metrics per site as (metric, number, value): the number itself and its text for a report."""
    bands = utilization_bands(base).groupBy("site_id").agg(
        *[F.max(F.when(F.col("band") == name, F.col("count"))).alias(f"{name}_slots") for name, _, _ in UTILIZATION_BANDS])
    sites = headline_totals(base, ratios).join(bands, "site_id").join(peak_hour_list(base), "site_id")

    def fixed(c: F.Column, digits: int) -> F.Column:
        return F.round(c, digits).cast(f"decimal(38, {digits})").cast("string")

    whole, hundredths = (lambda c: F.col(c).cast("bigint").cast("string")), (lambda c: fixed(F.col(c), 2))
    hours = F.concat(F.lit("["), F.array_join(F.col("peak_hours").cast("array<string>"), ", "), F.lit("]"))
    rows = [
        ("Total Records", "slots", whole),
        ("Total Sessions", "total_sessions", whole),
        ("Total Energy (kWh)", "total_kwh", hundredths),
        ("Total Baseline Revenue (₹)", "total_revenue", hundredths),
        ("Mean Utilization", "mean_u", lambda c: F.concat(fixed(F.col(c) * 100, 1), F.lit("%"))),
        ("Mean Sessions per Hour", "mean_sessions", hundredths),
        ("Mean Revenue per Hour (₹)", "mean_revenue", hundredths),
        ("Mean Energy per Session (kWh)", "mean_kwh_per_session", hundredths),
        ("Surge Timesteps", "surge_slots", whole),
        ("Neutral Timesteps", "neutral_slots", whole),
        ("Discount Timesteps", "discount_slots", whole),
        ("Peak Hour Count", "peak_hour_count", whole),
    ]
    entries = [F.struct(F.lit(metric).alias("metric"), F.col(c).cast("double").alias("number"), text(c).alias("value"))
               for metric, c, text in rows]
    entries.append(F.struct(F.lit("Peak Hours").alias("metric"), F.lit(None).cast("double").alias("number"), hours.alias("value")))
    return sites.select("site_id", F.explode(F.array(*entries)).alias("e")).select("site_id", "e.*")


def peak_hours_compared(base: DataFrame, q: float = config.PEAK_QUANTILE) -> DataFrame:
    """Per site and hour of day, whether sessions peak there, utilization does, or both.

    Utilization peaks in hours whose mean reaches the site's upper quartile of hourly means; both are compared to nine decimals.
    """
    hours = base.groupBy("site_id", "hour_of_day").agg(
        F.sum("session_count").alias("sessions"), F.avg(UTIL).alias("mean_utilization"),
        F.max("is_peak_hour").alias("is_session_peak"))
    threshold = F.percentile("mean_utilization", q).over(Window.partitionBy("site_id"))
    reached = F.round("mean_utilization", 9) >= F.round(threshold, 9)
    both = F.concat("is_session_peak", "is_utilization_peak")
    return hours.withColumn("is_utilization_peak", F.coalesce(reached, F.lit(False)).cast("int")).select(
        "site_id", "hour_of_day", "sessions", "mean_utilization", "is_session_peak", "is_utilization_peak",
        F.when(both == "11", "both").when(both == "10", "sessions").when(both == "01", "utilization").otherwise("none")
        .alias("peaks"))


CALENDAR = ("hour_of_day", "day_of_week", "is_weekend", "is_peak_hour")
DEMAND = ("session_count", "session_kwh", "session_avg_kwh", "session_revenue", "zone_utilization")


def calendar_correlations(base: DataFrame) -> DataFrame:
    """Correlations of sessions, energy, revenue and utilization with the calendar, and within the calendar, to nine decimals."""
    pairs = slot_correlations(base, (*CALENDAR, *DEMAND)).filter(F.col("x").isin(*CALENDAR))
    return pairs.withColumn("r", F.round("r", 9))
