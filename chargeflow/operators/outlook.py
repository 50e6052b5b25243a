"""Prices for hours to come: the next week's tariff, and how well such prices would have fitted past weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.numeric import clip
from chargeflow.functions.tariff import Terms
from chargeflow.functions.timeparts import calendar_columns, utc_date
from chargeflow.operators.ingest import site_zones

WEEK_HOURS = 168
#: A finer mean counts against the coarser one above it as if that stood for so many hours.
PRIOR_HOURS = 1.0


def tariff_hindsight(hourly: DataFrame, params: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """Per site and week, prices set from the mean of earlier weeks against those that the real utilization called for.

    ``hourly`` is ``telemetry.hourly_utilization``. A window holds one hour of the week of a site, so a row a week. Later
    telemetry changes no earlier week.
    """
    earlier = Window.partitionBy("site_id", "day_of_week", "hour_of_day").orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, -1)
    terms = Terms.literal(params)
    known = hourly.filter(F.col("u_hour").isNotNull()).withColumn("u_known", F.avg("u_hour").over(earlier)).filter(
        "u_known IS NOT NULL").withColumns({c: F.round(c, 9) for c in ("u_known", "u_hour")})
    rows = known.withColumns({f"{side}_{name}": value(F.col(u), terms) for side, u in (("set", "u_known"), ("right", "u_hour"))
                              for name, value in (("regime", T.regime), ("price", T.dynamic_price))})
    was_set, was_right = F.col("set_regime"), F.col("right_regime")
    regimes = {}
    for regime in (T.SURGE, T.DISCOUNT):
        regimes[f"missed_{regime}_hours"] = (was_right == regime) & (was_set != regime)
        regimes[f"needless_{regime}_hours"] = (was_set == regime) & (was_right != regime)
    return rows.groupBy("site_id", F.date_sub(utc_date(F.col("hour_start")), F.col("day_of_week")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(was_set == was_right).alias("right_hours"),
        *[F.count_if(c).alias(name) for name, c in regimes.items()],
        F.avg(F.abs(F.col("set_price") - F.col("right_price"))).alias("mean_abs_price_gap"),
        F.sqrt(F.avg(F.pow(F.col("u_known") - F.col("u_hour"), 2))).alias("u_rmse"))


def utilization_outlook(hourly: DataFrame, last_hour: dt.datetime | None) -> DataFrame:
    """Forecasts (site_id, hour_start, u_actual, u_pred) for the week up to ``last_hour`` and the one after it.

    Each week is forecast from the hours before it only, so the first one tells how good the second is. A forecast is the
    site's mean at that hour of the week, drawn towards its mean at that hour on working days or weekends and then towards its
    overall mean, the more so the fewer hours there are. A site without earlier hours gets the mean of all sites.
    """
    hourly = hourly.filter(F.col("u_hour").isNotNull())
    last = F.lit(last_hour).cast("timestamp")
    starts = F.array(last - F.expr(f"INTERVAL {WEEK_HOURS} HOURS"), last)  # each week begins an hour later
    learned = hourly.select("*", F.explode(starts).alias("after")).filter("hour_start <= after").groupBy(
        "site_id", "after", "is_weekend", "day_of_week", "hour_of_day").agg(
        F.count("u_hour").alias("n"), F.sum("u_hour").alias("total"))
    weeks = hourly.select("site_id").distinct().select("site_id", F.explode(starts).alias("after")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(WEEK_HOURS))).alias("_hour"))
    grid = weeks.withColumn("hour_start", F.timestamp_micros(
        F.unix_micros("after") + F.col("_hour") * 3_600_000_000)).withColumns(calendar_columns(F.col("hour_start")))
    rows = grid.join(learned.drop("is_weekend"), ["site_id", "after", "day_of_week", "hour_of_day"], "left")
    mean = F.try_divide(F.sum("total").over(Window.partitionBy("site_id", "after")),
                        F.sum("n").over(Window.partitionBy("site_id", "after")))
    for keys in (["is_weekend", "hour_of_day"], ["day_of_week", "hour_of_day"]):
        same = Window.partitionBy("site_id", "after", *keys)  # a site's week has 168 rows
        mean = (F.coalesce(F.sum("total").over(same), F.lit(0.0)) + PRIOR_HOURS * mean) / (
            F.coalesce(F.sum("n").over(same), F.lit(0)) + PRIOR_HOURS)
    overall = learned.groupBy("after").agg((F.sum("total") / F.sum("n")).alias("_all"))
    forecast = rows.withColumn("_own", mean).join(overall, "after", "left").select(
        "site_id", "hour_start", clip(F.coalesce("_own", "_all", F.lit(0.0)), 0.0, 1.0).alias("u_pred"))
    actual = hourly.select("site_id", "hour_start", F.col("u_hour").alias("u_actual"))
    return forecast.join(actual, ["site_id", "hour_start"], "left")


def next_week_tariff(outlook: DataFrame, ranked: DataFrame, sites: DataFrame,
                     defaults: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """Prices of an outlook's hours under the settings of each site's best-ranked run, or the default ones.

    ``ranked`` is ``kpis.site_run_comparison``. ``valid_from`` is the instant at which the site's clock shows ``hour_start``.
    """
    names = list(Terms.__dataclass_fields__)
    best = ranked.filter("rank = 1").groupBy("site_id").agg(F.min(F.struct("run_id", *names)).alias("_run"))
    priced = outlook.join(best, "site_id", "left").join(site_zones(sites), "site_id", "left").select(
        "site_id", "hour_start", F.to_utc_timestamp("hour_start", F.coalesce("zone", F.lit("UTC"))).alias("valid_from"),
        "u_actual", "u_pred", F.col("_run.run_id").alias("run_id"),
        *[F.coalesce(F.col(f"_run.{c}"), F.lit(float(getattr(defaults, c)))).alias(c) for c in names])
    terms, u = Terms.from_columns(), F.col("u_pred")
    return priced.select("site_id", "hour_start", "valid_from", "u_actual", "u_pred", "run_id",
                         T.regime(u, terms).alias("regime"), T.dynamic_price(u, terms).alias("price"))
