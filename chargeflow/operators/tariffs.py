"""Dynamic tariffs over slots and over the test steps of tariff runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.tariff import Terms
from chargeflow.operators.forecast import test_start
from chargeflow.operators.slots import standin_forecast


def classify_regimes(base: DataFrame, terms: Terms | None = None) -> DataFrame:
    t = terms or Terms.literal()
    return base.select("site_id", "time_step", "zone_utilization",
                       T.regime(F.col("zone_utilization"), t).alias("regime"))


def with_prices(df: DataFrame, u: str, t: Terms, prefix: str = "", decided: F.Column | None = None) -> DataFrame:
    """Adds regime, price, shift, volume units and flat and dynamic revenue for
    utilization column ``u``, one stage per projection so each term is built
    from the columns of the stage before instead of re-expanding its inputs.
    ``decided`` is a regime chosen otherwise than by the thresholds."""
    reg, price, shift = prefix + "regime", prefix + "price", prefix + "shift"
    return (
        df.withColumn(reg, T.regime(F.col(u), t) if decided is None else decided)
        .withColumns({
            price: T.regime_price(F.col(reg), F.col(u), t),
            "volume_units": T.volume_units(F.col("total_volume"), F.col("session_kwh")),
        })
        .withColumn(shift, T.demand_shift(F.col(reg), F.col(price), t))
        .withColumns({
            "revenue_flat": T.flat_revenue(F.col("volume_units"), t),
            "revenue_new": T.dynamic_revenue(F.col(price), F.col(shift), F.col("volume_units")),
        })
        .withColumn("gain_pct", T.gain_pct(F.col("revenue_new"), F.col("revenue_flat")))
    )


def hourly_tariff_quote(base: DataFrame, params: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """What each hour of the week costs per site under the tariff, and what it
    earns against the flat price."""
    priced = with_prices(base, "zone_utilization", Terms.literal(params))
    return priced.select("site_id", "time_step", "hour_of_day", "day_of_week", "regime", "price", "shift",
                         "revenue_flat", "revenue_new", "gain_pct")


def slot_tariffs(base: DataFrame, params: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """Rule-based pricing decision per slot: regime, price, intensities, elasticity,
    a readable rationale, and ``fallback_used`` (no adviser involved)."""
    t = Terms.literal(params)
    u = F.col("zone_utilization")
    staged = base.withColumn("_regime", T.regime(u, t))
    reg = F.col("_regime")
    staged = staged.withColumn("_price", T.regime_price(reg, u, t))
    price = F.col("_price")
    rationale = F.when(
        reg.isNull(), F.lit("no utilization measured; no price set")
    ).otherwise(
        F.format_string("rule: utilization %s%% is %s; price %s per kWh",
                        F.format_number(u * 100.0, 1), reg, F.format_number(price, 2))
    )
    return staged.select(
        "site_id", "time_step",
        reg.alias("regime"),
        price.alias("price"),
        T.surge_intensity(reg, u, t).alias("surge_intensity"),
        T.discount_intensity(reg, u, t).alias("discount_intensity"),
        t.epsilon.alias("epsilon"),
        rationale.alias("rationale"),
        F.lit(True).alias("fallback_used"),
    )


def step_outcomes(df: DataFrame, t: Terms, q_baseline: F.Column, decided: F.Column | None = None,
                  q_actual: F.Column | None = None) -> DataFrame:
    """Price on ``u_pred`` and score against ``u_actual``: the per-step economics.

    ``df`` carries u_pred, u_actual, total_volume and session_kwh. Regimes come
    from the thresholds and queues from utilization unless given.
    """
    priced = with_prices(df, "u_pred", t, prefix="_", decided=decided).withColumns({
        "q_actual": T.queue_estimate(F.col("u_actual")) if q_actual is None else q_actual,
        "_qb": q_baseline,
    })
    out = priced.withColumnsRenamed({
        "_regime": "regime", "_price": "p_new", "_shift": "demand_shift", "revenue_flat": "revenue_baseline",
        "gain_pct": "revenue_gain_pct",
    }).withColumns({
        "pricing_efficiency": F.col("revenue_new") / (config.KWH_PER_SESSION * F.col("volume_units")),
        "utilization_new": T.adjusted_utilization(F.col("u_actual"), F.col("demand_shift")),
    })
    return out.withColumns(
        T.reward_components(F.col("revenue_gain_pct"), F.col("utilization_new"), F.col("u_actual"),
                            F.col("q_actual"), F.col("_qb"))
    ).drop("_qb", "volume_units")


STEP_ECONOMICS_COLUMNS = [
    "site_id", "time_step", "u_pred", "u_actual", "regime", "p_new", "demand_shift",
    "revenue_baseline", "revenue_new", "revenue_gain_pct", "pricing_efficiency",
    "utilization_new", "q_actual", "reward", "reward_revenue_component",
    "reward_utilization_component", "reward_congestion_component",
]


def step_economics(base: DataFrame, params: config.TariffParams = config.DEFAULTS) -> DataFrame:
    """Per slot, priced on the lagged stand-in forecast and scored under the defaults;
    the baseline queue is the site's mean estimated queue."""
    t = Terms.literal(params)
    df = standin_forecast(base).withColumn("u_actual", F.col("zone_utilization"))
    qb = F.avg(T.queue_estimate(F.col("u_actual"))).over(Window.partitionBy("site_id"))
    return step_outcomes(df, t, qb).select(*STEP_ECONOMICS_COLUMNS)


def site_split_sizes(base: DataFrame) -> DataFrame:
    """Slots per site (their time_steps are 0 .. n-1)."""
    return base.groupBy("site_id").agg(F.count(F.lit(1)).alias("site_slots"))


def run_test_rows(base: DataFrame, runs: DataFrame, forecast: DataFrame | None = None) -> DataFrame:
    """Each valid run's test rows: its site's slots from position floor(n x train_ratio)
    on, with ``step`` counted from 0; runs with fewer than 10 test rows yield none.

    ``time_step`` already ranks a site's slots from 0, so the ordered split is a
    filter, not a window. The slot side holds at most 168 rows per site and is
    normally a written table that Spark broadcasts by size, so a site with very
    many runs needs no shuffle of the runs; when it is too large to broadcast,
    AQE splits the skewed join partitions instead.
    ``forecast`` (site_id, time_step, test_start, u_pred) replaces the lagged stand-in by that of the run's own model.
    """
    sized = (standin_forecast(base) if forecast is None else base).join(site_split_sizes(base), "site_id")
    train = F.floor(F.col("site_slots") * F.col("train_ratio")).cast("int")
    joined = runs.join(sized, "site_id").withColumn("_train", train)
    if forecast is not None:
        joined = joined.withColumn("test_start", test_start(F.col("train_ratio"))).join(
            forecast, ["site_id", "time_step", "test_start"], "left").drop("test_start")
    return (
        joined.filter((F.col("site_slots") - F.col("_train") >= config.MIN_TEST_ROWS)
                      & (F.col("time_step") >= F.col("_train")))
        .withColumn("step", (F.col("time_step") - F.col("_train")).cast("int"))
        .drop("_train")
    )


FIXED_OUTCOME_COLUMNS = [
    "run_id", "step", "time_step", "hour_of_day", "is_peak_hour", "regime", "p_new", "u_pred",
    "u_actual", "q_pred", "q_actual", "demand_shift", "revenue_baseline", "revenue_new",
    "revenue_gain_pct", "pricing_efficiency", "utilization_new", "reward",
    "reward_revenue_component", "reward_utilization_component", "reward_congestion_component",
    "epsilon", "alpha", "beta", "fallback_used",
]


def fixed_tariff_outcomes(base: DataFrame, runs: DataFrame) -> DataFrame:
    """Each valid run's test steps priced with the run's own fixed parameters.

    The baseline queue is the mean estimated queue over the run's test rows.
    """
    rows = run_test_rows(base, runs).withColumn("u_actual", F.col("zone_utilization"))
    qb = F.avg(T.queue_estimate(F.col("u_actual"))).over(Window.partitionBy("run_id"))
    out = step_outcomes(rows, Terms.from_columns(), qb)
    return out.withColumns({
        "q_pred": T.queue_estimate(F.col("u_pred")),
        "fallback_used": F.lit(True),
    }).select(*FIXED_OUTCOME_COLUMNS)


def scenario_sweep(base: DataFrame, runs: DataFrame) -> DataFrame:
    """Every slot of each valid run's site priced under the run's parameters, with
    regime counts and revenue totals against the flat price."""
    slot_rows = base.select("site_id", "zone_utilization", "total_volume", "session_kwh",
                            F.lit(True).alias("_slot"))
    priced = with_prices(
        runs.select("run_id", "site_id", *Terms.__dataclass_fields__).join(slot_rows, "site_id", "left"),
        "zone_utilization", Terms.from_columns(),
    )
    has_slot = F.col("_slot").isNotNull()
    reg = F.col("regime")
    agg = priced.groupBy("run_id", "site_id").agg(
        F.count_if(has_slot).alias("slots"),
        F.count_if(reg == T.SURGE).alias("surge_slots"),
        F.count_if(reg == T.NEUTRAL).alias("neutral_slots"),
        F.count_if(reg == T.DISCOUNT).alias("discount_slots"),
        F.coalesce(F.sum(F.when(has_slot, F.col("revenue_flat"))), F.lit(0.0)).alias("revenue_flat"),
        F.coalesce(F.sum("revenue_new"), F.lit(0.0)).alias("revenue_new"),
    )
    return agg.withColumn(
        "gain_pct",
        F.when(F.col("revenue_flat") == 0, F.lit(0.0)).otherwise(
            100.0 * (F.col("revenue_new") - F.col("revenue_flat")) / F.col("revenue_flat")),
    )
