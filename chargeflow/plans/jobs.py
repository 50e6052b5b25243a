"""Batch jobs: each takes a Spark session and a folder of raw tables and
returns its result as a DataFrame. Jobs that publish a table write it under the
session's shared work folder first and return what was written."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargeflow import config, sources
from chargeflow.operators import (
    advice,
    backtest,
    congestion,
    feedback,
    forecast,
    ingest,
    kpis,
    outlook,
    profiles,
    slots,
    splits,
    tariffs,
    telemetry,
    usage,
    zone_forecast,
)
from chargeflow.plans import inputs, workspace
from chargeflow.sources import write_table

log = logging.getLogger(__name__)


# ---- ingest -------------------------------------------------------------------

def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw session exports and write them; existing output of the same exports is left as is."""
    exports = workspace.fingerprint(spark, data_dir, ("charge_sessions",))
    table = workspace.table_folder(spark, data_dir, f"sessions-{exports}")
    return spark.read.parquet(write_table(inputs.cleaned_sessions(spark, data_dir), table, keep_existing=True))


def session_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.session_quality_report(sources.read_charge_sessions(spark, data_dir))


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings written partitioned by UTC date of the tick."""
    from chargeflow.functions.timeparts import utc_date

    current = inputs.current_readings(spark, data_dir).withColumn("reading_date", utc_date(F.col("ts")))
    # Each date goes to few tasks, which split by size, so that dates get few files.
    written = workspace.publish(current.hint("rebalance", "reading_date"), data_dir, "readings", ("reading_date",))
    return written.select(*ingest.CURRENT_READING_COLUMNS)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reading_quality_report(
        sources.read_zone_readings(spark, data_dir),
        sources.read_tick_clock(spark, data_dir),
        sources.read_zone_info(spark, data_dir),
    )


def tick_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.tick_times(sources.read_tick_clock(spark, data_dir))


def validate_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requested runs; valid runs go to one table, rejected runs with their
    reason to a quarantine table."""
    checked = ingest.validate_run_params(sources.read_tariff_runs(spark, data_dir))
    valid = workspace.publish(checked.filter("is_valid"), data_dir, "runs_valid")
    return valid.unionByName(workspace.publish(checked.filter("NOT is_valid"), data_dir, "runs_quarantine"))


# ---- telemetry ----------------------------------------------------------------

def zone_tick_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.zone_utilization(spark, data_dir).select("site_id", "zone_id", "tick", "ts", "utilization")


def zone_tick_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.zone_pressure(inputs.current_readings(spark, data_dir)).select(
        "site_id", "zone_id", "tick", "ts", "queue_length_proxy", "occupancy_density")


def rolling_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = ingest.latest_reading_per_key(sources.read_zone_readings(spark, data_dir).repartition("zone_id"))
    return telemetry.rolling_zone_volume(readings).select(
        "site_id", "zone_id", "tick", "volume", "rolling_3h_volume")


def blended_tick_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.blended_tick_utilization(inputs.zone_utilization(spark, data_dir))


def approx_tick_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.approx_tick_utilization(inputs.zone_utilization(spark, data_dir))


def hourly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.hourly_utilization(blended_tick_utilization(spark, data_dir))


def slot_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.slot_utilization(hourly_utilization(spark, data_dir))


def volume_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.volume_slots(telemetry.rolling_zone_volume(inputs.current_readings(spark, data_dir, by_zone=True)))


def occupancy_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.occupancy_slots(telemetry.zone_pressure(inputs.current_readings(spark, data_dir)))


def telemetry_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.telemetry_slots(spark, data_dir)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_forecast.hourly_zone_demand(inputs.zone_utilization(spark, data_dir), sources.read_zone_info(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's hourly utilization and load in the last week, forecast from the weeks before.

    The hourly table, a twelfth of the readings' rows, is written once, as its last hour is needed first."""
    hourly = workspace.materialize(hourly_zone_demand(spark, data_dir), "hourly-zone-demand")
    return zone_forecast.zone_demand_forecast(hourly, hourly.agg(F.max("hour_start")).first()[0])


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of ticks in which a zone is above 80% utilization."""
    used = telemetry.zone_utilization(inputs.current_readings(spark, data_dir, by_zone=True))
    return congestion.congestion_episodes(used, sources.read_zone_info(spark, data_dir))


def volatility_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far utilization strays from its weekly pattern, to see where hour-of-week prices are reliable."""
    return congestion.volatility_by_period(hourly_zone_demand(spark, data_dir), sources.read_zone_info(spark, data_dir))


def tariff_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well prices set from earlier weeks would have fitted each following week."""
    return outlook.tariff_hindsight(inputs.hourly_utilization(spark, data_dir))


def next_week_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices of every site for the past week and the coming one; those of the coming week are published."""
    hourly = inputs.hourly_utilization(spark, data_dir)
    last = hourly.agg(F.max("hour_start")).first()[0]
    ranked = kpis.site_run_comparison(_base(spark, data_dir), _runs(spark, data_dir))
    prices = workspace.materialize(outlook.next_week_tariff(
        outlook.utilization_outlook(hourly, last), ranked, sources.read_charge_sites(spark, data_dir)), "weekly-prices")
    workspace.publish(prices.filter(F.col("hour_start") > F.lit(last).cast("timestamp")), data_dir, "next_week_tariff")
    return prices


# ---- sessions and the slot base ----------------------------------------------

def session_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.session_peak_hours(inputs.cleaned_sessions(spark, data_dir))


def session_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.session_slots(inputs.cleaned_sessions(spark, data_dir))


def local_session_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session slots by each site's local hour of week."""
    return slots.local_session_slots(inputs.cleaned_sessions(spark, data_dir), sources.read_charge_sites(spark, data_dir))


def build_slot_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hour-of-week base and write it, replacing any earlier version."""
    return workspace.publish(inputs.slot_base(spark, data_dir), data_dir, "slot_base")


def local_slot_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour-of-week base by each site's local time, so that sessions and telemetry meet at the same local hour."""
    return workspace.publish(inputs.local_slot_base(spark, data_dir), data_dir, "local_slot_base")


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.slot_base(spark, data_dir)


def prepare_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.prepare_slots(_base(spark, data_dir))


def slot_session_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.slot_session_ratios(_base(spark, data_dir))


def slot_queue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.slot_queue_estimate(_base(spark, data_dir))


def utilization_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.utilization_peak_hours(_base(spark, data_dir))


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.calibrate_thresholds(_base(spark, data_dir))


def approx_calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.approx_calibrate_thresholds(inputs.zone_utilization(spark, data_dir))


def weekly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's thresholds week by week (``week`` is its Monday), to see when a tariff's fixed thresholds stop fitting.

    They come from stored daily sketches, which serve any other period as well without reading the telemetry again.
    """
    days = inputs.utilization_sketches(spark, data_dir)
    week = F.date_sub("date", F.weekday("date"))
    return slots.thresholds_of_sketches(days.withColumn("week", week), "site_id", "week")


def hourly_tariff_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hour of the week costs per site under the default tariff."""
    return tariffs.hourly_tariff_quote(_base(spark, data_dir))


# ---- profiles -----------------------------------------------------------------

def describe_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.describe_slots(_base(spark, data_dir))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    return profiles.headline_totals(base, slots.slot_session_ratios(base))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.intraday_profile(_base(spark, data_dir))


def weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekend_profile(_base(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekday_profile(_base(spark, data_dir))


def peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.peak_comparison(_base(spark, data_dir))


def peak_hour_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.peak_hour_list(_base(spark, data_dir))


def session_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.session_heatmap(_base(spark, data_dir))


def slot_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    return profiles.slot_histograms(base, slots.slot_session_ratios(base))


def utilization_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.utilization_bands(_base(spark, data_dir))


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.regime_distribution(_base(spark, data_dir))


def slot_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.slot_correlations(_base(spark, data_dir))


def sessions_revenue_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sessions_revenue_r2(_base(spark, data_dir))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    return profiles.summary_table(base, slots.slot_session_ratios(base))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cumulative_revenue(_base(spark, data_dir))


def slot_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling job: build the slot base once, write every profile table, and
    return an index of what was written (table, path, rows)."""
    base = _base(spark, data_dir)
    ratios = slots.slot_session_ratios(base)
    tables = {
        "describe_slots": profiles.describe_slots(base),
        "headline_totals": profiles.headline_totals(base, ratios),
        "intraday_profile": profiles.intraday_profile(base),
        "weekend_profile": profiles.weekend_profile(base),
        "weekday_profile": profiles.weekday_profile(base),
        "peak_comparison": profiles.peak_comparison(base),
        "peak_hour_list": profiles.peak_hour_list(base),
        "session_heatmap": profiles.session_heatmap(base),
        "slot_histograms": profiles.slot_histograms(base, ratios),
        "utilization_bands": profiles.utilization_bands(base),
        "regime_distribution": profiles.regime_distribution(base),
        "slot_correlations": profiles.slot_correlations(base),
        "sessions_revenue_r2": profiles.sessions_revenue_r2(base),
        "summary_table": profiles.summary_table(base, ratios),
        "cumulative_revenue": profiles.cumulative_revenue(base),
    }
    index = None
    for name, df in tables.items():
        path = write_table(df, workspace.table_folder(spark, data_dir, f"profiles/{name}"))
        entry = spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), F.col("count").alias("rows"))
        index = entry if index is None else index.unionByName(entry)
    return index


def full_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen headline metrics per site, written as CSV for reports."""
    base = _base(spark, data_dir)
    return _stored_csv(profiles.full_summary(base, slots.slot_session_ratios(base)), data_dir, "summary_csv")


def _stored_csv(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as CSV for other tools and read it back."""
    path = write_table(df, workspace.table_folder(df.sparkSession, data_dir, name), fmt="csv")
    return sources.read_table(df.sparkSession, path, df.schema, fmt="csv")


def peak_hours_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local hours when sessions peak against those when utilization peaks."""
    return profiles.peak_hours_compared(inputs.local_slot_base(spark, data_dir))


def calendar_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.calendar_correlations(_base(spark, data_dir))


# ---- splits, tariffs and runs ----------------------------------------------------

def _split(spark: SparkSession, data_dir: str, split: Callable[..., DataFrame]) -> DataFrame:
    """A written split; the job that writes it also counts the sites with too few slots."""
    seen = Observation("split")
    written = workspace.materialize(split(_base(spark, data_dir), observation=seen), "split")
    if rejected := seen.get["rejected_sites"]:
        log.warning("split rejected %d site(s) with fewer than %d test rows", rejected, config.MIN_TEST_ROWS)
    return written


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, splits.ordered_split)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, splits.stratified_split)


def split_regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    return profiles.split_regime_distribution(splits.ordered_split(base), base)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.demand_features(_base(spark, data_dir))


def classify_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.classify_regimes(_base(spark, data_dir))


def slot_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.slot_tariffs(_base(spark, data_dir))


def step_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.step_economics(_base(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.valid_runs(spark, data_dir)


def fixed_tariff_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.fixed_tariff_outcomes(_base(spark, data_dir), _runs(spark, data_dir))


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.scenario_sweep(_base(spark, data_dir), _runs(spark, data_dir))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace.ship_package(spark)
    return advice.parse_advice(sources.read_advice_replies(spark, data_dir), keep_regime_key=True)


def parse_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace.ship_package(spark)
    return advice.parse_advice(sources.read_advice_replies(spark, data_dir))


def arbitrate_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir)
    outcomes = tariffs.fixed_tariff_outcomes(_base(spark, data_dir), runs)
    return advice.arbitrate_advice(outcomes, runs, _parsed(spark, data_dir))


def _fixed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = _runs(spark, data_dir)
    return tariffs.fixed_tariff_outcomes(_base(spark, data_dir), runs), runs


def rule_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.rule_deltas(_fixed(spark, data_dir)[0])


def guard_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, runs = _fixed(spark, data_dir)
    return advice.guard_deltas(feedback.rule_deltas(outcomes), feedback.recent_history(outcomes), runs,
                               _parsed(spark, data_dir))


def update_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, runs = _fixed(spark, data_dir)
    guarded = advice.guard_deltas(feedback.rule_deltas(outcomes), feedback.recent_history(outcomes), runs,
                                  _parsed(spark, data_dir))
    return feedback.update_parameters(guarded, runs)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.recent_history(_fixed(spark, data_dir)[0])


def convergence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.convergence_checks(_fixed(spark, data_dir)[0])


def convergence_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.convergence_point(feedback.convergence_checks(_fixed(spark, data_dir)[0]))


def advice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, runs = _fixed(spark, data_dir)
    parsed = _parsed(spark, data_dir)
    arbitration = advice.arbitrate_advice(outcomes, runs, parsed)
    guarded = advice.guard_deltas(feedback.rule_deltas(outcomes), feedback.recent_history(outcomes), runs, parsed)
    advised = runs.filter(F.col("advice_enabled")).select("run_id")
    return backtest.advice_coverage(arbitration, guarded.join(advised, "run_id"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.run_summary(_fixed(spark, data_dir)[0])


def outcome_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.outcome_trajectory(_fixed(spark, data_dir)[0])


def outcome_regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.outcome_regime_distribution(_fixed(spark, data_dir)[0])


def tariff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive backtest of every valid run on the lagged stand-in forecast."""
    base = _base(spark, data_dir)
    return backtest.tariff_backtest(base, _runs(spark, data_dir), _parsed(spark, data_dir)).drop("q_baseline")


def final_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.final_parameters(tariff_backtest(spark, data_dir))


# ---- KPIs ---------------------------------------------------------------------

def outcomes_with_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    base, runs = _base(spark, data_dir), _runs(spark, data_dir)
    return kpis.outcomes_with_slots(tariffs.fixed_tariff_outcomes(base, runs), base, runs).drop("base_price")


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    base, runs = _base(spark, data_dir), _runs(spark, data_dir)
    return kpis.outcomes_with_slots(tariffs.fixed_tariff_outcomes(base, runs), base, runs)


def revenue_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.revenue_gain(_joined(spark, data_dir))


def utilization_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.utilization_change(_joined(spark, data_dir))


def customer_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_response(_joined(spark, data_dir))


def pricing_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.pricing_efficiency(_joined(spark, data_dir))


def off_peak_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.off_peak_uplift(_base(spark, data_dir), _runs(spark, data_dir))


def wait_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.wait_reduction(_base(spark, data_dir), _runs(spark, data_dir))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation job: one scorecard row per run, written to a table."""
    base = _base(spark, data_dir)
    runs = _runs(spark, data_dir)
    card = kpis.kpi_scorecard(tariffs.fixed_tariff_outcomes(base, runs), base, runs)
    return workspace.publish(card, data_dir, "scorecard")


def tuned_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's tuned tariff next to its fixed one and, for advised runs, next to tuning without advice.

    Slots and outcomes are stored as CSV for other tools, and the scores come from the stored tables.
    """
    runs, parsed = _runs(spark, data_dir), _parsed(spark, data_dir)

    base = _stored_csv(_base(spark, data_dir), data_dir, "slots_csv")
    unadvised = runs.filter("advice_enabled").withColumn("advice_enabled", F.lit(False))
    adaptive = {"tuned": runs, "unadvised": unadvised}
    cards = [kpis.tariff_scorecard("fixed", tariffs.fixed_tariff_outcomes(base, runs), base, runs)]
    for tariff, requested in adaptive.items():
        outcomes = _stored_csv(backtest.tariff_backtest(base, requested, parsed), data_dir, f"outcomes_{tariff}_csv")
        cards.append(kpis.tariff_scorecard(tariff, outcomes, base, requested))
    return workspace.publish(cards[0].unionByName(cards[1]).unionByName(cards[2]), data_dir, "tuned_scorecard")


def site_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the requested runs ranked by revenue gain over all slots, to choose a tariff to deploy."""
    return kpis.site_run_comparison(_base(spark, data_dir), _runs(spark, data_dir))


def measured_queue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adaptive backtest scored against queues that the telemetry shows."""
    queues = telemetry.measured_queues(inputs.current_readings(spark, data_dir))
    base = workspace.materialize(_base(spark, data_dir).join(queues, slots.SLOT, "left"), "slots-with-queues")
    runs = _runs(spark, data_dir)
    outcomes = backtest.tariff_backtest(base, runs, _parsed(spark, data_dir), measured="q_measured")
    measured = runs.select("run_id", "site_id").join(base.select("site_id", "time_step", "q_measured"), "site_id")
    return outcomes.join(measured.drop("site_id"), ["run_id", "time_step"]).select(
        "run_id", "step", "time_step", "q_measured", "q_actual", F.col("q_baseline").alias("baseline_queue"), "regime",
        "p_new", "revenue_gain_pct", "reward_congestion_component", "reward", "epsilon", "alpha", "beta")


def session_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What past sessions would have earned under the dynamic tariff, per site and local month."""
    return usage.session_repricing(inputs.local_sessions(spark, data_dir),
                                   tariffs.hourly_tariff_quote(inputs.local_slot_base(spark, data_dir)))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging time over available time per station and local hour of day."""
    raw = sources.read_charge_sessions(spark, data_dir).filter(F.col("station_id").rlike(r"(?U)\S"))
    return usage.station_utilization(ingest.clean_sessions(raw), sources.read_charge_sites(spark, data_dir))


def station_usage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-like and public-like stations, by when they are used through the week."""
    raw = sources.read_charge_sessions(spark, data_dir).filter(F.col("station_id").rlike(r"(?U)\S"))
    sessions = ingest.in_local_time(ingest.clean_sessions(raw), sources.read_charge_sites(spark, data_dir))
    return usage.station_usage_groups(workspace.materialize(usage.station_profiles(sessions), "station-profiles"))


# ---- demand model -----------------------------------------------------------------

def _stored_models(spark: SparkSession, data_dir: str, name: str, rows: DataFrame,
                   params: forecast.BoostingParams = forecast.BoostingParams()) -> DataFrame:
    """Models fitted on these rows of the slot base; saved ones are read while the raw tables and settings stay the same."""
    settings = hashlib.sha1(f"{name} {params}".encode()).hexdigest()[:8]
    return inputs.stored(spark, data_dir, f"models-{settings}", inputs.BASE_INPUTS, lambda: forecast.fit_models(rows, params))


def _model_inputs(spark: SparkSession, data_dir: str):
    base = _base(spark, data_dir)
    split = splits.ordered_split(base)
    feats = forecast.demand_features(base)
    train = feats.join(split.filter(F.col("split") == "train").select("site_id", "time_step"),
                       ["site_id", "time_step"])
    test_slots = base.join(split.filter(F.col("split") == "test").select("site_id", "time_step", "step"),
                           ["site_id", "time_step"])
    test = feats.join(test_slots.select("site_id", "time_step"), ["site_id", "time_step"])
    model = _stored_models(spark, data_dir, "ordered split", train.withColumn("model", F.lit(0)))
    return base, split, train, test, test_slots, model


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load the stored fit of) the demand model and report its training rows."""
    _, _, train, _, _, model = _model_inputs(spark, data_dir)
    return forecast.fitted_rows(model, train)


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, test, test_slots, model = _model_inputs(spark, data_dir)
    return forecast.predict_demand(model, test, test_slots)


def forecast_accuracy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(predict_demand(spark, data_dir))


def standin_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    lagged = slots.standin_forecast(base)
    test = lagged.join(splits.ordered_split(base).filter(F.col("split") == "test"), ["site_id", "time_step"])
    return forecast.forecast_accuracy(test, "u_pred", "zone_utilization")


def model_beats_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    base, split, _, test, test_slots, model = _model_inputs(spark, data_dir)
    train_rows = base.join(split.filter(F.col("split") == "train"), ["site_id", "time_step"])
    return forecast.model_beats_mean(forecast.predict_demand(model, test, test_slots),
                                     forecast.training_mean(train_rows))


def adaptive_tariff_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast-price-tune job: split, fit, predict the test steps, run the
    adaptive backtest on the model's forecast and write the outcomes.

    Each run has the model that learned from the slots before its own test part; runs whose test parts start at the same slot
    of the week share one, and all are fitted in one job. A run that tests all its slots has no forecast and no price."""
    base, runs = _base(spark, data_dir), _runs(spark, data_dir)
    starts = sorted(r[0] for r in runs.select(forecast.test_start(F.col("train_ratio"))).distinct().collect())  # 169 at most
    if starts and starts[0] <= 0:
        log.warning("runs with a train ratio below 1/%d have nothing to learn from", forecast.WEEK)
    rows = forecast.features_by_start(base, starts)
    models = _stored_models(spark, data_dir, f"test starts {starts}", rows.filter("NOT tested"))
    outcomes = backtest.tariff_backtest(base, runs, _parsed(spark, data_dir), forecast=forecast.forecasts_by_start(models, rows))
    return workspace.publish(outcomes.drop("q_baseline"), data_dir, "outcomes")


def tariff_backtest_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcomes of ``adaptive_tariff_run`` with the columns of the fixed-tariff outcomes."""
    return adaptive_tariff_run(spark, data_dir).select(*tariffs.FIXED_OUTCOME_COLUMNS)
