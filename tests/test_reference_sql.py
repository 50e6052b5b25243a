"""Each job against its DuckDB reference SQL, on a scale factor and on the copy of
the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from chargeflow.plans import jobs
from chargeflow.plans import reference_sql as R
from tests.frames import assert_frames_match, assert_same_rows, duckdb_over

SLOT = ["site_id", "hour_of_day", "day_of_week"]
STEP = ["site_id", "time_step"]
RUN = ["run_id"]
RUN_STEP = ["run_id", "step"]
CASES = {
    "ingest_sessions": (jobs.ingest_sessions, R.CLEAN_SESSIONS_SQL, None),
    "session_quality_report": (jobs.session_quality_report, R.SESSION_QUALITY_REPORT_SQL, ["site_id"]),
    "ingest_telemetry": (jobs.ingest_telemetry, R.CURRENT_READINGS_SQL, ["zone_id", "tick"]),
    "reading_quality_report": (jobs.reading_quality_report, R.READING_QUALITY_REPORT_SQL, ["site_id"]),
    "tick_times": (jobs.tick_times, R.TICK_TIMES_SQL, ["tick"]),
    "validate_run_params": (jobs.validate_run_params, R.VALIDATE_RUN_PARAMS_SQL, ["run_id"]),
    "zone_tick_utilization": (jobs.zone_tick_utilization, R.ZONE_TICK_UTILIZATION_SQL, ["zone_id", "tick"]),
    "zone_tick_pressure": (jobs.zone_tick_pressure, R.ZONE_TICK_PRESSURE_SQL, ["zone_id", "tick"]),
    "rolling_zone_volume": (jobs.rolling_zone_volume, R.ROLLING_ZONE_VOLUME_SQL, ["zone_id", "tick"]),
    "blended_tick_utilization": (jobs.blended_tick_utilization, R.BLENDED_TICK_UTILIZATION_SQL, ["site_id", "tick"]),
    "hourly_utilization": (jobs.hourly_utilization, R.HOURLY_UTILIZATION_SQL, ["site_id", "hour_start"]),
    "slot_utilization": (jobs.slot_utilization, R.SLOT_UTILIZATION_SQL, SLOT),
    "volume_slots": (jobs.volume_slots, R.VOLUME_SLOTS_SQL, SLOT),
    "occupancy_slots": (jobs.occupancy_slots, R.OCCUPANCY_SLOTS_SQL, SLOT),
    "telemetry_slots": (jobs.telemetry_slots, R.TELEMETRY_SLOTS_SQL, SLOT),
    "session_peak_hours": (jobs.session_peak_hours, R.SESSION_PEAK_HOURS_SQL, ["site_id", "hour_of_day"]),
    "session_slots": (jobs.session_slots, R.SESSION_SLOTS_SQL, SLOT),
    "build_slot_base": (jobs.build_slot_base, R.SLOT_BASE_SQL, STEP),
    "prepare_slots": (jobs.prepare_slots, R.PREPARE_SLOTS_SQL, STEP),
    "slot_session_ratios": (jobs.slot_session_ratios, R.SLOT_SESSION_RATIOS_SQL, STEP),
    "slot_queue_estimate": (jobs.slot_queue_estimate, R.SLOT_QUEUE_ESTIMATE_SQL, STEP),
    "utilization_peak_hours": (jobs.utilization_peak_hours, R.UTILIZATION_PEAK_HOURS_SQL, ["site_id", "hour_of_day"]),
    "calibrate_thresholds": (jobs.calibrate_thresholds, R.CALIBRATE_THRESHOLDS_SQL, ["site_id"]),
    "hourly_tariff_quote": (jobs.hourly_tariff_quote, R.HOURLY_TARIFF_QUOTE_SQL, STEP),
    "headline_totals": (jobs.headline_totals, R.HEADLINE_TOTALS_SQL, ["site_id"]),
    "intraday_profile": (jobs.intraday_profile, R.INTRADAY_PROFILE_SQL, ["site_id", "hour_of_day"]),
    "weekend_profile": (jobs.weekend_profile, R.WEEKEND_PROFILE_SQL, ["site_id", "is_weekend", "hour_of_day"]),
    "weekday_profile": (jobs.weekday_profile, R.WEEKDAY_PROFILE_SQL, ["site_id", "day_of_week"]),
    "peak_comparison": (jobs.peak_comparison, R.PEAK_COMPARISON_SQL, ["site_id"]),
    "peak_hour_list": (jobs.peak_hour_list, R.PEAK_HOUR_LIST_SQL, ["site_id"]),
    "session_heatmap": (jobs.session_heatmap, R.SESSION_HEATMAP_SQL, ["site_id", "hour_of_day"]),
    "utilization_bands": (jobs.utilization_bands, R.UTILIZATION_BANDS_SQL, ["site_id", "band"]),
    "regime_distribution": (jobs.regime_distribution, R.REGIME_DISTRIBUTION_SQL, ["site_id", "regime"]),
    "sessions_revenue_r2": (jobs.sessions_revenue_r2, R.SESSIONS_REVENUE_R2_SQL, ["site_id"]),
    "cumulative_revenue": (jobs.cumulative_revenue, R.CUMULATIVE_REVENUE_SQL, STEP),
    "ordered_split": (jobs.ordered_split, R.ORDERED_SPLIT_SQL, STEP),
    "classify_regimes": (jobs.classify_regimes, R.CLASSIFY_REGIMES_SQL, STEP),
    "step_economics": (jobs.step_economics, R.STEP_ECONOMICS_SQL, STEP),
    "describe_slots": (jobs.describe_slots, R.DESCRIBE_SLOTS_SQL, ["site_id", "column"]),
    "slot_histograms": (jobs.slot_histograms, R.SLOT_HISTOGRAMS_SQL, ["site_id", "measure", "bin"]),
    "split_regime_distribution": (jobs.split_regime_distribution, R.SPLIT_REGIME_DISTRIBUTION_SQL,
                                  ["site_id", "split", "regime"]),
    "standin_forecast_accuracy": (jobs.standin_forecast_accuracy, R.STANDIN_FORECAST_ACCURACY_SQL, ["site_id"]),
    "fixed_tariff_outcomes": (jobs.fixed_tariff_outcomes, R.FIXED_TARIFF_OUTCOMES_SQL, RUN_STEP),
    "scenario_sweep": (jobs.scenario_sweep, R.SCENARIO_SWEEP_SQL, RUN),
    "outcomes_with_slots": (jobs.outcomes_with_slots, R.OUTCOMES_WITH_SLOTS_SQL, RUN_STEP),
    "revenue_gain": (jobs.revenue_gain, R.REVENUE_GAIN_SQL, RUN),
    "utilization_change": (jobs.utilization_change, R.UTILIZATION_CHANGE_SQL, RUN),
    "customer_response": (jobs.customer_response, R.CUSTOMER_RESPONSE_SQL, RUN),
    "pricing_efficiency": (jobs.pricing_efficiency, R.PRICING_EFFICIENCY_SQL, RUN),
    "off_peak_uplift": (jobs.off_peak_uplift, R.OFF_PEAK_UPLIFT_SQL, RUN),
    "wait_reduction": (jobs.wait_reduction, R.WAIT_REDUCTION_SQL, RUN),
    "kpi_scorecard": (jobs.kpi_scorecard, R.KPI_SCORECARD_SQL, RUN),
    "outcome_regime_distribution": (jobs.outcome_regime_distribution, R.OUTCOME_REGIME_DISTRIBUTION_SQL,
                                    ["run_id", "regime"]),
    "run_summary": (jobs.run_summary, R.RUN_SUMMARY_SQL, RUN),
    "outcome_trajectory": (jobs.outcome_trajectory, R.OUTCOME_TRAJECTORY_SQL, RUN_STEP),
    "recent_history": (jobs.recent_history, R.RECENT_HISTORY_SQL, RUN_STEP),
    "rule_deltas": (jobs.rule_deltas, R.RULE_DELTAS_SQL, RUN_STEP),
    "convergence_checks": (jobs.convergence_checks, R.CONVERGENCE_CHECKS_SQL, RUN_STEP),
    "convergence_point": (jobs.convergence_point, R.CONVERGENCE_POINT_SQL, RUN),
}
DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duckdb_over(os.path.join(data_root, name)) for name in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, connections, dataset, name):
    job, sql, keys = CASES[name]
    actual = job(spark, os.path.join(data_root, dataset)).toPandas()
    expected = connections[dataset].execute(sql).df()[list(actual.columns)]
    if keys is None:
        assert_same_rows(actual, expected)
    else:
        assert_frames_match(actual, expected, keys)
