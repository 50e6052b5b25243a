"""Reference SQL for DuckDB over the raw tables (registered as views under their
table names, session time zone UTC), used to check the Spark jobs.

Each constant is a complete query named for what it computes. They share the
common table expressions below, which restate the pipeline plainly: cleaned
sessions, current readings, the telemetry and session profiles, and the slot
base.
"""

_SESSIONS = r"""
sessions_raw AS (
  SELECT session_id, site_id, station_id, connection_time, disconnect_time, kwh_delivered
  FROM charge_sessions
), parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(connection_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
           AND try_cast(substr(connection_time, 1, 10) AS DATE) IS NOT NULL
        THEN try_strptime(replace(connection_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
      WHEN regexp_full_match(connection_time, '[A-Z][a-z]{2}, \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT')
        THEN try_strptime(substr(connection_time, 6) , '%d %b %Y %H:%M:%S GMT')::TIMESTAMP AT TIME ZONE 'UTC'
    END AS c_ts,
    CASE
      WHEN regexp_full_match(disconnect_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
           AND try_cast(substr(disconnect_time, 1, 10) AS DATE) IS NOT NULL
        THEN try_strptime(replace(disconnect_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
      WHEN regexp_full_match(disconnect_time, '[A-Z][a-z]{2}, \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT')
        THEN try_strptime(substr(disconnect_time, 6) , '%d %b %Y %H:%M:%S GMT')::TIMESTAMP AT TIME ZONE 'UTC'
    END AS d_ts
  FROM sessions_raw
), sessions AS (
  SELECT session_id, site_id, coalesce(station_id, 'unknown') AS station_id,
         timezone('UTC', c_ts) AS connect_ts, timezone('UTC', d_ts) AS disconnect_ts,
         coalesce(kwh_delivered, 0.0) AS kwh,
         hour(timezone('UTC', c_ts))::INT AS hour_of_day,
         (isodow(timezone('UTC', c_ts)) - 1)::INT AS day_of_week,
         CASE WHEN c_ts IS NOT NULL THEN (isodow(timezone('UTC', c_ts)) >= 6)::INT END AS is_weekend
  FROM parsed WHERE session_id IS NOT NULL
)"""

_SESSION_SLOTS = r"""
timed AS (SELECT * FROM sessions WHERE connect_ts IS NOT NULL),
hour_counts AS (
  SELECT site_id, hour_of_day, count(*) AS sessions FROM timed GROUP BY 1, 2
), peak_hours AS (
  SELECT site_id, hour_of_day, sessions, threshold FROM (
    SELECT *, quantile_cont(sessions, 0.75) OVER (PARTITION BY site_id) AS threshold FROM hour_counts)
  WHERE sessions >= threshold
), session_slots AS (
  SELECT t.site_id, t.hour_of_day, t.day_of_week, (t.day_of_week >= 5)::INT AS is_weekend,
         CASE WHEN p.site_id IS NOT NULL THEN 1 ELSE 0 END AS is_peak_hour,
         count(*) AS session_count, sum(kwh) AS session_kwh, avg(kwh) AS session_avg_kwh,
         sum(kwh) * 15.0 AS session_revenue
  FROM timed t LEFT JOIN peak_hours p USING (site_id, hour_of_day)
  GROUP BY 1, 2, 3, 4, 5
)"""

_READINGS = r"""
clock AS (
  SELECT tick, make_timestamp(year, month, day, hour, minute, second::DOUBLE) AS ts FROM tick_clock
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id, tick
                                 ORDER BY received_at DESC, occupancy DESC NULLS LAST,
                                          volume DESC NULLS LAST, site_id DESC) AS rn
    FROM zone_readings) WHERE rn = 1
), current_readings AS (
  SELECT l.site_id, l.zone_id, l.tick, c.ts, l.occupancy, l.volume, l.received_at,
         z.charger_count, z.fast_count, z.area_km2, z.is_cbd, z.dynamic_pricing,
         hour(c.ts)::INT AS hour_of_day, (isodow(c.ts) - 1)::INT AS day_of_week,
         CASE WHEN c.ts IS NOT NULL THEN (isodow(c.ts) >= 6)::INT END AS is_weekend
  FROM latest l LEFT JOIN clock c USING (tick) LEFT JOIN zone_info z USING (zone_id)
), zone_util AS (
  SELECT *, CASE WHEN charger_count > 0 THEN occupancy / charger_count END AS utilization
  FROM current_readings
), blended AS (
  SELECT site_id, tick, ts, count(utilization) AS zones,
         0.4 * avg(utilization) + 0.6 * quantile_cont(utilization, 0.9) AS u
  FROM zone_util WHERE utilization IS NOT NULL GROUP BY site_id, tick, ts
), hourly AS (
  SELECT site_id, date_trunc('hour', ts) AS hour_start, count(*) AS ticks, avg(u) AS u_hour
  FROM blended WHERE ts IS NOT NULL GROUP BY 1, 2
), util_slots AS (
  SELECT site_id, hour(hour_start)::INT AS hour_of_day, (isodow(hour_start) - 1)::INT AS day_of_week,
         count(*) AS hours, avg(u_hour) AS zone_utilization
  FROM hourly GROUP BY 1, 2, 3
), rolling AS (
  SELECT *, avg(volume) OVER (PARTITION BY zone_id ORDER BY tick
                              RANGE BETWEEN 35 PRECEDING AND CURRENT ROW) AS rolling_3h_volume
  FROM current_readings
), vol_slots AS (
  SELECT site_id, hour_of_day, day_of_week, coalesce(sum(volume), 0.0) AS total_volume,
         avg(rolling_3h_volume) AS rolling_3h_volume
  FROM rolling WHERE ts IS NOT NULL GROUP BY 1, 2, 3
), pressure AS (
  SELECT *,
    coalesce(greatest(CASE WHEN charger_count > 0 THEN occupancy / charger_count END - 1, 0.0), 0.0)
      AS queue_length_proxy,
    coalesce(CASE WHEN area_km2 <> 0 THEN occupancy / area_km2 END, 0.0) AS occupancy_density
  FROM current_readings
), occ_slots AS (
  SELECT site_id, hour_of_day, day_of_week, avg(queue_length_proxy) AS queue_length_proxy,
         avg(occupancy_density) AS occupancy_density, avg(charger_count) AS mean_capacity,
         avg(fast_count) AS mean_fast_count,
         arg_min(is_cbd, zone_id) FILTER (WHERE is_cbd IS NOT NULL) AS is_cbd,
         arg_min(dynamic_pricing, zone_id) FILTER (WHERE dynamic_pricing IS NOT NULL) AS dynamic_pricing
  FROM pressure WHERE ts IS NOT NULL GROUP BY 1, 2, 3
), telemetry_slots AS (
  SELECT u.site_id, u.hour_of_day, u.day_of_week, (u.day_of_week >= 5)::INT AS is_weekend,
         u.zone_utilization,
         coalesce(v.total_volume, 0.0) AS total_volume, coalesce(v.rolling_3h_volume, 0.0) AS rolling_3h_volume,
         coalesce(o.queue_length_proxy, 0.0) AS queue_length_proxy,
         coalesce(o.occupancy_density, 0.0) AS occupancy_density,
         coalesce(o.mean_capacity, 0.0) AS mean_capacity, coalesce(o.mean_fast_count, 0.0) AS mean_fast_count,
         coalesce(o.is_cbd, 0) AS is_cbd, coalesce(o.dynamic_pricing, 0) AS dynamic_pricing
  FROM util_slots u
  LEFT JOIN vol_slots v USING (site_id, hour_of_day, day_of_week)
  LEFT JOIN occ_slots o USING (site_id, hour_of_day, day_of_week)
)"""

_BASE = r"""
base AS (
  SELECT s.site_id,
         (row_number() OVER (PARTITION BY s.site_id ORDER BY s.hour_of_day, s.day_of_week) - 1)::INT AS time_step,
         s.hour_of_day, s.day_of_week, s.is_weekend, s.is_peak_hour, s.session_count, s.session_kwh,
         s.session_avg_kwh, s.session_revenue, t.zone_utilization, t.total_volume, t.rolling_3h_volume,
         t.queue_length_proxy, t.occupancy_density, t.mean_capacity, t.mean_fast_count, t.is_cbd,
         t.dynamic_pricing
  FROM session_slots s JOIN telemetry_slots t USING (site_id, hour_of_day, day_of_week)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_ALL = _with(_SESSIONS, _SESSION_SLOTS, _READINGS, _BASE)

CLEAN_SESSIONS_SQL = _with(_SESSIONS) + "\nSELECT * FROM sessions"
SESSION_PEAK_HOURS_SQL = _with(_SESSIONS, _SESSION_SLOTS) + "\nSELECT * FROM peak_hours"
SESSION_SLOTS_SQL = _with(_SESSIONS, _SESSION_SLOTS) + "\nSELECT * FROM session_slots"
CURRENT_READINGS_SQL = _with(_READINGS) + "\nSELECT * FROM current_readings"
ZONE_TICK_UTILIZATION_SQL = _with(_READINGS) + "\nSELECT site_id, zone_id, tick, ts, utilization FROM zone_util"
ZONE_TICK_PRESSURE_SQL = _with(_READINGS) + (
    "\nSELECT site_id, zone_id, tick, ts, queue_length_proxy, occupancy_density FROM pressure")
ROLLING_ZONE_VOLUME_SQL = _with(_READINGS) + (
    "\nSELECT site_id, zone_id, tick, volume, rolling_3h_volume FROM rolling")
BLENDED_TICK_UTILIZATION_SQL = _with(_READINGS) + "\nSELECT * FROM blended"
HOURLY_UTILIZATION_SQL = _with(_READINGS) + """
SELECT site_id, hour_start, ticks, u_hour, hour(hour_start)::INT AS hour_of_day,
       (isodow(hour_start) - 1)::INT AS day_of_week, (isodow(hour_start) >= 6)::INT AS is_weekend
FROM hourly"""
SLOT_UTILIZATION_SQL = _with(_READINGS) + """
SELECT site_id, hour_of_day, day_of_week, (day_of_week >= 5)::INT AS is_weekend, hours, zone_utilization
FROM util_slots"""
VOLUME_SLOTS_SQL = _with(_READINGS) + """
SELECT site_id, hour_of_day, day_of_week, (day_of_week >= 5)::INT AS is_weekend, total_volume, rolling_3h_volume
FROM vol_slots"""
OCCUPANCY_SLOTS_SQL = _with(_READINGS) + """
SELECT site_id, hour_of_day, day_of_week, (day_of_week >= 5)::INT AS is_weekend, queue_length_proxy,
       occupancy_density, mean_capacity, mean_fast_count, is_cbd, dynamic_pricing
FROM occ_slots"""
TELEMETRY_SLOTS_SQL = _with(_READINGS) + "\nSELECT * FROM telemetry_slots"
SLOT_BASE_SQL = _ALL + "\nSELECT * FROM base"

_TARIFF = r"""
priced AS (
  SELECT *, CASE WHEN zone_utilization > 0.48 THEN 'surge' WHEN zone_utilization < 0.36 THEN 'discount'
                 WHEN zone_utilization IS NOT NULL THEN 'neutral' END AS regime
  FROM base
), priced2 AS (
  SELECT *, least(greatest(CASE regime
              WHEN 'surge' THEN 15.0 * (1 + 4.0 * (zone_utilization - 0.48))
              WHEN 'discount' THEN 15.0 - 4.0 * (0.36 - zone_utilization)
              WHEN 'neutral' THEN 15.0 * (1 + 0.1 * (zone_utilization - 0.36) / (0.48 - 0.36)) END,
            10.0), 22.0) AS price,
         CASE WHEN total_volume > 0 THEN total_volume ELSE greatest(1.0, session_kwh / 9.0) END AS v
  FROM priced
), priced3 AS (
  SELECT *, CASE regime WHEN 'surge' THEN greatest(-0.25 * (price - 15.0) / 15.0, -0.30)
                        WHEN 'discount' THEN least(-0.25 * (price - 15.0) / 15.0, 0.40)
                        WHEN 'neutral' THEN least(greatest(-0.25 * (price - 15.0) / 15.0, -0.25), 0.25) END AS shift
  FROM priced2
)"""

HOURLY_TARIFF_QUOTE_SQL = _with(_SESSIONS, _SESSION_SLOTS, _READINGS, _BASE, _TARIFF) + """
SELECT site_id, time_step, hour_of_day, day_of_week, regime, price, shift,
       9.0 * 15.0 * v AS revenue_flat,
       9.0 * price * greatest(0.01 * v, v * (1 + shift)) AS revenue_new,
       100.0 * (9.0 * price * greatest(0.01 * v, v * (1 + shift)) - 9.0 * 15.0 * v) / (9.0 * 15.0 * v) AS gain_pct
FROM priced3"""

CLASSIFY_REGIMES_SQL = _with(_SESSIONS, _SESSION_SLOTS, _READINGS, _BASE, _TARIFF) + """
SELECT site_id, time_step, zone_utilization, regime FROM priced"""

PREPARE_SLOTS_SQL = _ALL + """
SELECT site_id, time_step,
       CASE WHEN session_kwh > 0 THEN session_revenue / session_kwh ELSE 0.0 END AS revenue_per_kwh,
       last_value(zone_utilization IGNORE NULLS) OVER w AS zone_utilization_filled,
       last_value(queue_length_proxy IGNORE NULLS) OVER w AS queue_filled
FROM base
WINDOW w AS (PARTITION BY site_id ORDER BY time_step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SLOT_SESSION_RATIOS_SQL = _ALL + """
SELECT site_id, time_step,
       CASE WHEN session_count <> 0 THEN session_revenue / session_count END AS revenue_per_session,
       CASE WHEN session_count <> 0 THEN session_kwh / session_count END AS kwh_per_session
FROM base"""

SLOT_QUEUE_ESTIMATE_SQL = _ALL + """
SELECT site_id, time_step, q AS queue_estimate, avg(q) OVER (PARTITION BY site_id) AS baseline_queue
FROM (SELECT *, CASE WHEN zone_utilization IS NOT NULL THEN greatest(0.0, 10 * (zone_utilization - 0.5)) END AS q
      FROM base)"""

UTILIZATION_PEAK_HOURS_SQL = _ALL + """
SELECT site_id, hour_of_day, mean_utilization, threshold FROM (
  SELECT *, quantile_cont(mean_utilization, 0.75) OVER (PARTITION BY site_id) AS threshold
  FROM (SELECT site_id, hour_of_day, avg(zone_utilization) AS mean_utilization FROM base GROUP BY 1, 2)
  WHERE mean_utilization IS NOT NULL)
WHERE mean_utilization >= threshold"""

CALIBRATE_THRESHOLDS_SQL = _ALL + """
SELECT site_id, quantile_cont(zone_utilization, 0.25) AS low_threshold,
       quantile_cont(zone_utilization, 0.75) AS high_threshold
FROM base WHERE zone_utilization IS NOT NULL GROUP BY site_id"""

HEADLINE_TOTALS_SQL = _ALL + """
SELECT site_id, count(*) AS slots, sum(session_count) AS total_sessions, sum(session_kwh) AS total_kwh,
       sum(session_revenue) AS total_revenue, avg(session_count) AS mean_sessions, avg(session_kwh) AS mean_kwh,
       avg(session_revenue) AS mean_revenue, avg(zone_utilization) AS mean_u, stddev_samp(zone_utilization) AS std_u,
       min(zone_utilization) AS min_u, max(zone_utilization) AS max_u, min(time_step) AS min_step,
       max(time_step) AS max_step,
       avg(CASE WHEN session_count <> 0 THEN session_revenue / session_count END) AS mean_revenue_per_session,
       avg(CASE WHEN session_count <> 0 THEN session_kwh / session_count END) AS mean_kwh_per_session
FROM base GROUP BY site_id"""

INTRADAY_PROFILE_SQL = _ALL + """
SELECT site_id, hour_of_day, avg(session_count) AS mean_sessions, stddev_samp(session_count) AS std_sessions,
       avg(zone_utilization) AS mean_u, stddev_samp(zone_utilization) AS std_u,
       avg(session_revenue) AS mean_revenue, sum(session_kwh) AS total_kwh
FROM base GROUP BY 1, 2"""

WEEKEND_PROFILE_SQL = _ALL + """
SELECT site_id, is_weekend, hour_of_day, avg(session_count) AS mean_sessions, avg(zone_utilization) AS mean_u
FROM base GROUP BY GROUPING SETS ((site_id, is_weekend, hour_of_day), (site_id, is_weekend))"""

WEEKDAY_PROFILE_SQL = _ALL + """
SELECT site_id, day_of_week, count(*) AS slots, avg(session_count) AS mean_sessions FROM base GROUP BY 1, 2"""

PEAK_COMPARISON_SQL = _ALL + """
SELECT site_id, peak_sessions, off_sessions, peak_u, off_u, peak_revenue, off_revenue,
       CASE WHEN off_sessions <> 0 THEN (peak_sessions / off_sessions - 1) * 100 END AS sessions_uplift_pct,
       CASE WHEN off_u <> 0 THEN (peak_u / off_u - 1) * 100 END AS u_uplift_pct,
       CASE WHEN off_revenue <> 0 THEN (peak_revenue / off_revenue - 1) * 100 END AS revenue_uplift_pct,
       peak_slot_share, peak_session_share
FROM (
  SELECT site_id,
    avg(session_count) FILTER (WHERE is_peak_hour = 1) AS peak_sessions,
    avg(session_count) FILTER (WHERE is_peak_hour <> 1) AS off_sessions,
    avg(zone_utilization) FILTER (WHERE is_peak_hour = 1) AS peak_u,
    avg(zone_utilization) FILTER (WHERE is_peak_hour <> 1) AS off_u,
    avg(session_revenue) FILTER (WHERE is_peak_hour = 1) AS peak_revenue,
    avg(session_revenue) FILTER (WHERE is_peak_hour <> 1) AS off_revenue,
    count(*) FILTER (WHERE is_peak_hour = 1) / count(*) AS peak_slot_share,
    CASE WHEN sum(session_count) <> 0
         THEN coalesce(sum(session_count) FILTER (WHERE is_peak_hour = 1), 0) / sum(session_count) END
      AS peak_session_share
  FROM base GROUP BY site_id)"""

PEAK_HOUR_LIST_SQL = _ALL + """
SELECT site_id,
       coalesce(list_sort(list(DISTINCT hour_of_day) FILTER (WHERE is_peak_hour = 1)), []) AS peak_hours,
       len(coalesce(list(DISTINCT hour_of_day) FILTER (WHERE is_peak_hour = 1), [])) AS peak_hour_count
FROM base GROUP BY site_id"""

SESSION_HEATMAP_SQL = _ALL + """
SELECT site_id, hour_of_day,
""" + ",\n".join(f"       avg(session_count) FILTER (WHERE day_of_week = {d}) AS d{d}" for d in range(7)) + """
FROM base GROUP BY 1, 2"""

UTILIZATION_BANDS_SQL = _ALL + """
SELECT b.site_id, b.band, b.count, b.count / b.slots AS share FROM (
  SELECT site_id, count(*) AS slots,
         count(*) FILTER (WHERE zone_utilization > 0 AND zone_utilization <= 0.30) AS discount,
         count(*) FILTER (WHERE zone_utilization > 0.30 AND zone_utilization <= 0.80) AS neutral,
         count(*) FILTER (WHERE zone_utilization > 0.80 AND zone_utilization <= 1) AS surge
  FROM base GROUP BY site_id) UNPIVOT (count FOR band IN (discount, neutral, surge)) AS b"""

REGIME_DISTRIBUTION_SQL = _ALL + """
SELECT r.site_id, r.regime, r.count, r.count / r.slots AS share FROM (
  SELECT site_id, count(*) AS slots,
         count(*) FILTER (WHERE zone_utilization > 0.48) AS surge,
         count(*) FILTER (WHERE NOT (zone_utilization > 0.48) AND NOT (zone_utilization < 0.36)
                           OR zone_utilization IS NULL) AS neutral,
         count(*) FILTER (WHERE zone_utilization < 0.36) AS discount
  FROM base GROUP BY site_id) UNPIVOT (count FOR regime IN (surge, neutral, discount)) AS r"""

SESSIONS_REVENUE_R2_SQL = _ALL + """
SELECT site_id, CASE WHEN count(*) >= 2 AND stddev_samp(session_count) > 0 AND stddev_samp(session_revenue) > 0
                     THEN power(corr(session_count, session_revenue), 2) END AS r2
FROM base GROUP BY site_id"""

CUMULATIVE_REVENUE_SQL = _ALL + """
SELECT site_id, time_step, session_revenue,
       sum(session_revenue) OVER (PARTITION BY site_id ORDER BY time_step
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM base"""

ORDERED_SPLIT_SQL = _ALL + """
SELECT site_id, time_step, CASE WHEN pos >= n_train THEN 'test' ELSE 'train' END AS split,
       CASE WHEN pos >= n_train THEN (pos - n_train)::INT END AS step
FROM (SELECT site_id, time_step, row_number() OVER (PARTITION BY site_id ORDER BY time_step) - 1 AS pos,
             count(*) OVER (PARTITION BY site_id) AS n,
             floor(count(*) OVER (PARTITION BY site_id) * 0.6) AS n_train
      FROM base)
WHERE n - n_train >= 10"""

STEP_ECONOMICS_SQL = _ALL + """
, fc AS (
  SELECT *, zone_utilization AS u_actual,
         time_step = min(time_step) OVER (PARTITION BY site_id) AS first_row,
         lag(zone_utilization) OVER (PARTITION BY site_id ORDER BY time_step) AS prev_u
  FROM base
), fc2 AS (
  SELECT *, CASE WHEN first_row THEN least(greatest(zone_utilization, 0.0), 1.0)
                 ELSE least(greatest(prev_u, 0.0), 1.0) END AS u_pred FROM fc
), r AS (
  SELECT *, CASE WHEN u_pred > 0.48 THEN 'surge' WHEN u_pred < 0.36 THEN 'discount'
                 WHEN u_pred IS NOT NULL THEN 'neutral' END AS regime,
         CASE WHEN total_volume > 0 THEN total_volume ELSE greatest(1.0, session_kwh / 9.0) END AS v,
         CASE WHEN u_actual IS NOT NULL THEN greatest(0.0, 10 * (u_actual - 0.5)) END AS q_actual
  FROM fc2
), p AS (
  SELECT *, least(greatest(CASE regime
              WHEN 'surge' THEN 15.0 * (1 + 4.0 * (u_pred - 0.48))
              WHEN 'discount' THEN 15.0 - 4.0 * (0.36 - u_pred)
              WHEN 'neutral' THEN 15.0 * (1 + 0.1 * (u_pred - 0.36) / (0.12)) END, 10.0), 22.0) AS p_new,
         avg(q_actual) OVER (PARTITION BY site_id) AS qb
  FROM r
), s AS (
  SELECT *, CASE regime WHEN 'surge' THEN greatest(-0.25 * (p_new - 15.0) / 15.0, -0.30)
                        WHEN 'discount' THEN least(-0.25 * (p_new - 15.0) / 15.0, 0.40)
                        WHEN 'neutral' THEN least(greatest(-0.25 * (p_new - 15.0) / 15.0, -0.25), 0.25) END
           AS demand_shift
  FROM p
), m AS (
  SELECT *, 9.0 * 15.0 * v AS revenue_baseline,
         9.0 * p_new * greatest(0.01 * v, v * (1 + demand_shift)) AS revenue_new,
         least(greatest(u_actual + 0.1 * demand_shift, 0.0), 1.0) AS utilization_new
  FROM s
), g AS (
  SELECT *, CASE WHEN revenue_new IS NOT NULL THEN
              CASE WHEN revenue_baseline = 0 THEN 0.0
                   ELSE 100.0 * (revenue_new - revenue_baseline) / revenue_baseline END END AS revenue_gain_pct,
         least(100.0 * (q_actual - qb) / greatest(qb, 0.1), 100.0) AS cong
  FROM m
)
SELECT site_id, time_step, u_pred, u_actual, regime, p_new, demand_shift, revenue_baseline, revenue_new,
       revenue_gain_pct, revenue_new / (9.0 * v) AS pricing_efficiency, utilization_new, q_actual,
       0.33 * revenue_gain_pct + 0.33 * (100.0 * (utilization_new - u_actual)) - 0.34 * cong AS reward,
       revenue_gain_pct AS reward_revenue_component,
       100.0 * (utilization_new - u_actual) AS reward_utilization_component,
       cong AS reward_congestion_component
FROM g"""

TICK_TIMES_SQL = """
SELECT tick, ts, hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week,
       (isodow(ts) >= 6)::INT AS is_weekend,
       row_number() OVER (ORDER BY ts NULLS LAST, tick) AS position
FROM (SELECT tick, make_timestamp(year, month, day, hour, minute, second::DOUBLE) AS ts FROM tick_clock)"""

VALIDATE_RUN_PARAMS_SQL = """
WITH runs AS (
  SELECT DISTINCT run_id, site_id, coalesce(base_price, 15.0) AS base_price,
         coalesce(price_floor, 10.0) AS price_floor, coalesce(price_cap, 22.0) AS price_cap,
         coalesce(low_threshold, 0.36) AS low_threshold, coalesce(high_threshold, 0.48) AS high_threshold,
         coalesce(epsilon, 0.25) AS epsilon, coalesce(alpha, 4.0) AS alpha, coalesce(beta, 4.0) AS beta,
         coalesce(learning_rate, 0.1) AS learning_rate, coalesce(lr_decay, 0.001) AS lr_decay,
         coalesce(train_ratio, 0.6) AS train_ratio, split_seed, advice_enabled
  FROM tariff_runs
), checked AS (
  SELECT *, CASE
      WHEN NOT (price_floor > 0 AND price_floor < price_cap) THEN 'bounds'
      WHEN NOT (price_floor <= base_price AND base_price <= price_cap) THEN 'baseline'
      WHEN NOT (low_threshold > 0 AND low_threshold < high_threshold AND high_threshold < 1) THEN 'thresholds'
      WHEN NOT (epsilon BETWEEN 0.1 AND 5) THEN 'epsilon'
      WHEN NOT (alpha BETWEEN 1 AND 10) THEN 'alpha'
      WHEN NOT (beta BETWEEN 1 AND 10) THEN 'beta' END AS reason
  FROM runs
)
SELECT *, reason IS NULL AS is_valid FROM checked"""

SESSION_QUALITY_REPORT_SQL = _with(_SESSIONS) + """
, ids AS (SELECT session_id, count(*) AS n FROM charge_sessions WHERE session_id IS NOT NULL GROUP BY 1)
SELECT p.site_id, count(*) AS raw_rows,
       count(*) FILTER (WHERE p.session_id IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL) AS kept_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL AND p.station_id IS NULL) AS unknown_station_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL AND p.kwh_delivered IS NULL) AS null_kwh_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL AND p.c_ts IS NULL) AS bad_connect_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL AND p.d_ts IS NULL) AS bad_disconnect_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL AND p.d_ts < p.c_ts) AS reversed_rows,
       count(*) FILTER (WHERE p.session_id IS NOT NULL AND i.n > 1) AS repeated_id_rows
FROM parsed p LEFT JOIN ids i USING (session_id) GROUP BY p.site_id"""

READING_QUALITY_REPORT_SQL = """
WITH clock AS (
  SELECT tick, make_timestamp(year, month, day, hour, minute, second::DOUBLE) AS ts FROM tick_clock
), tagged AS (
  SELECT r.*, c.ts, c.tick IS NOT NULL AS clocked, z.zone_id IS NOT NULL AS known, z.charger_count
  FROM zone_readings r LEFT JOIN clock c USING (tick) LEFT JOIN zone_info z USING (zone_id)
), distinct_rows AS (
  SELECT site_id, zone_id, tick, count(*) AS versions FROM (SELECT DISTINCT * FROM zone_readings)
  GROUP BY 1, 2, 3
), rep AS (
  SELECT site_id, sum(versions) AS distinct_rows, count(*) FILTER (WHERE versions >= 2) AS corrected_keys
  FROM distinct_rows GROUP BY 1
)
SELECT t.site_id, count(*) AS raw_rows, count(*) - any_value(rep.distinct_rows) AS exact_repeat_rows,
       any_value(rep.corrected_keys) AS corrected_keys,
       count(*) FILTER (WHERE t.ts IS NOT NULL AND
                        epoch_us(t.received_at::TIMESTAMP) - epoch_us(t.ts + INTERVAL 300 SECOND) > 3600000000)
         AS late_rows,
       count(*) FILTER (WHERE NOT t.clocked) AS unclocked_rows,
       count(*) FILTER (WHERE NOT t.known) AS unknown_zone_rows,
       count(*) FILTER (WHERE t.occupancy IS NULL) AS null_occupancy_rows,
       count(*) FILTER (WHERE t.volume IS NULL) AS null_volume_rows,
       count(*) FILTER (WHERE t.occupancy > t.charger_count) AS overloaded_rows
FROM tagged t JOIN rep USING (site_id) GROUP BY t.site_id"""

_RUNS = r"""
runs_filled AS (
  SELECT DISTINCT run_id, site_id, coalesce(base_price, 15.0) AS base_price,
         coalesce(price_floor, 10.0) AS price_floor, coalesce(price_cap, 22.0) AS price_cap,
         coalesce(low_threshold, 0.36) AS low_threshold, coalesce(high_threshold, 0.48) AS high_threshold,
         coalesce(epsilon, 0.25) AS epsilon, coalesce(alpha, 4.0) AS alpha, coalesce(beta, 4.0) AS beta,
         coalesce(learning_rate, 0.1) AS learning_rate, coalesce(lr_decay, 0.001) AS lr_decay,
         coalesce(train_ratio, 0.6) AS train_ratio, split_seed, advice_enabled
  FROM tariff_runs
), runs AS (
  SELECT * FROM runs_filled
  WHERE price_floor > 0 AND price_floor < price_cap AND price_floor <= base_price AND base_price <= price_cap
    AND low_threshold > 0 AND low_threshold < high_threshold AND high_threshold < 1
    AND epsilon BETWEEN 0.1 AND 5 AND alpha BETWEEN 1 AND 10 AND beta BETWEEN 1 AND 10
)"""

_OUTCOMES = r"""
lagged AS (
  SELECT *, count(*) OVER (PARTITION BY site_id) AS n_slots,
         CASE WHEN time_step = min(time_step) OVER (PARTITION BY site_id) THEN zone_utilization
              ELSE lag(zone_utilization) OVER (PARTITION BY site_id ORDER BY time_step) END AS prev_u
  FROM base
), run_rows AS (
  SELECT r.run_id, r.base_price, r.price_floor, r.price_cap, r.low_threshold AS lo, r.high_threshold AS hi,
         r.epsilon, r.alpha, r.beta, l.*, (l.time_step - floor(l.n_slots * r.train_ratio))::INT AS step,
         least(greatest(l.prev_u, 0.0), 1.0) AS u_pred, l.zone_utilization AS u_actual
  FROM runs r JOIN lagged l USING (site_id)
  WHERE l.n_slots - floor(l.n_slots * r.train_ratio) >= 10 AND l.time_step >= floor(l.n_slots * r.train_ratio)
), o1 AS (
  SELECT *, CASE WHEN u_pred > hi THEN 'surge' WHEN u_pred < lo THEN 'discount'
                 WHEN u_pred IS NOT NULL THEN 'neutral' END AS regime,
         CASE WHEN total_volume > 0 THEN total_volume ELSE greatest(1.0, session_kwh / 9.0) END AS v,
         CASE WHEN u_actual IS NOT NULL THEN greatest(0.0, 10 * (u_actual - 0.5)) END AS q_actual,
         CASE WHEN u_pred IS NOT NULL THEN greatest(0.0, 10 * (u_pred - 0.5)) END AS q_pred
  FROM run_rows
), o2 AS (
  SELECT *, least(greatest(CASE regime
              WHEN 'surge' THEN base_price * (1 + alpha * (u_pred - hi))
              WHEN 'discount' THEN base_price - beta * (lo - u_pred)
              WHEN 'neutral' THEN base_price * (1 + 0.1 * (u_pred - lo) / (hi - lo)) END,
            price_floor), price_cap) AS p_new,
         avg(q_actual) OVER (PARTITION BY run_id) AS qb
  FROM o1
), o3 AS (
  SELECT *, CASE regime
              WHEN 'surge' THEN greatest(-epsilon * (p_new - base_price) / base_price, -0.30)
              WHEN 'discount' THEN least(-epsilon * (p_new - base_price) / base_price, 0.40)
              WHEN 'neutral' THEN least(greatest(-epsilon * (p_new - base_price) / base_price, -0.25), 0.25)
            END AS demand_shift
  FROM o2
), o4 AS (
  SELECT *, 9.0 * base_price * v AS revenue_baseline,
         9.0 * p_new * greatest(0.01 * v, v * (1 + demand_shift)) AS revenue_new,
         least(greatest(u_actual + 0.1 * demand_shift, 0.0), 1.0) AS utilization_new
  FROM o3
), o5 AS (
  SELECT *, CASE WHEN revenue_new IS NOT NULL THEN
              CASE WHEN revenue_baseline = 0 THEN 0.0
                   ELSE 100.0 * (revenue_new - revenue_baseline) / revenue_baseline END END AS revenue_gain_pct,
         least(100.0 * (q_actual - qb) / greatest(qb, 0.1), 100.0) AS cong
  FROM o4
), outcomes AS (
  SELECT run_id, step, time_step, hour_of_day, is_peak_hour, regime, p_new, u_pred, u_actual, q_pred, q_actual,
         demand_shift, revenue_baseline, revenue_new, revenue_gain_pct,
         revenue_new / (9.0 * v) AS pricing_efficiency, utilization_new,
         0.33 * revenue_gain_pct + 0.33 * (100.0 * (utilization_new - u_actual)) - 0.34 * cong AS reward,
         revenue_gain_pct AS reward_revenue_component,
         100.0 * (utilization_new - u_actual) AS reward_utilization_component,
         cong AS reward_congestion_component, epsilon, alpha, beta, true AS fallback_used
  FROM o5
)"""

_RUN_ALL = _with(_SESSIONS, _SESSION_SLOTS, _READINGS, _BASE, _RUNS, _OUTCOMES)

FIXED_TARIFF_OUTCOMES_SQL = _RUN_ALL + "\nSELECT * FROM outcomes"

SCENARIO_SWEEP_SQL = _with(_SESSIONS, _SESSION_SLOTS, _READINGS, _BASE, _RUNS) + r"""
, priced AS (
  SELECT r.run_id, r.site_id, b.time_step IS NOT NULL AS has_slot, r.base_price, r.price_floor, r.price_cap,
         r.epsilon, b.zone_utilization AS u,
         CASE WHEN b.zone_utilization > r.high_threshold THEN 'surge'
              WHEN b.zone_utilization < r.low_threshold THEN 'discount'
              WHEN b.zone_utilization IS NOT NULL THEN 'neutral' END AS regime,
         r.low_threshold AS lo, r.high_threshold AS hi, r.alpha, r.beta,
         CASE WHEN b.total_volume > 0 THEN b.total_volume ELSE greatest(1.0, b.session_kwh / 9.0) END AS v
  FROM runs r LEFT JOIN base b USING (site_id)
), p2 AS (
  SELECT *, least(greatest(CASE regime
              WHEN 'surge' THEN base_price * (1 + alpha * (u - hi))
              WHEN 'discount' THEN base_price - beta * (lo - u)
              WHEN 'neutral' THEN base_price * (1 + 0.1 * (u - lo) / (hi - lo)) END,
            price_floor), price_cap) AS price
  FROM priced
), p3 AS (
  SELECT *, CASE regime
              WHEN 'surge' THEN greatest(-epsilon * (price - base_price) / base_price, -0.30)
              WHEN 'discount' THEN least(-epsilon * (price - base_price) / base_price, 0.40)
              WHEN 'neutral' THEN least(greatest(-epsilon * (price - base_price) / base_price, -0.25), 0.25)
            END AS shift
  FROM p2
), agg AS (
  SELECT run_id, site_id, count(*) FILTER (WHERE has_slot) AS slots,
         count(*) FILTER (WHERE regime = 'surge') AS surge_slots,
         count(*) FILTER (WHERE regime = 'neutral') AS neutral_slots,
         count(*) FILTER (WHERE regime = 'discount') AS discount_slots,
         coalesce(sum(CASE WHEN has_slot THEN 9.0 * base_price * v END), 0.0) AS revenue_flat,
         coalesce(sum(9.0 * price * greatest(0.01 * v, v * (1 + shift))), 0.0) AS revenue_new
  FROM p3 GROUP BY run_id, site_id
)
SELECT *, CASE WHEN revenue_flat = 0 THEN 0.0 ELSE 100.0 * (revenue_new - revenue_flat) / revenue_flat END AS gain_pct
FROM agg"""

_JOINED = r"""
joined AS (
  SELECT o.run_id, o.step, b.time_step, o.p_new, b.zone_utilization, b.total_volume, b.session_count,
         b.session_kwh, b.is_peak_hour, r.base_price
  FROM outcomes o JOIN runs r USING (run_id) JOIN base b ON b.site_id = r.site_id AND b.time_step = o.time_step
)"""

OUTCOMES_WITH_SLOTS_SQL = _RUN_ALL + "," + _JOINED + """
SELECT run_id, step, time_step, p_new, zone_utilization, total_volume, session_count, session_kwh, is_peak_hour
FROM joined"""

_KPI_JOINED = r"""
rev AS (
  SELECT run_id, sum(9.0 * p_new * total_volume) AS new_revenue, sum(9.0 * base_price * total_volume) AS old_revenue
  FROM joined GROUP BY run_id
), revenue_gain AS (
  SELECT run_id, CASE WHEN old_revenue > 0 THEN 100.0 * (new_revenue - old_revenue) / old_revenue ELSE 0.0 END
           AS revenue_gain_pct, new_revenue, old_revenue
  FROM rev
), util AS (
  SELECT run_id, avg(zone_utilization) AS utilization_before,
         avg(least(greatest(zone_utilization * (1 - 0.25 * (p_new - base_price) / base_price), 0.0), 1.0))
           AS utilization_after
  FROM joined GROUP BY run_id
), utilization_change AS (
  SELECT *, CASE WHEN utilization_before <> 0
                 THEN 100.0 * (utilization_after - utilization_before) / utilization_before END
           AS utilization_change_pct
  FROM util
), customer_response AS (
  SELECT run_id,
         avg(CASE WHEN session_count = 0 OR p_new IS NULL THEN 0.0
                  ELSE 100.0 * abs(0.25 * (base_price - p_new) / base_price * session_count) / session_count END)
           AS customer_response_rate,
         sum(abs(0.25 * (base_price - p_new) / base_price * session_count)) AS sessions_shifted_total
  FROM joined GROUP BY run_id
), eff AS (
  SELECT run_id, any_value(base_price) AS pricing_efficiency_baseline,
         sum(9.0 * p_new * total_volume) AS nr, sum(9.0 * total_volume) AS kwh
  FROM joined GROUP BY run_id
), pricing_efficiency AS (
  SELECT run_id, pricing_efficiency_baseline,
         CASE WHEN kwh <> 0 THEN nr / kwh ELSE 0.0 END AS pricing_efficiency_dynamic,
         100.0 * ((CASE WHEN kwh <> 0 THEN nr / kwh ELSE 0.0 END) - pricing_efficiency_baseline)
           / pricing_efficiency_baseline AS pricing_efficiency_improvement_pct
  FROM eff
), repriced AS (
  SELECT r.run_id, r.low_threshold AS lo, b.is_peak_hour, b.zone_utilization AS u, r.base_price, r.epsilon,
         least(greatest(CASE
           WHEN b.zone_utilization > r.high_threshold THEN r.base_price * (1 + r.alpha * (b.zone_utilization - r.high_threshold))
           WHEN b.zone_utilization < r.low_threshold THEN r.base_price - r.beta * (r.low_threshold - b.zone_utilization)
           WHEN b.zone_utilization IS NOT NULL
             THEN r.base_price * (1 + 0.1 * (b.zone_utilization - r.low_threshold) / (r.high_threshold - r.low_threshold))
           END, r.price_floor), r.price_cap) AS p_sim
  FROM runs r JOIN base b USING (site_id)
), repriced2 AS (
  SELECT *, least(greatest(u * (1 - epsilon * (p_sim - base_price) / base_price), 0.0), 1.0) AS u_after FROM repriced
), off_counts AS (
  SELECT r.run_id, count(*) FILTER (WHERE p.u < p.lo) AS off_peak_before,
         count(*) FILTER (WHERE p.u_after < p.lo) AS off_peak_after
  FROM runs r LEFT JOIN repriced2 p USING (run_id) GROUP BY r.run_id
), off_peak_uplift AS (
  SELECT run_id, off_peak_before, off_peak_after, off_peak_after - off_peak_before AS off_peak_uplift,
         CASE WHEN off_peak_before <> 0 THEN 100.0 * (off_peak_after - off_peak_before) / off_peak_before
              ELSE 0.0 END AS off_peak_uplift_pct
  FROM off_counts
), waits AS (
  SELECT run_id, count(*) FILTER (WHERE is_peak_hour = 1) AS peaks,
         avg(CASE WHEN u IS NOT NULL THEN greatest(0.0, 10 * (u - 0.5)) END) FILTER (WHERE is_peak_hour = 1) AS pb,
         avg(CASE WHEN u IS NOT NULL THEN greatest(0.0, 10 * (u - 0.5)) END) AS ab,
         avg(CASE WHEN u_after IS NOT NULL THEN greatest(0.0, 10 * (u_after - 0.5)) END)
           FILTER (WHERE is_peak_hour = 1) AS pa,
         avg(CASE WHEN u_after IS NOT NULL THEN greatest(0.0, 10 * (u_after - 0.5)) END) AS aa
  FROM repriced2 GROUP BY run_id
), wait_reduction AS (
  SELECT run_id, CASE WHEN peaks > 0 THEN pb ELSE ab END AS queue_before_peak,
         CASE WHEN peaks > 0 THEN pa ELSE aa END AS queue_after_peak,
         (CASE WHEN peaks > 0 THEN pb ELSE ab END) - (CASE WHEN peaks > 0 THEN pa ELSE aa END) AS queue_reduction,
         CASE WHEN (CASE WHEN peaks > 0 THEN pb ELSE ab END) > 0
              THEN 100.0 * ((CASE WHEN peaks > 0 THEN pb ELSE ab END) - (CASE WHEN peaks > 0 THEN pa ELSE aa END))
                   / (CASE WHEN peaks > 0 THEN pb ELSE ab END)
              ELSE 0.0 END AS queue_reduction_pct
  FROM waits
)"""

_KPI_ALL = _RUN_ALL + "," + _JOINED + "," + _KPI_JOINED

REVENUE_GAIN_SQL = _KPI_ALL + "\nSELECT * FROM revenue_gain"
UTILIZATION_CHANGE_SQL = _KPI_ALL + "\nSELECT * FROM utilization_change"
CUSTOMER_RESPONSE_SQL = _KPI_ALL + "\nSELECT * FROM customer_response"
PRICING_EFFICIENCY_SQL = _KPI_ALL + "\nSELECT * FROM pricing_efficiency"
OFF_PEAK_UPLIFT_SQL = _KPI_ALL + "\nSELECT * FROM off_peak_uplift"
WAIT_REDUCTION_SQL = _KPI_ALL + "\nSELECT * FROM wait_reduction"
KPI_SCORECARD_SQL = _KPI_ALL + """
SELECT * FROM revenue_gain JOIN utilization_change USING (run_id) JOIN off_peak_uplift USING (run_id)
JOIN wait_reduction USING (run_id) JOIN customer_response USING (run_id) JOIN pricing_efficiency USING (run_id)"""

OUTCOME_REGIME_DISTRIBUTION_SQL = _RUN_ALL + """
SELECT run_id, regime, count, count / steps AS share FROM (
  SELECT run_id, count(*) AS steps, count(*) FILTER (WHERE regime = 'surge') AS surge,
         count(*) FILTER (WHERE regime = 'neutral') AS neutral,
         count(*) FILTER (WHERE regime = 'discount') AS discount
  FROM outcomes GROUP BY run_id) UNPIVOT (count FOR regime IN (surge, neutral, discount))"""

RUN_SUMMARY_SQL = _RUN_ALL + """
SELECT run_id, count(*) AS steps, avg(revenue_gain_pct) AS mean_gain, avg(reward) AS mean_reward,
       arg_max(epsilon, step) AS final_epsilon, arg_max(alpha, step) AS final_alpha, arg_max(beta, step) AS final_beta
FROM outcomes GROUP BY run_id"""

OUTCOME_TRAJECTORY_SQL = _RUN_ALL + """
SELECT run_id, step, p_new, regime, epsilon, alpha, beta, revenue_gain_pct, revenue_gain_pct >= 0 AS gain_nonnegative,
       100.0 * u_pred AS u_pred_pct
FROM outcomes WHERE step < 168"""

CONVERGENCE_CHECKS_SQL = _RUN_ALL + """
, w AS (
  SELECT run_id, step,
         var_pop(revenue_gain_pct) OVER win AS gv, count(revenue_gain_pct) OVER win AS ng,
         stddev_pop(utilization_new) OVER win AS us, max(utilization_new) OVER win AS um,
         count(utilization_new) OVER win AS nu,
         avg(q_actual) OVER win AS qm, count(q_actual) OVER win AS nq,
         avg(q_actual) OVER (PARTITION BY run_id) AS qb
  FROM outcomes
  WINDOW win AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)
), m AS (
  SELECT run_id, step,
         CASE WHEN step >= 39 AND ng = 40 THEN gv END AS gain_var,
         CASE WHEN step >= 39 THEN 0.0 END AS theta_move,
         CASE WHEN step >= 39 AND nu = 40 THEN us END AS u_std,
         CASE WHEN step >= 39 AND nu = 40 THEN um END AS u_max,
         CASE WHEN step >= 39 AND nq = 40 THEN qm END AS queue_mean, qb
  FROM w
)
SELECT run_id, step, gain_var, theta_move, u_std, u_max, queue_mean,
       coalesce(gain_var < 1 AND theta_move < 0.01 AND u_std < 0.15 AND u_max < 0.80 AND queue_mean < 0.8 * qb, false)
         AS passed
FROM m"""

RECENT_HISTORY_SQL = _RUN_ALL + """
SELECT run_id, step,
       CASE WHEN step >= 2 THEN [lag(revenue_gain_pct, 2) OVER w, lag(revenue_gain_pct, 1) OVER w, revenue_gain_pct] END
         AS gains,
       CASE WHEN step >= 2 THEN [lag(u_actual, 2) OVER w, lag(u_actual, 1) OVER w, u_actual] END AS utilizations,
       CASE WHEN step >= 2 THEN [lag(regime, 2) OVER w, lag(regime, 1) OVER w, regime] END AS regimes
FROM outcomes WINDOW w AS (PARTITION BY run_id ORDER BY step)"""

# The elasticity cut's cool-down is a recurrence, so it is a recursive CTE here.
RULE_DELTAS_SQL = _RUN_ALL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, h AS (
  SELECT run_id, step, regime,
         lag(revenue_gain_pct, 2) OVER w AS g0, lag(revenue_gain_pct, 1) OVER w AS g1, revenue_gain_pct AS g2,
         lag(regime, 2) OVER w AS r0, lag(regime, 1) OVER w AS r1
  FROM outcomes WINDOW w AS (PARTITION BY run_id ORDER BY step)
), c AS (
  SELECT *, coalesce(g0 < 0 AND g1 < 0 AND g2 < 0, false) AS losing,
         coalesce(g0 > 2 AND g1 > 2 AND g2 > 2, false) AS winning,
         coalesce(g0 < 5 AND g1 < 5 AND g2 < 5, false) AS below_five,
         coalesce(r0 = 'surge', false) OR coalesce(r1 = 'surge', false) OR coalesce(regime = 'surge', false) AS any_surge,
         coalesce(r0 = 'discount', false) OR coalesce(r1 = 'discount', false)
           OR coalesce(regime = 'discount', false) AS any_discount
  FROM h WHERE step >= 2
), cuts AS (
  SELECT run_id, min(step) AS step FROM c WHERE regime = 'neutral' AND losing GROUP BY run_id
  UNION ALL
  SELECT run_id, nxt FROM (
    SELECT k.run_id, (SELECT min(c2.step) FROM c c2 WHERE c2.run_id = k.run_id AND c2.regime = 'neutral'
                      AND c2.losing AND c2.step >= k.step + 5) AS nxt
    FROM cuts k) WHERE nxt IS NOT NULL
)
SELECT c.run_id, c.step,
       CASE WHEN k.step IS NOT NULL THEN -0.02 WHEN c.regime = 'neutral' AND c.winning THEN 0.01 ELSE 0.0 END
         AS delta_epsilon,
       CASE WHEN c.any_surge AND c.below_five THEN 0.05 ELSE 0.0 END AS delta_alpha,
       CASE WHEN c.any_discount AND c.losing THEN 0.05 ELSE 0.0 END AS delta_beta
FROM c LEFT JOIN cuts k USING (run_id, step)"""

SPLIT_REGIME_DISTRIBUTION_SQL = _ALL + """
, split AS (
  SELECT site_id, time_step, zone_utilization,
         CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY time_step) - 1
                   >= floor(count(*) OVER (PARTITION BY site_id) * 0.6) THEN 'test' ELSE 'train' END AS split,
         count(*) OVER (PARTITION BY site_id) - floor(count(*) OVER (PARTITION BY site_id) * 0.6) AS n_test
  FROM base
), kept AS (SELECT * FROM split WHERE n_test >= 10),
counts AS (
  SELECT site_id, split, count(*) AS n, count(*) FILTER (WHERE zone_utilization > 0.48) AS surge,
         count(*) FILTER (WHERE zone_utilization < 0.36) AS discount
  FROM kept GROUP BY 1, 2
)
SELECT site_id, split, regime, count, count / n AS share FROM (
  SELECT site_id, split, n, surge, n - surge - discount AS neutral, discount FROM counts)
UNPIVOT (count FOR regime IN (surge, neutral, discount))"""

STANDIN_FORECAST_ACCURACY_SQL = _ALL + """
, f AS (
  SELECT site_id, time_step, zone_utilization AS u,
         least(greatest(CASE WHEN time_step = min(time_step) OVER (PARTITION BY site_id) THEN zone_utilization
                             ELSE lag(zone_utilization) OVER (PARTITION BY site_id ORDER BY time_step) END, 0.0), 1.0)
           AS p,
         row_number() OVER (PARTITION BY site_id ORDER BY time_step) - 1 AS pos,
         count(*) OVER (PARTITION BY site_id) AS n_all
  FROM base
), t AS (
  SELECT * FROM f WHERE n_all - floor(n_all * 0.6) >= 10 AND pos >= floor(n_all * 0.6)
    AND u IS NOT NULL AND p IS NOT NULL
)
SELECT site_id, count(*) AS n, sqrt(avg((p - u) * (p - u))) AS rmse, avg(abs(p - u)) AS mae,
       CASE WHEN var_pop(u) * count(*) > 0 THEN 1 - sum((p - u) * (p - u)) / (var_pop(u) * count(*)) ELSE 0.0 END AS r2
FROM t GROUP BY site_id"""

CONVERGENCE_POINT_SQL = CONVERGENCE_CHECKS_SQL.replace(
    "\nSELECT run_id, step, gain_var, theta_move, u_std, u_max, queue_mean,",
    "\n, checks AS (\nSELECT run_id, step, gain_var, theta_move, u_std, u_max, queue_mean,", 1) + """)
, streaks AS (
  SELECT run_id, step,
         step - coalesce(max(CASE WHEN NOT passed THEN step END)
                         OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING), -1) AS streak
  FROM checks
)
SELECT run_id, min(step) FILTER (WHERE streak >= 40) IS NOT NULL AS converged,
       (min(step) FILTER (WHERE streak >= 40))::INT AS converged_step,
       coalesce(min(step) FILTER (WHERE streak >= 40) + 1, count(*)) AS steps_kept
FROM streaks GROUP BY run_id"""

_NUMERIC_BASE_COLUMNS = (
    "time_step", "hour_of_day", "day_of_week", "is_weekend", "is_peak_hour", "session_count", "session_kwh",
    "session_avg_kwh", "session_revenue", "zone_utilization", "total_volume", "rolling_3h_volume",
    "queue_length_proxy", "occupancy_density", "mean_capacity", "mean_fast_count", "is_cbd", "dynamic_pricing",
)

DESCRIBE_SLOTS_SQL = _ALL + """
, long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT site_id, '{c}' AS \"column\", {c}::DOUBLE AS value FROM base" for c in _NUMERIC_BASE_COLUMNS) + """
)
SELECT site_id, "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY 1, 2"""

SLOT_HISTOGRAMS_SQL = _ALL + """
, long AS (
  SELECT site_id, 'zone_utilization' AS measure, zone_utilization AS value FROM base
  UNION ALL
  SELECT site_id, 'revenue_per_session', CASE WHEN session_count <> 0 THEN session_revenue / session_count END FROM base
  UNION ALL
  SELECT site_id, 'kwh_per_session', CASE WHEN session_count <> 0 THEN session_kwh / session_count END FROM base
), ranged AS (
  SELECT site_id, measure, value, min(value) OVER g AS lo, max(value) OVER g AS hi
  FROM long WHERE value IS NOT NULL WINDOW g AS (PARTITION BY site_id, measure)
), binned AS (
  SELECT site_id, measure, lo, hi,
         CASE WHEN hi = lo THEN 1 ELSE least(floor(round((value - lo) / ((hi - lo) / 30), 9)) + 1, 30) END::INT AS bin
  FROM ranged
), grid AS (
  SELECT DISTINCT site_id, measure, lo, hi, unnest(range(1, 31)) AS bin FROM ranged
)
SELECT g.site_id, g.measure, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS lower,
       CASE WHEN g.bin = 30 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 30) END AS upper,
       count(b.bin) AS count
FROM grid g LEFT JOIN binned b USING (site_id, measure, bin)
GROUP BY g.site_id, g.measure, g.bin, g.lo, g.hi"""
