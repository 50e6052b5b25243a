"""Evaluation of dynamic prices against the flat tariff, one row per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.tariff import Terms

NINE = config.KWH_PER_SESSION


def outcomes_with_slots(outcomes: DataFrame, base: DataFrame, runs: DataFrame, align: str = "slot") -> DataFrame:
    """Each run step joined to a slot of the run's site: by slot id (``align='slot'``)
    or by test position (``align='ordinal'``, matching step to time_step).

    Slot columns keep their names; outcome columns that clash are dropped in
    favour of the slot's, and the run's base price comes along for the KPIs.
    """
    if align not in ("slot", "ordinal"):
        raise ValueError("align must be 'slot' or 'ordinal'")
    key = "time_step" if align == "slot" else "step"
    out = outcomes.select("run_id", "step", F.col(key).alias("_slot_key"), "p_new").join(
        runs.select("run_id", "site_id", "base_price"), "run_id"
    )
    slots = base.select("site_id", F.col("time_step").alias("_slot_key"), "time_step", "zone_utilization",
                        "total_volume", "session_count", "session_kwh", "is_peak_hour")
    return out.join(slots, ["site_id", "_slot_key"]).select(
        "run_id", "step", "time_step", "p_new", "zone_utilization", "total_volume", "session_count",
        "session_kwh", "is_peak_hour", "base_price",
    )


def _revenue_gain_parts():
    p, p0, v = F.col("p_new"), F.col("base_price"), F.col("total_volume")
    aggs = [F.sum(NINE * p * v).alias("new_revenue"), F.sum(NINE * p0 * v).alias("old_revenue")]
    old, new = F.col("old_revenue"), F.col("new_revenue")
    finals = [F.when(old > 0, 100.0 * (new - old) / old).otherwise(F.lit(0.0)).alias("revenue_gain_pct"),
              "new_revenue", "old_revenue"]
    return aggs, finals


def _utilization_change_parts(elasticity: float = config.KPI_ELASTICITY):
    u = F.col("zone_utilization")
    after = T.elastic_utilization(u, F.col("p_new"), F.col("base_price"), elasticity)
    aggs = [F.avg(u).alias("utilization_before"), F.avg(after).alias("utilization_after")]
    b, a = F.col("utilization_before"), F.col("utilization_after")
    finals = ["utilization_before", "utilization_after",
              F.when(b != 0, 100.0 * (a - b) / b).alias("utilization_change_pct")]
    return aggs, finals


def _customer_response_parts(elasticity: float = config.KPI_ELASTICITY):
    p, p0, n = F.col("p_new"), F.col("base_price"), F.col("session_count").cast("double")
    moved = F.abs(elasticity * (p0 - p) / p0 * n)
    response = F.when((n == 0) | p.isNull(), F.lit(0.0)).otherwise(100.0 * moved / n)
    aggs = [F.avg(response).alias("customer_response_rate"), F.sum(moved).alias("sessions_shifted_total")]
    return aggs, ["customer_response_rate", "sessions_shifted_total"]


def _pricing_efficiency_parts():
    p, v = F.col("p_new"), F.col("total_volume")
    aggs = [F.sum(NINE * p * v).alias("_new"), F.sum(NINE * v).alias("_kwh"),
            F.first("base_price").alias("pricing_efficiency_baseline")]
    dyn = F.when(F.col("_kwh") != 0, F.col("_new") / F.col("_kwh")).otherwise(F.lit(0.0))
    base = F.col("pricing_efficiency_baseline")
    finals = ["pricing_efficiency_baseline", dyn.alias("pricing_efficiency_dynamic"),
              (100.0 * (dyn - base) / base).alias("pricing_efficiency_improvement_pct")]
    return aggs, finals


def _per_run(joined: DataFrame, *parts) -> DataFrame:
    aggs = [a for agg_list, _ in parts for a in agg_list]
    finals = [f for _, final_list in parts for f in final_list]
    return joined.groupBy("run_id").agg(*aggs).select("run_id", *finals)


def revenue_gain(joined: DataFrame) -> DataFrame:
    """Revenue at the dynamic prices against the flat price, no demand response."""
    return _per_run(joined, _revenue_gain_parts())


def utilization_change(joined: DataFrame, elasticity: float = config.KPI_ELASTICITY) -> DataFrame:
    return _per_run(joined, _utilization_change_parts(elasticity))


def customer_response(joined: DataFrame, elasticity: float = config.KPI_ELASTICITY) -> DataFrame:
    """Mean percent of sessions moved by the price change, and total sessions moved."""
    return _per_run(joined, _customer_response_parts(elasticity))


def pricing_efficiency(joined: DataFrame) -> DataFrame:
    return _per_run(joined, _pricing_efficiency_parts())


def repriced_slots(base: DataFrame, runs: DataFrame) -> DataFrame:
    """All slots of each run's site, repriced under the run's parameters, with
    utilization after the run's elasticity response."""
    t = Terms.from_columns()
    df = runs.select("run_id", "site_id", *Terms.__dataclass_fields__).join(
        base.select("site_id", "zone_utilization", "is_peak_hour"), "site_id")
    u = F.col("zone_utilization")
    return df.withColumn("_regime", T.regime(u, t)).withColumn(
        "p_sim", T.regime_price(F.col("_regime"), u, t)).withColumn(
        "u_after", T.elastic_utilization(u, F.col("p_sim"), t.base_price, t.epsilon)).drop("_regime")


def _off_peak_parts():
    lo = F.col("low_threshold")
    aggs = [F.count_if(F.col("zone_utilization") < lo).alias("off_peak_before"),
            F.count_if(F.col("u_after") < lo).alias("off_peak_after")]
    b, a = F.col("off_peak_before"), F.col("off_peak_after")
    finals = [b.cast("long").alias("off_peak_before"), a.cast("long").alias("off_peak_after"),
              (a - b).cast("long").alias("off_peak_uplift"),
              F.when(b != 0, 100.0 * (a - b) / b).otherwise(F.lit(0.0)).alias("off_peak_uplift_pct")]
    return aggs, finals


def _wait_parts():
    peak = F.col("is_peak_hour") == 1
    q_before, q_after = T.queue_estimate(F.col("zone_utilization")), T.queue_estimate(F.col("u_after"))
    aggs = [F.count_if(peak).alias("_peaks"),
            F.avg(F.when(peak, q_before)).alias("_pb"), F.avg(q_before).alias("_ab"),
            F.avg(F.when(peak, q_after)).alias("_pa"), F.avg(q_after).alias("_aa")]
    has_peak = F.col("_peaks") > 0
    b = F.when(has_peak, F.col("_pb")).otherwise(F.col("_ab"))
    a = F.when(has_peak, F.col("_pa")).otherwise(F.col("_aa"))
    finals = [b.alias("queue_before_peak"), a.alias("queue_after_peak"), (b - a).alias("queue_reduction"),
              F.when(b > 0, 100.0 * (b - a) / b).otherwise(F.lit(0.0)).alias("queue_reduction_pct")]
    return aggs, finals


def _repriced_per_run(base: DataFrame, runs: DataFrame, *parts) -> DataFrame:
    """Per valid run over its site's repriced slots; runs whose site has no slots
    keep a row (counts 0)."""
    per_run = _per_run(repriced_slots(base, runs), *parts)
    return runs.select("run_id").join(per_run, "run_id", "left")


def off_peak_uplift(base: DataFrame, runs: DataFrame) -> DataFrame:
    """Slots below the discount threshold before and after repricing (a negative
    uplift means discounts lifted slots out of the off-peak band)."""
    out = _repriced_per_run(base, runs, _off_peak_parts())
    return out.na.fill({"off_peak_before": 0, "off_peak_after": 0, "off_peak_uplift": 0,
                        "off_peak_uplift_pct": 0.0})


def wait_reduction(base: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean estimated queue in peak slots (all slots when a site has none) before
    and after repricing; NULL for runs whose site has no slots."""
    return _repriced_per_run(base, runs, _wait_parts())


SCORECARD_COLUMNS = [
    "run_id", "revenue_gain_pct", "new_revenue", "old_revenue", "utilization_before", "utilization_after",
    "utilization_change_pct", "off_peak_before", "off_peak_after", "off_peak_uplift", "off_peak_uplift_pct",
    "queue_before_peak", "queue_after_peak", "queue_reduction", "queue_reduction_pct",
    "customer_response_rate", "sessions_shifted_total", "pricing_efficiency_baseline",
    "pricing_efficiency_dynamic", "pricing_efficiency_improvement_pct",
]


def kpi_scorecard(outcomes: DataFrame, base: DataFrame, runs: DataFrame, align: str = "slot") -> DataFrame:
    """All nineteen KPIs side by side, one row per run with outcomes.

    One aggregate over the join of outcomes to slots gives the four
    outcome-based KPIs, and one over the repriced slots gives the off-peak and
    waiting KPIs; both have one row per run, so the final join is small.
    """
    joined = outcomes_with_slots(outcomes, base, runs, align)
    from_outcomes = _per_run(joined, _revenue_gain_parts(), _utilization_change_parts(),
                             _customer_response_parts(), _pricing_efficiency_parts())
    from_slots = _per_run(repriced_slots(base, runs), _off_peak_parts(), _wait_parts())
    return from_outcomes.join(from_slots, "run_id").select(*SCORECARD_COLUMNS)


def tariff_scorecard(tariff: str, outcomes: DataFrame, base: DataFrame, runs: DataFrame) -> DataFrame:
    """``kpi_scorecard`` of one kind of outcomes, with the parameters in force on each run's last step.

    Those parameters also reprice the slots for the off-peak and waiting KPIs.
    """
    last = outcomes.groupBy("run_id").agg(F.max_by(F.struct("epsilon", "alpha", "beta"), "step").alias("last"))
    final = runs.drop("epsilon", "alpha", "beta").join(last.select("run_id", "last.*"), "run_id")
    return kpi_scorecard(outcomes, base, final).join(
        final.select("run_id", "epsilon", "alpha", "beta"), "run_id"
    ).select("run_id", F.lit(tariff).alias("tariff"), "epsilon", "alpha", "beta", *SCORECARD_COLUMNS[1:])


def site_run_comparison(base: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of each site ranked by revenue gain over all of the site's slots.

    Runs test different slots, so each is scored on every slot of its site. Gains are compared to six decimals, and
    equal gains share a rank. Runs are requests that people make, so one site's runs fit a window partition.
    """
    t = Terms.from_columns()
    u = F.col("zone_utilization")
    priced = (
        runs.select("run_id", "site_id", *Terms.__dataclass_fields__)
        .join(base.select("site_id", "time_step", "zone_utilization"), "site_id")
        .withColumn("_regime", T.regime(u, t))
        .select("run_id", F.col("time_step").alias("step"), "time_step",
                T.regime_price(F.col("_regime"), u, t).alias("p_new"))
    )
    site = Window.partitionBy("site_id")
    ranked = kpi_scorecard(priced, base, runs).join(
        runs.select("run_id", "site_id", *Terms.__dataclass_fields__), "run_id")
    return ranked.withColumn("_gain", F.round("revenue_gain_pct", 6)).select(
        "site_id", "run_id", F.rank().over(site.orderBy(F.desc("_gain"))).alias("rank"),
        F.count(F.lit(1)).over(site).alias("runs"), "revenue_gain_pct", "utilization_change_pct",
        "off_peak_uplift_pct", "queue_reduction_pct", "customer_response_rate", "pricing_efficiency_dynamic",
        *Terms.__dataclass_fields__,
    )
