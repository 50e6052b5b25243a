"""The adaptive tariff backtest and the summaries of its outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.tariff import Terms
from chargeflow.operators import tuning
from chargeflow.operators.advice import decide, latest_advice
from chargeflow.operators.tariffs import FIXED_OUTCOME_COLUMNS, run_test_rows, step_outcomes

OUTCOME_COLUMNS = [*FIXED_OUTCOME_COLUMNS, "tuning_fallback_used", "converged"]
INPUT_COLUMNS = [
    "run_id", "step", "time_step", "hour_of_day", "is_peak_hour", "u_pred", "u_actual", "total_volume", "session_kwh",
    "q_pred", "q_actual", "q_baseline", *Terms.__dataclass_fields__, "learning_rate", "lr_decay", "decided_regime",
    "fallback_used", "tuning_epsilon", "tuning_alpha", "tuning_beta",
]


def backtest_inputs(base: DataFrame, runs: DataFrame, parsed: DataFrame, forecast: DataFrame | None = None,
                    measured: str | None = None) -> DataFrame:
    """Test rows of each valid run with its settings, queues, decided regime and usable tuning advice.

    ``forecast`` (site_id, time_step, test_start, u_pred) replaces the lagged stand-in, and the slot's queue proxy is then the
    predicted queue. ``measured`` names a column of ``base`` with observed queues: a step uses it when it is positive
    and the slot's queue proxy otherwise, and its mean is the run's baseline.
    """
    u_pred, u_actual, proxy = F.col("u_pred"), F.col("zone_utilization"), F.col("queue_length_proxy")
    queue = T.queue_estimate(u_actual)
    observed = queue if measured is None else F.col(measured)
    rows = run_test_rows(base, runs, forecast).withColumns({
        "u_actual": u_actual,
        "q_pred": T.queue_estimate(u_pred) if forecast is None else proxy,
        "q_actual": queue if measured is None else F.when(observed > 0, observed).otherwise(proxy),
        "q_baseline": F.avg(observed).over(Window.partitionBy("run_id")),
    })
    advised = runs.filter(F.col("advice_enabled")).select("run_id")
    pricing = latest_advice(parsed, "pricing").join(advised, "run_id").select(
        "run_id", "step", "ok", F.when(F.col("has_regime"), F.col("regime")).otherwise(F.lit(T.NEUTRAL)).alias("label"))
    deltas = latest_advice(parsed, "tuning").filter("deltas_ok").join(advised, "run_id").select(
        "run_id", "step", *[F.col(f"delta_{name}").alias(f"tuning_{name}") for name in tuning.THETA])
    regime, fallback = decide(u_pred, Terms.from_columns(), F.col("ok"), F.col("label"))
    return (
        rows.join(pricing, ["run_id", "step"], "left").join(deltas, ["run_id", "step"], "left")
        .withColumns({"decided_regime": regime, "fallback_used": fallback}).select(*INPUT_COLUMNS)
    )


def tuned_schema(inputs: DataFrame) -> StructType:
    return StructType([*inputs.schema.fields]).add("converged", "boolean")


def score_tuned(tuned: DataFrame) -> DataFrame:
    """Price and score tuned rows, each under its own parameters."""
    scored = step_outcomes(tuned, Terms.from_columns(), F.col("q_baseline"), F.col("decided_regime"), F.col("q_actual"))
    ruled = F.when(F.col("step") >= config.HISTORY_LENGTH - 1, F.col("tuning_epsilon").isNull())
    return scored.withColumn("tuning_fallback_used", ruled)


def tuned_steps(inputs: DataFrame, runs: DataFrame, window: int = config.CONVERGENCE_WINDOW,
                runs_per_group: int = 500) -> DataFrame:
    """All rows of ``backtest_inputs`` up to each run's convergence, with the parameters in force.

    Runs are dealt by hash to groups of about ``runs_per_group``, and a group advances its runs together. A run has
    at most one row per slot of the week, so groups stay small however many runs there are.
    """
    schema = tuned_schema(inputs)

    def advance(rows):
        return tuning.tune(rows, window)[schema.names]

    group = F.pmod(F.xxhash64("run_id"), F.lit(runs.count() // runs_per_group + 1))
    return inputs.groupBy(group.alias("run_group")).applyInPandas(advance, schema)


def tariff_backtest(base: DataFrame, runs: DataFrame, parsed: DataFrame, window: int = config.CONVERGENCE_WINDOW,
                    forecast: DataFrame | None = None, measured: str | None = None) -> DataFrame:
    """Adaptive tariff per valid run: price each test step, score it, tune the parameters from advice or rules, and
    stop at convergence. ``forecast`` and ``measured`` are those of ``backtest_inputs``."""
    inputs = backtest_inputs(base, runs, parsed, forecast, measured)
    return score_tuned(tuned_steps(inputs, runs, window)).select(*OUTCOME_COLUMNS, "q_baseline")


def final_parameters(outcomes: DataFrame) -> DataFrame:
    """Parameters on each run's last step; fixed fallbacks when outcomes carry none."""
    eps0, alpha0, beta0 = config.FALLBACK_FINAL_THETA
    cols = set(outcomes.columns)

    def theta(c: str, default: float) -> F.Column:
        return F.col(c) if c in cols else F.lit(default)

    last = F.max_by(F.struct(theta("epsilon", eps0).alias("epsilon"), theta("alpha", alpha0).alias("alpha"),
                             theta("beta", beta0).alias("beta")), F.col("step"))
    return outcomes.groupBy("run_id").agg(F.max("step").alias("last_step"), last.alias("t")).select(
        "run_id", "last_step",
        F.coalesce("t.epsilon", F.lit(eps0)).alias("epsilon"),
        F.coalesce("t.alpha", F.lit(alpha0)).alias("alpha"),
        F.coalesce("t.beta", F.lit(beta0)).alias("beta"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Steps, mean gain and reward, and the parameters on the last step of each run."""
    last = F.max_by(F.struct("epsilon", "alpha", "beta"), F.col("step"))
    return outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("revenue_gain_pct").alias("mean_gain"),
        F.avg("reward").alias("mean_reward"),
        last.alias("t"),
    ).select("run_id", "steps", "mean_gain", "mean_reward", F.col("t.epsilon").alias("final_epsilon"),
             F.col("t.alpha").alias("final_alpha"), F.col("t.beta").alias("final_beta"))


def outcome_trajectory(outcomes: DataFrame, max_steps: int = 168) -> DataFrame:
    """The first ``max_steps`` steps of each run, for trajectory charts."""
    return outcomes.filter(F.col("step") < max_steps).select(
        "run_id", "step", "p_new", "regime", "epsilon", "alpha", "beta", "revenue_gain_pct",
        (F.col("revenue_gain_pct") >= 0).alias("gain_nonnegative"),
        (F.col("u_pred") * 100.0).alias("u_pred_pct"),
    )


def advice_coverage(arbitration: DataFrame, guarded: DataFrame) -> DataFrame:
    """Advised against fallback decisions per run, for pricing, tuning and overall."""
    pricing = arbitration.groupBy("run_id").agg(
        F.count_if(~F.col("fallback_used")).alias("pricing_advised"),
        F.count_if(F.col("fallback_used")).alias("pricing_fallback"),
    )
    tuning = guarded.groupBy("run_id").agg(
        F.count_if(F.col("source") == "advice").alias("tuning_advised"),
        F.count_if(F.col("source") == "rule").alias("tuning_fallback"),
    )
    df = pricing.join(tuning, "run_id", "full").na.fill(0, ["pricing_advised", "pricing_fallback",
                                                            "tuning_advised", "tuning_fallback"])

    def rate(a: F.Column, f: F.Column) -> F.Column:
        return F.when(a + f > 0, 100.0 * a / (a + f)).otherwise(F.lit(0.0))

    pa, pf = F.col("pricing_advised"), F.col("pricing_fallback")
    ta, tf = F.col("tuning_advised"), F.col("tuning_fallback")
    return df.select(
        "run_id", "pricing_advised", "pricing_fallback", rate(pa, pf).alias("pricing_rate"),
        "tuning_advised", "tuning_fallback", rate(ta, tf).alias("tuning_rate"),
        rate(pa + ta, pf + tf).alias("overall_rate"),
    )
