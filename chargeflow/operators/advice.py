"""Adviser replies as data: parse them, arbitrate pricing labels against the
rule, and guard proposed parameter changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.numeric import clip
from chargeflow.functions.replies import decode_replies
from chargeflow.functions.tariff import Terms

PARSED_COLUMNS = ["reply_id", "run_id", "step", "kind", "ok", "regime", "rationale", "deltas_ok",
                  "delta_epsilon", "delta_alpha", "delta_beta"]


def parse_advice(replies: DataFrame, keep_regime_key: bool = False) -> DataFrame:
    """One row per reply: whether it holds one strict JSON object, its label and
    rationale, and for tuning replies the coerced deltas."""
    decoded = replies.withColumn("_d", decode_replies(F.col("reply"), F.col("kind")))
    cols = [F.col(c) for c in ("reply_id", "run_id", "step", "kind")]
    cols += [F.col(f"_d.{c}").alias(c) for c in PARSED_COLUMNS[4:]]
    if keep_regime_key:
        cols += [F.col("_d.has_regime").alias("has_regime"), F.col("received_at")]
    return decoded.select(*cols)


def latest_advice(parsed: DataFrame, kind: str) -> DataFrame:
    """The latest reply of ``kind`` per (run_id, step): largest received_at, then reply_id.

    Retries give at most a few rows per key, and the max-struct aggregate
    combines them on the map side.
    """
    fields = [c for c in parsed.columns if c not in ("run_id", "step", "kind", "received_at", "reply_id")]
    best = F.max(F.struct("received_at", "reply_id", *fields)).alias("a")
    return (
        parsed.filter(F.col("kind") == kind)
        .groupBy("run_id", "step")
        .agg(best)
        .select("run_id", "step", *[F.col(f"a.{c}").alias(c) for c in fields])
    )


ARBITRATION_COLUMNS = ["run_id", "step", "u_pred", "rule_regime", "advised_regime", "confidence",
                       "regime", "p_new", "fallback_used"]


def decide(u: F.Column, t: Terms, usable: F.Column, label: F.Column) -> tuple[F.Column, F.Column]:
    """The regime of utilization ``u`` after advice, and whether the rule stood in for missing or unknown advice.

    Advice overrides the rule only when the rule is unsure (confidence above 0.15) and the label is one of the
    three regimes (exact text).
    """
    rule = T.regime(u, t)
    confidence = T.rule_confidence(u, rule, t)
    usable = F.coalesce(usable, F.lit(False))
    known_label = F.coalesce(label.isin(*T.REGIMES), F.lit(False))
    unsure = F.coalesce(confidence > config.ADVICE_CONFIDENCE_CUT, F.lit(False))
    regime = F.when(usable & unsure & known_label, label).otherwise(rule)
    return regime, ~usable | (unsure & ~known_label) | confidence.isNull()


def arbitrate_advice(outcomes: DataFrame, runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Regime and price per test step of advised runs, as ``decide`` settles them."""
    advised_runs = runs.filter(F.col("advice_enabled")).select("run_id", *Terms.__dataclass_fields__)
    pricing = latest_advice(parsed, "pricing").select(
        "run_id", "step", "ok",
        F.when(F.col("ok"), F.when(F.col("has_regime"), F.col("regime")).otherwise(F.lit(T.NEUTRAL)))
        .alias("label"),
    )
    t = Terms.from_columns()
    df = (
        outcomes.select("run_id", "step", "u_pred")
        .join(advised_runs, "run_id")
        .join(pricing, ["run_id", "step"], "left")
    )
    u = F.col("u_pred")
    rule = T.regime(u, t)
    regime, fallback = decide(u, t, F.col("ok"), F.col("label"))
    return df.withColumns({"regime": regime, "fallback_used": fallback}).select(
        "run_id", "step", "u_pred",
        rule.alias("rule_regime"),
        F.when(F.col("ok"), F.col("label")).alias("advised_regime"),
        T.rule_confidence(u, rule, t).alias("confidence"),
        "regime",
        T.regime_price(F.col("regime"), u, t).alias("p_new"),
        "fallback_used",
    )


def guard_deltas(rule: DataFrame, history: DataFrame, runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per step: the adviser's tuning proposal when it decoded, bounded and with
    wrong-way moves vetoed; otherwise the rule proposal.

    ``history`` is ``recent_history`` of the same outcomes (last three gains,
    utilizations and regimes); ``rule`` is ``rule_deltas``.
    """
    advised = runs.filter(F.col("advice_enabled")).select("run_id")
    tuning = latest_advice(parsed, "tuning").join(advised, "run_id").select(
        "run_id", "step", "deltas_ok",
        F.col("delta_epsilon").alias("a_eps"), F.col("delta_alpha").alias("a_alpha"),
        F.col("delta_beta").alias("a_beta"),
    )
    df = (
        rule.join(history, ["run_id", "step"], "left")
        .join(tuning, ["run_id", "step"], "left")
    )
    use = F.coalesce(F.col("deltas_ok"), F.lit(False))
    eps = clip(F.col("a_eps"), -config.ADVICE_EPSILON_LIMIT, config.ADVICE_EPSILON_LIMIT)
    alpha = clip(F.col("a_alpha"), -config.ADVICE_SLOPE_LIMIT, config.ADVICE_SLOPE_LIMIT)
    beta = clip(F.col("a_beta"), -config.ADVICE_SLOPE_LIMIT, config.ADVICE_SLOPE_LIMIT)
    losing = F.coalesce(F.forall("gains", lambda g: g < 0), F.lit(False))
    crowded = F.coalesce(F.forall("utilizations", lambda u: u > config.SURGE_VETO_UTILIZATION), F.lit(False))
    surge_now = F.element_at("regimes", -1) == T.SURGE
    eps = F.when((eps > 0) & losing, F.lit(0.0)).otherwise(eps)
    alpha = F.when((alpha < 0) & F.coalesce(surge_now, F.lit(False)) & crowded, F.lit(0.0)).otherwise(alpha)
    return df.select(
        "run_id", "step",
        F.when(use, "advice").otherwise("rule").alias("source"),
        F.when(use, eps).otherwise(F.col("delta_epsilon")).alias("delta_epsilon"),
        F.when(use, alpha).otherwise(F.col("delta_alpha")).alias("delta_alpha"),
        F.when(use, beta).otherwise(F.col("delta_beta")).alias("delta_beta"),
    )
