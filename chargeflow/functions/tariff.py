"""The dynamic-tariff model as Column expressions.

Every function takes a ``Terms`` bundle whose members are Columns, so the same
formula serves a literal parameter set (one tariff for every row) and per-row
parameters (each row priced under its own run's settings).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.config import TariffParams
from chargeflow.functions.numeric import clip, floor_at


@dataclass(frozen=True)
class Terms:
    base_price: Column
    price_floor: Column
    price_cap: Column
    low_threshold: Column
    high_threshold: Column
    epsilon: Column
    alpha: Column
    beta: Column

    @classmethod
    def literal(cls, params: TariffParams = config.DEFAULTS) -> "Terms":
        """Parameters as literals: one tariff for all rows."""
        return cls(**{name: F.lit(float(getattr(params, name))) for name in cls.__dataclass_fields__})

    @classmethod
    def from_columns(cls, prefix: str = "") -> "Terms":
        """Parameters read from columns of the frame (for example a joined run)."""
        return cls(**{name: F.col(prefix + name) for name in cls.__dataclass_fields__})


SURGE, NEUTRAL, DISCOUNT = "surge", "neutral", "discount"
REGIMES = (SURGE, NEUTRAL, DISCOUNT)


def regime(u: Column, t: Terms) -> Column:
    """Surge above the high threshold, discount below the low one, neutral between
    (both edges neutral); NULL utilization has no regime."""
    return (
        F.when(u > t.high_threshold, F.lit(SURGE))
        .when(u < t.low_threshold, F.lit(DISCOUNT))
        .when(u.isNotNull(), F.lit(NEUTRAL))
    )


def regime_price(reg: Column, u: Column, t: Terms) -> Column:
    """Price of utilization ``u`` under regime ``reg``, clipped to the price bounds.

    Surge is relative to p0, discount is in currency units, and neutral ramps
    linearly by 10% between the thresholds, so the price drops when a slot just
    crosses into surge.
    """
    p0 = t.base_price
    raw = (
        F.when(reg == SURGE, p0 * (1.0 + t.alpha * (u - t.high_threshold)))
        .when(reg == DISCOUNT, p0 - t.beta * (t.low_threshold - u))
        .when(
            reg == NEUTRAL,
            p0 * (1.0 + config.NEUTRAL_RAMP * (u - t.low_threshold) / (t.high_threshold - t.low_threshold)),
        )
    )
    return clip(raw, t.price_floor, t.price_cap)


def dynamic_price(u: Column, t: Terms) -> Column:
    return regime_price(regime(u, t), u, t)


def demand_shift(reg: Column, price: Column, t: Terms, epsilon: Column | None = None) -> Column:
    """Relative demand change -eps (p - p0) / p0, limited per regime."""
    eps = t.epsilon if epsilon is None else epsilon
    raw = -eps * (price - t.base_price) / t.base_price
    return (
        F.when(reg == SURGE, floor_at(raw, config.SURGE_SHIFT_FLOOR))
        .when(reg == DISCOUNT, F.when(raw.isNotNull(), F.least(raw, F.lit(config.DISCOUNT_SHIFT_CAP))))
        .when(reg == NEUTRAL, clip(raw, -config.NEUTRAL_SHIFT_BAND, config.NEUTRAL_SHIFT_BAND))
    )


def volume_units(total_volume: Column, session_kwh: Column) -> Column:
    """Delivered volume V; without positive telemetry volume, sessions' kWh / 9, at least 1."""
    return F.when(total_volume > 0, total_volume).otherwise(
        F.greatest(F.lit(1.0), session_kwh / config.KWH_PER_SESSION)
    )


def flat_revenue(volume: Column, t: Terms) -> Column:
    return config.KWH_PER_SESSION * t.base_price * volume


def dynamic_revenue(price: Column, shift: Column, volume: Column) -> Column:
    """Revenue at ``price`` after the demand shift; demand never falls below 1% of V."""
    served = F.greatest(0.01 * volume, volume * (1.0 + shift))
    return F.when(price.isNotNull() & shift.isNotNull(), config.KWH_PER_SESSION * price * served)


def gain_pct(new: Column, old: Column) -> Column:
    """100 (new - old) / old; 0 without a baseline; NULL when ``new`` is NULL."""
    return F.when(new.isNotNull(), F.when(old == 0, F.lit(0.0)).otherwise(100.0 * (new - old) / old))


def adjusted_utilization(u: Column, shift: Column) -> Column:
    return clip(u + config.SHIFT_TO_UTILIZATION * shift, 0.0, 1.0)


def queue_estimate(u: Column) -> Column:
    """Queue proxy max(0, 10 (u - 0.5)); NULL for NULL utilization."""
    return floor_at(config.QUEUE_SCALE * (u - config.QUEUE_KNEE), 0.0)


def reward_components(gain: Column, u_new: Column, u_actual: Column, q: Column,
                      q_baseline: Column) -> dict[str, Column]:
    """The three unweighted reward terms and their weighted sum."""
    rev = gain
    util = 100.0 * (u_new - u_actual)
    cong = F.least(
        100.0 * (q - q_baseline) / F.greatest(q_baseline, F.lit(config.CONGESTION_BASELINE_FLOOR)),
        F.lit(config.CONGESTION_CAP),
    )
    cong = F.when(q.isNotNull() & q_baseline.isNotNull(), cong)
    w1, w2, w3 = config.REWARD_WEIGHTS
    return {
        "reward": w1 * rev + w2 * util - w3 * cong,
        "reward_revenue_component": rev,
        "reward_utilization_component": util,
        "reward_congestion_component": cong,
    }


def surge_intensity(reg: Column, u: Column, t: Terms) -> Column:
    return F.when(reg == SURGE, (u - t.high_threshold) / (1.0 - t.high_threshold)).when(
        reg.isNotNull(), F.lit(0.0)
    )


def discount_intensity(reg: Column, u: Column, t: Terms) -> Column:
    return F.when(reg == DISCOUNT, (t.low_threshold - u) / t.low_threshold).when(
        reg.isNotNull(), F.lit(0.0)
    )


def rule_confidence(u: Column, reg: Column, t: Terms) -> Column:
    """How far ``u`` sits from the threshold that decided its regime, scaled to [0, 1]."""
    target = (
        F.when(reg == SURGE, t.high_threshold)
        .when(reg == DISCOUNT, t.low_threshold)
        .when(reg == NEUTRAL, (t.low_threshold + t.high_threshold) / 2.0)
    )
    return F.abs(u - target) / F.greatest(target, 1.0 - target)


def elastic_utilization(u: Column, price: Column, base_price: Column, elasticity: object) -> Column:
    """Utilization after a constant-elasticity response: clip(u (1 - e (p - p0)/p0), 0, 1)."""
    e = elasticity if isinstance(elasticity, Column) else F.lit(float(elasticity))
    return clip(u * (1.0 - e * (price - base_price) / base_price), 0.0, 1.0)
