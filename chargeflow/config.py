"""Tariff parameters and the fixed constants of the pricing model."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class TariffParams:
    """Settings of one tariff run; the defaults are the flat-tariff baseline.

    base_price is p0 (currency per kWh); price_floor and price_cap bound every
    dynamic price; utilization below low_threshold is priced as a discount and
    above high_threshold as a surge; epsilon is the price elasticity and alpha
    and beta the surge and discount slopes; learning_rate and lr_decay scale
    parameter updates; train_ratio is the share of slots used for training.
    """

    base_price: float = 15.0
    price_floor: float = 10.0
    price_cap: float = 22.0
    low_threshold: float = 0.36
    high_threshold: float = 0.48
    epsilon: float = 0.25
    alpha: float = 4.0
    beta: float = 4.0
    learning_rate: float = 0.1
    lr_decay: float = 0.001
    train_ratio: float = 0.6

    @classmethod
    def names(cls) -> list[str]:
        return [f.name for f in fields(cls)]


DEFAULTS = TariffParams()

# Energy of one average session in kWh; revenue is 9 x price x volume units.
KWH_PER_SESSION = 9.0
# Slope of the neutral-regime price ramp between the two thresholds.
NEUTRAL_RAMP = 0.1
# Demand-shift limits: surge floor, discount cap, neutral band.
SURGE_SHIFT_FLOOR = -0.30
DISCOUNT_SHIFT_CAP = 0.40
NEUTRAL_SHIFT_BAND = 0.25
# A demand shift moves utilization by this factor.
SHIFT_TO_UTILIZATION = 0.1
# Queue estimate: QUEUE_SCALE x (u - QUEUE_KNEE), floored at 0.
QUEUE_SCALE = 10.0
QUEUE_KNEE = 0.5
# Reward weights for revenue, utilization and congestion, and the congestion guards.
REWARD_WEIGHTS = (0.33, 0.33, 0.34)
CONGESTION_BASELINE_FLOOR = 0.1
CONGESTION_CAP = 100.0

# Allowed parameter ranges.
EPSILON_RANGE = (0.1, 5.0)
ALPHA_RANGE = (1.0, 10.0)
BETA_RANGE = (1.0, 10.0)

# Rule-based feedback.
EPSILON_CUT = -0.02
EPSILON_RAISE = 0.01
EPSILON_CUT_COOLDOWN = 5
EPSILON_RAISE_GAIN = 2.0
ALPHA_STEP = 0.05
ALPHA_GAIN_CEILING = 5.0
BETA_STEP = 0.05
HISTORY_LENGTH = 3
# Bounds on adviser proposals, and the utilization above which a surge cut is vetoed.
ADVICE_EPSILON_LIMIT = 0.05
ADVICE_SLOPE_LIMIT = 0.10
SURGE_VETO_UTILIZATION = 0.80
# Advice overrides the rule only when the rule is this unsure.
ADVICE_CONFIDENCE_CUT = 0.15

# Convergence tests over a trailing window of steps.
CONVERGENCE_WINDOW = 40
CONVERGENCE_GAIN_VARIANCE = 1.0
CONVERGENCE_THETA_STEP = 0.01
CONVERGENCE_U_STD = 0.15
CONVERGENCE_U_MAX = 0.80
CONVERGENCE_QUEUE_RATIO = 0.8

# Splits and profiles.
MIN_TEST_ROWS = 10
SPLIT_SEED = 42
STRATUM_LOW = 0.30
STRATUM_HIGH = 0.80
PEAK_QUANTILE = 0.75
BLEND_MEAN_WEIGHT = 0.4
BLEND_P90_WEIGHT = 0.6
ROLLING_TICKS = 36
HISTOGRAM_BINS = 30
# Fixed elasticity used by the evaluation KPIs.
KPI_ELASTICITY = 0.25
# Parameters reported when an outcome table carries none.
FALLBACK_FINAL_THETA = (0.291, 4.0, 3.928)
