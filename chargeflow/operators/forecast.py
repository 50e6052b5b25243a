"""Utilization forecasting with boosted trees, and accuracy checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.numeric import clip
from chargeflow.functions.tariff import queue_estimate
from chargeflow.operators.boosting import BoostingParams, fit_models, predict_models

FEATURES = (
    "hour_of_day", "day_of_week", "is_weekend", "is_peak_hour", "total_volume", "rolling_3h_volume",
    "queue_length_proxy", "occupancy_density", "mean_capacity", "mean_fast_count", "is_cbd",
    "dynamic_pricing",
)


#: Slots of a week. Runs whose test part starts at the same one of them share a model.
WEEK = 168


def demand_features(base: DataFrame, include_target: bool = False) -> DataFrame:
    """Those of the model's features that the slots have, as an array of doubles (NULL -> 0), and the target u.

    With ``include_target`` the target is appended as a thirteenth feature, which
    leaks the answer and only serves to reproduce an in-sample fit.
    """
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES if c in base.columns]
    if include_target:
        cols.append(F.coalesce(F.col("zone_utilization"), F.lit(0.0)))
    return base.select("site_id", "time_step", F.array(*cols).alias("features"),
                       F.col("zone_utilization").alias("target"))


def fit_demand(train_features: DataFrame, params: BoostingParams = BoostingParams()) -> DataFrame:
    """One model across all sites on training rows with a known target."""
    return fit_models(train_features.withColumn("model", F.lit(0)), params)


def fitted_rows(model: DataFrame, train_features: DataFrame) -> DataFrame:
    """Training rows per site with the fitted model's RMSE on them."""
    scored = predict_models(model, train_features.filter(F.col("target").isNotNull()).withColumn("model", F.lit(0)))
    err = F.col("prediction") - F.col("target")
    return scored.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.max(F.size("features")).alias("features"),
        F.sqrt(F.avg(err * err)).alias("train_rmse"),
    )


def predict_demand(model: DataFrame, test_features: DataFrame, test_slots: DataFrame) -> DataFrame:
    """u_pred clipped to [0, 1]; q_pred from the slot's queue proxy, or from u_pred
    when that is NULL; congestion probability equal to u_pred."""
    scored = predict_models(model, test_features.withColumn("model", F.lit(0))).select(
        "site_id", "time_step", clip(F.col("prediction"), 0.0, 1.0).alias("u_pred"))
    joined = test_slots.join(scored, ["site_id", "time_step"])
    return joined.select(
        "site_id", "time_step", "step", F.col("zone_utilization").alias("u_actual"), "u_pred",
        F.coalesce(F.col("queue_length_proxy"), queue_estimate(F.col("u_pred"))).alias("q_pred"),
        F.col("u_pred").alias("congestion_prob"),
    )


def test_start(train_ratio: F.Column) -> F.Column:
    """The slot of a full week at which a run's test part starts; it names the run's model."""
    return F.floor(F.lit(WEEK) * train_ratio).cast("int")


def features_by_start(base: DataFrame, starts: list[int]) -> DataFrame:
    """The model rows of every slot for each test start, with ``tested``: whether the slot lies in that test part.

    A site with fewer slots than a week is cut in proportion, rounded down, so no run tests what its model learned.
    """
    sizes = base.groupBy("site_id").agg(F.count(F.lit(1)).alias("_slots"))
    each = F.explode(F.array(*[F.lit(k) for k in starts]).cast("array<int>")).alias("model")
    return demand_features(base).join(sizes, "site_id").select(
        "*", each).withColumn("tested", F.col("time_step") >= F.expr(f"_slots * model div {WEEK}")).drop("_slots")


def forecasts_by_start(models: DataFrame, rows: DataFrame) -> DataFrame:
    """Forecasts (site_id, time_step, test_start, u_pred) of the tested rows of ``features_by_start``."""
    scored = predict_models(models, rows.filter("tested"))
    return scored.select("site_id", "time_step", F.col("model").alias("test_start"),
                         clip(F.col("prediction"), 0.0, 1.0).alias("u_pred"))


def forecast_accuracy(pred: DataFrame, pred_col: str = "u_pred", actual_col: str = "u_actual") -> DataFrame:
    """RMSE, MAE and R^2 = 1 - SSres/SStot (0 when SStot is 0) per site."""
    p, a = F.col(pred_col), F.col(actual_col)
    rows = pred.filter(p.isNotNull() & a.isNotNull())
    agg = rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((p - a) * (p - a)).alias("_mse"),
        F.avg(F.abs(p - a)).alias("mae"),
        F.sum((p - a) * (p - a)).alias("_ssres"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sstot"),
    )
    return agg.select(
        "site_id", "n", F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_sstot") > 0, 1.0 - F.col("_ssres") / F.col("_sstot")).otherwise(F.lit(0.0)).alias("r2"),
    )


def training_mean(train: DataFrame) -> float | None:
    """Mean target over all training rows: one scalar, aggregated on the cluster."""
    return train.agg(F.avg("zone_utilization")).first()[0]


def model_beats_mean(pred: DataFrame, train_mean: float) -> DataFrame:
    """Model RMSE against the RMSE of predicting the training mean, per site."""
    rows = pred.filter(F.col("u_actual").isNotNull())
    model_err = F.col("u_pred") - F.col("u_actual")
    mean_err = F.lit(train_mean).cast("double") - F.col("u_actual")
    agg = rows.groupBy("site_id").agg(F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
                                      F.sqrt(F.avg(mean_err * mean_err)).alias("mean_rmse"))
    return agg.withColumn("beats", F.col("model_rmse") < F.col("mean_rmse"))
