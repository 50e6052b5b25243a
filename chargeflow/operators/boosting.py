"""Boosted regression trees for many models at once.

Each model's rows go to one task, where features are cut into at most 64 bins and every level of a tree is chosen from
histograms of the residuals. So all models train side by side in a single Spark job, whatever the number of trees. A row
takes about 50 bytes there: a table of hour-of-week slots, 168 rows for each site, fits for a hundred thousand sites and more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chargeflow import config

BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Boosted regression trees: 300 trees, rate 0.05, depth 6, 80% of rows and features for each tree."""

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 6
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    least_rows: int = 5
    seed: int = config.SPLIT_SEED


FOREST = ("train_rows bigint, start double, edges array<array<double>>, feature array<array<int>>, cut array<array<int>>, "
          "leaf array<array<double>>")


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Where a feature may be split: between neighbouring values, or between quantiles of many values."""
    known = np.unique(values)
    if len(known) > BINS:
        known = np.unique(np.quantile(known, np.linspace(0, 1, BINS)))
    return (known[1:] + known[:-1]) / 2


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column).astype(np.uint8) for e, column in zip(edges, features.T)])


def best_splits(bins: np.ndarray, used: np.ndarray, node: np.ndarray, nodes: int, residual: np.ndarray,
                drawn: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and the last bin of its left side; a cut of ``BINS`` leaves the node whole."""
    sums, counts = np.empty((len(used), nodes, BINS)), np.empty((len(used), nodes, BINS))
    for k, feature in enumerate(used):
        place = node * BINS + bins[feature]
        sums[k] = np.bincount(place, residual * drawn, nodes * BINS).reshape(nodes, BINS)
        counts[k] = np.bincount(place, drawn, nodes * BINS).reshape(nodes, BINS)
    left, rows = sums.cumsum(axis=2), counts.cumsum(axis=2)
    total, every = left[:, :, -1:], rows[:, :, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left**2 / rows + (total - left) ** 2 / (every - rows) - total**2 / every
    gain = np.where((rows >= least) & (every - rows >= least), gain, -1).transpose(1, 0, 2).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    split = gain[np.arange(nodes), best] > 1e-12
    return used[best // BINS], np.where(split, best % BINS, BINS)


def fit_forest(features: np.ndarray, target: np.ndarray, params: BoostingParams) -> dict:
    """One model as the fields of ``FOREST``. Equal rows in any order give equal models."""
    order = np.lexsort((target, *features.T))
    features, target = features[order], target[order]
    random, edges = np.random.default_rng(params.seed), [bin_edges(column) for column in features.T]
    bins, fitted = binned(features, edges), np.full(len(target), target.mean())
    some = max(1, round(params.feature_fraction * len(edges)))
    out = {"train_rows": len(target), "start": float(target.mean()), "edges": edges, "feature": [], "cut": [], "leaf": []}
    for _ in range(params.trees):
        drawn = (random.random(len(target)) < params.row_fraction).astype(float)
        used, residual = np.sort(random.permutation(len(edges))[:some]), target - fitted
        node, tree, cuts = np.zeros(len(target), np.int64), [], []
        for depth in range(params.max_depth):
            feature, cut = best_splits(bins, used, node, 1 << depth, residual, drawn, params.least_rows)
            node = 2 * node + (bins[feature[node], np.arange(len(node))] > cut[node])
            tree.append(feature)
            cuts.append(cut)
        leaves = 1 << params.max_depth
        rows = np.bincount(node, drawn, leaves)
        leaf = params.learning_rate * np.bincount(node, residual * drawn, leaves) / np.maximum(rows, 1)
        fitted += leaf[node]
        out["feature"].append(np.concatenate(tree))
        out["cut"].append(np.concatenate(cuts))
        out["leaf"].append(leaf)
    return out


def predict_forest(forest: dict, features: np.ndarray) -> np.ndarray:
    bins = binned(features, [np.asarray(e) for e in forest["edges"]])
    rows, total = np.arange(len(features)), np.full(len(features), forest["start"])
    for feature, cut, leaf in zip(*(map(np.asarray, forest[k]) for k in ("feature", "cut", "leaf"))):
        place = np.zeros(len(rows), np.int64)  # among all inner nodes, level after level
        while place.size and place[0] < len(cut):
            place = 2 * place + 1 + (bins[feature[place], rows] > cut[place])
        total += leaf[place - len(cut)]
    return total


def fit_models(rows: DataFrame, params: BoostingParams = BoostingParams()) -> DataFrame:
    """One row for each ``model`` of ``rows`` (model, features array<double>, target), with its trees.

    Rows without a target teach nothing; a model without any other rows has none.
    """
    key = rows.schema["model"].dataType.simpleString()

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        forest = fit_forest(np.stack(own["features"].to_numpy()), own["target"].to_numpy(float), params)
        return pd.DataFrame([{"model": own["model"].iloc[0], **forest}])

    return rows.select("model", "features", "target").filter("target IS NOT NULL").groupBy("model").applyInPandas(
        fit, f"model {key}, {FOREST}")


def predict_models(models: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (model, features and others) with ``prediction``; rows whose model doesn't exist are left out.

    All workers get the models, half a megabyte each.
    """
    forests = {row["model"]: row for row in models.toPandas().to_dict("records")}
    shared = rows.sparkSession.sparkContext.broadcast(forests)

    def score(batches):
        for batch in batches:
            for model, own in batch.groupby("model"):
                if model in shared.value:
                    yield own.assign(prediction=predict_forest(shared.value[model], np.stack(own["features"].to_numpy())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInPandas(score, f"{schema}, prediction double")
