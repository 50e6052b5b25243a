"""Training and test splits of each site's slots."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chargeflow import config


def _sized(base: DataFrame, ratio: float) -> DataFrame:
    site = Window.partitionBy("site_id")
    n = F.count(F.lit(1)).over(site)
    return base.withColumns({"_n": n, "_train": F.floor(n * F.lit(ratio)).cast("int")})


def undersized_sites(base: DataFrame, ratio: float = config.DEFAULTS.train_ratio) -> DataFrame:
    """Sites that would keep fewer than 10 test rows: the split rejects them."""
    n = base.groupBy("site_id").agg(F.count(F.lit(1)).alias("slots"))
    return n.withColumn("test_rows", F.col("slots") - F.floor(F.col("slots") * F.lit(ratio))).filter(
        F.col("test_rows") < config.MIN_TEST_ROWS
    )


def _large_enough(rows: DataFrame, test_rows: F.Column, observation: Observation | None) -> DataFrame:
    """Rows of sites with enough test rows. The job that computes them also counts the other sites, as ``rejected_sites``."""
    enough = test_rows >= config.MIN_TEST_ROWS
    if observation is not None:
        first = F.row_number().over(Window.partitionBy("site_id").orderBy("time_step")) == 1
        rows = rows.withColumn("_rejected", first & ~enough).observe(
            observation, F.count_if("_rejected").alias("rejected_sites"))
    return rows.filter(enough)


def ordered_split(base: DataFrame, ratio: float = config.DEFAULTS.train_ratio,
                  observation: Observation | None = None) -> DataFrame:
    """The first floor(n x ratio) slots of a site by time_step train, the rest test;
    ``step`` numbers the test rows from 0. Undersized sites yield no rows; an
    ``observation`` counts them, and ``undersized_sites`` lists them."""
    order = Window.partitionBy("site_id").orderBy("time_step")
    pos = F.row_number().over(order) - 1
    sized = _sized(base, ratio).withColumn("_pos", pos)
    test = F.col("_pos") >= F.col("_train")
    return _large_enough(sized, F.col("_n") - F.col("_train"), observation).select(
        "site_id", "time_step",
        F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(test, F.col("_pos") - F.col("_train")).cast("int").alias("step"),
    )


def stratum(u: F.Column) -> F.Column:
    """'low' below 0.30, 'high' above 0.80, 'mid' otherwise (NULL included)."""
    return F.when(u < config.STRATUM_LOW, "low").when(u > config.STRATUM_HIGH, "high").otherwise("mid")


def stratified_split(base: DataFrame, ratio: float = config.DEFAULTS.train_ratio,
                     seed: int = config.SPLIT_SEED, observation: Observation | None = None) -> DataFrame:
    """Seeded split with training quotas proportional over utilization strata.

    A site trains floor(n x ratio) rows; each stratum gets floor(size x ratio)
    and the remaining places go one each to the strata with the largest
    fractional part (ties: larger stratum, then name). Within a stratum rows are
    ranked by a hash of (seed, site, time_step), so the same seed gives the same
    split on any partitioning.
    """
    df = base.select("site_id", "time_step", stratum(F.col("zone_utilization")).alias("stratum"))
    site = Window.partitionBy("site_id")
    share = F.lit(Decimal(str(ratio)))  # exact, so that equal remainders are equal
    sizes = df.groupBy("site_id", "stratum").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumns({
        "_n": F.sum("size").over(site),
        "_exact": F.col("size").cast("decimal(18,0)") * share,
    }).withColumns({
        "_floor": F.floor("_exact").cast("long"),
        "_train_total": F.floor(F.col("_n").cast("decimal(18,0)") * share).cast("long"),
    })
    sizes = sizes.withColumn("_frac", F.col("_exact") - F.col("_floor"))
    leftover = F.col("_train_total") - F.sum("_floor").over(site)
    rank = F.row_number().over(site.orderBy(F.desc("_frac"), F.desc("size"), "stratum"))
    quotas = sizes.withColumn("quota", F.col("_floor") + F.when(rank <= leftover, 1).otherwise(0))
    ranked = df.join(quotas.select("site_id", "stratum", "quota", "_n", "_train_total"),
                     ["site_id", "stratum"])
    key = F.xxhash64(F.lit(seed), F.col("site_id"), F.col("time_step"))
    order = Window.partitionBy("site_id", "stratum").orderBy(key, "time_step")
    ranked = ranked.withColumn("_r", F.row_number().over(order))
    return _large_enough(ranked, F.col("_n") - F.col("_train_total"), observation).select(
        "site_id", "time_step", "stratum",
        F.when(F.col("_r") <= F.col("quota"), "train").otherwise("test").alias("split"),
    )
