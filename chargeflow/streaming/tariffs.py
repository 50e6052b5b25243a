"""Live tariffs: hourly prices from zone telemetry, and the adaptive tariff over
micro-batches of forecast rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.tariff import Terms
from chargeflow.functions.timeparts import hour_floor
from chargeflow.operators import backtest, ingest, telemetry, tuning
from chargeflow.sources import schemas
from chargeflow.sources.storage import remove_folder
from chargeflow.streaming.tables import read_batch, read_batches, write_batch

HOURLY_TARIFF = StructType([
    StructField("site_id", StringType()), StructField("hour_start", TimestampType()),
    StructField("ticks", LongType()), StructField("u_hour", DoubleType()),
    StructField("regime", StringType()), StructField("price", DoubleType()),
])


#: Counted readings of the hours that later reports may still change.
OPEN_READINGS = StructType([
    *(f for f in schemas.ZONE_READINGS if f.name != "volume"),
    StructField("ts", TimestampType()), StructField("close_at", TimestampType()),
])


def hourly_tariff_stream(readings: DataFrame, clock: DataFrame, zones: DataFrame, table: str, checkpoint: str,
                         params: config.TariffParams = config.DEFAULTS, lateness_minutes: int = 60,
                         trigger: dict | None = None) -> StreamingQuery:
    """Emit each site's hourly blended utilization and price once the hour closes.

    A reading counts if its tick has a clock time and it arrived no later than
    the end of its clock hour plus ``lateness_minutes``; later rows are dropped.
    An hour is released once readings count whose hour closes later by one hour
    more than the hour plus lateness. With reports arriving in order, every
    reading that may count for it has been seen by then. What comes for a
    released hour is dropped.

    Each micro-batch prices the hours that it releases from the latest counted
    reading per (zone, tick) and writes them as one batch of ``table``. Only
    the readings of hours still open are kept for the next one, in a table
    within ``checkpoint``; a long replay doesn't pass through it.
    """
    times = ingest.clock_times(clock).filter(F.col("ts").isNotNull())
    close_at = hour_floor(F.col("ts")) + F.make_dt_interval(mins=F.lit(60 + lateness_minutes))
    counted = (
        readings.join(times, "tick")
        .withColumn("close_at", close_at)
        .filter(F.col("received_at") <= F.col("close_at"))
        .select(*OPEN_READINGS.names)
    )
    delay = (2 * 60 + lateness_minutes) * 60_000_000
    closes = F.unix_micros("close_at")
    attrs = zones.select("zone_id", "charger_count")
    t = Terms.literal(params)
    open_table = f"{checkpoint.rstrip('/')}/open-readings"
    written: dict[int, str] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = read_batch(spark, open_table, batch_id - 1, OPEN_READINGS) if batch_id else batch.limit(0)
        # The newest hour is always open, so the kept readings tell what was released before.
        before, newest = (rows.agg(F.max(closes)).first()[0] for rows in (kept, batch))
        if before is not None:
            batch = batch.filter(closes > before - delay)
        released = max((at for at in (before, newest) if at is not None), default=0) - delay
        rows = kept.unionByName(batch)

        # Dealt by site and tick, readings stay where they are until their tick is blended.
        latest = _latest(rows.filter(closes <= released).repartition("site_id", "tick"))
        util = telemetry.zone_utilization(latest.join(attrs, "zone_id", "left"))
        hourly = telemetry.hourly_utilization(telemetry.blended_dealt_utilization(util))
        u = F.col("u_hour")
        write_batch(hourly.select("site_id", "hour_start", "ticks", "u_hour",
                                  T.regime(u, t).alias("regime"), T.dynamic_price(u, t).alias("price")),
                    table, batch_id)
        written[batch_id] = write_batch(_latest(rows.filter(closes > released)), open_table, batch_id)
        # A batch may run again until the next one starts, and then needs the one before.
        if batch_id - 2 in written:
            remove_folder(spark, written.pop(batch_id - 2))

    return (
        counted.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _latest(counted: DataFrame) -> DataFrame:
    """The latest reading per zone and tick, of equally late ones the largest occupancy.

    Both steps hold plain numbers, which Spark aggregates by hash; a maximum of whole readings would sort them.
    """
    key = ("site_id", "zone_id", "tick", "ts", "close_at")
    return (
        counted.groupBy(*key, "received_at").agg(F.max("occupancy").alias("occupancy"))
        .groupBy(*key).agg(F.max_by("occupancy", "received_at").alias("occupancy"),
                           F.max("received_at").alias("received_at"))
        .select(*OPEN_READINGS.names)
    )


def hourly_tariff_view(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, HOURLY_TARIFF)


# ---- adaptive tariff over micro-batches ----------------------------------------------

#: How long a run's state is kept after its last new step.
KEPT = dt.timedelta(days=30)


def _run_state(schema: StructType) -> StructType:
    """Columns of the steps that a run's next ones need, an array each."""
    carried = {f"next_{name}": DoubleType() for name in tuning.THETA} | {"cut": BooleanType(), "steady": BooleanType()}
    fields = {f.name: f.dataType for f in schema} | carried
    return StructType([StructField(name, ArrayType(kind)) for name, kind in fields.items()])


def _plain(values: pd.Series) -> list:
    """Python values with None for missing ones."""
    return [None if pd.isna(v) else getattr(v, "item", lambda v=v: v)() for v in values]


def _advance_run(window: int, columns: list[str], kept: dt.timedelta, state_schema: StructType):
    """Tunes a run's new steps after its last ``window`` ones, which are all the state it needs.

    A run that has converged keeps its last step only, which ends all later ones.
    """
    names = state_schema.names
    flags = [f.name for f in state_schema if f.dataType.elementType == BooleanType() and f.name in tuning.CARRIED]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).drop_duplicates("step")
        last = -1
        if state.exists:
            earlier = pd.DataFrame(dict(zip(names, state.get)))
            last = earlier["step"].max()
            rows = pd.concat([earlier, rows[rows["step"] > last]])
        tuned = tuning.tune(rows, window)
        tuned[flags] = tuned[flags].astype(bool)
        memory = tuned.tail(1 if tuned["converged"].any() else window)
        state.update(tuple(_plain(memory[name]) for name in names))
        state.setTimeoutDuration(max(1, int(kept.total_seconds() * 1000)))
        yield tuned.loc[tuned["step"] > last, columns]

    return run


def adaptive_tariff_stream(forecasts: DataFrame, table: str, checkpoint: str,
                           window: int = config.CONVERGENCE_WINDOW, trigger: dict | None = None,
                           kept: dt.timedelta = KEPT) -> StreamingQuery:
    """Run the adaptive tariff per run over micro-batches of forecast rows.

    ``forecasts`` has the columns of ``backtest.backtest_inputs``. The last steps of each run, with parameters, cuts
    and convergence tests, live in the state store, so a restart from the checkpoint continues each run where it
    stopped. Rows of a batch are taken in step order per run; steps at or before the last one are ignored.
    The state of a run without new steps goes after the time ``kept``; forecast rows that come later begin it anew.
    Outcomes are appended through the Parquet file sink (exactly once). Python workers need this package.
    """
    schema = backtest.tuned_schema(forecasts)
    tuned = forecasts.groupBy("run_id").applyInPandasWithState(
        _advance_run(window, schema.names, kept, _run_state(schema)), outputStructType=schema,
        stateStructType=_run_state(schema), outputMode="append", timeoutConf="ProcessingTimeTimeout",
    )
    outcomes = (
        backtest.score_tuned(tuned).select(*backtest.OUTCOME_COLUMNS)
        .writeStream.format("parquet").option("path", table)
        .option("checkpointLocation", checkpoint).outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    # State expires with the next forecast rows. Batches without rows would do it sooner, but never end an availableNow run.
    conf, setting = forecasts.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        return outcomes.start()
    finally:
        conf.set(setting, before)
