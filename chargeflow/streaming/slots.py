"""Hour-of-week session counts kept up to date from a stream of session exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from chargeflow.functions.timeparts import weekend_flag
from chargeflow.operators import ingest
from chargeflow.streaming.tables import read_batches, write_batch

SLOT_COUNTS = StructType([
    StructField("site_id", StringType()), StructField("hour_of_day", IntegerType()),
    StructField("day_of_week", IntegerType()), StructField("is_weekend", IntegerType()),
    StructField("session_count", LongType()), StructField("session_kwh", DoubleType()),
    StructField("session_avg_kwh", DoubleType()),
])


def session_slot_counts(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running session count and energy per site and UTC hour-of-week slot.

    A streaming aggregate keeps (count, kWh sum) per slot in the state store --
    at most 168 keys per site -- and each micro-batch writes the complete,
    updated profile as one batch of ``table``; the newest committed batch is
    the current profile (``session_slot_view``).
    """
    timed = ingest.clean_sessions(stream).filter(F.col("connect_ts").isNotNull())
    counts = timed.groupBy("site_id", "hour_of_day", "day_of_week").agg(
        F.count(F.lit(1)).alias("session_count"), F.sum("kwh").alias("session_kwh"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(
            "site_id", "hour_of_day", "day_of_week", weekend_flag(F.col("day_of_week")).alias("is_weekend"),
            "session_count", "session_kwh",
            (F.col("session_kwh") / F.col("session_count")).alias("session_avg_kwh"),
        ), table, batch_id)

    return (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def session_slot_view(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, SLOT_COUNTS, latest_only=True)
