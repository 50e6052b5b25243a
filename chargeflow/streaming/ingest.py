"""Continuous ingest of zone readings (upsert) and session exports (append)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargeflow.functions.timeparts import utc_date
from chargeflow.operators import ingest
from chargeflow.sources import read_partitions, replace_partitions, schemas


#: The partition of readings whose tick the clock doesn't know.
UNCLOCKED = "none"


def upsert_readings(stream: DataFrame, clock: DataFrame, zones: DataFrame, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Maintain the current reading per (zone, tick) from a stream of reports, in a table partitioned by date.

    Each micro-batch reads and replaces only the dates that it reports on. The rule "latest arrival wins, then larger
    occupancy, then larger volume" is a max, so a correction replaces the earlier row, and a batch that is replayed
    after a failure changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        date = F.coalesce(F.date_format(utc_date(F.col("ts")), "yyyy-MM-dd"), F.lit(UNCLOCKED))
        days = ingest.clock_times(clock).select("tick", date.alias("date"))
        dates = batch.select("tick").distinct().join(days, "tick", "left").select(
            F.coalesce("date", F.lit(UNCLOCKED))).distinct().collect()  # as many as the batch has days
        if dates:
            known = read_partitions(spark, table, schemas.CURRENT_READINGS, [r[0] for r in dates])
            reports = known.select(*schemas.ZONE_READINGS.names).unionByName(batch.select(*schemas.ZONE_READINGS.names))
            replace_partitions(ingest.current_readings(reports, clock, zones).withColumn("date", date), table, "date")

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_readings_view(spark: SparkSession, table: str) -> DataFrame:
    """The upserted readings table: one row per (zone_id, tick)."""
    return read_partitions(spark, table, schemas.CURRENT_READINGS)


def append_sessions(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean raw session exports as the batch job does and append them to ``table``.

    The Parquet file sink records committed files in its own log, so a restart
    from the checkpoint neither loses nor repeats rows.
    """
    return (
        ingest.clean_sessions(stream).writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
