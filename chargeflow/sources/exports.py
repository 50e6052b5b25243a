"""Readers for raw exports in their original shapes: session JSON from station
controllers, and wide telemetry CSVs (one column per zone) with their clock and
zone files.

They produce the same tables as the Parquet readers, so every operator works
on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chargeflow.sources import schemas

#: White space and the byte order mark that may come before a document.
BLANKS = " \t\r\n\ufeff"

# One exported session as the controllers write it.
SESSION_RECORD = StructType([
    StructField("sessionID", StringType()),
    StructField("stationID", StringType()),
    StructField("connectionTime", StringType()),
    StructField("disconnectTime", StringType()),
    StructField("kWhDelivered", DoubleType()),
])


#: What may stand before a document's first session, and text between or after sessions.
_OPENING = r'[\s\uFEFF,\[]*(?:\{\s*"sessions"\s*:\s*\[\s*)?'
_BETWEEN = r'(?:[\s\uFEFF,\[\]]*|[\s\uFEFF]*\{\s*"sessions"\s*:\s*(?:\[\s*\]|null)\s*)'


def _whole_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Sessions of files that are read as one text each, for records that hold braces themselves."""
    doc = spark.read.text(paths, wholetext=True).select(F.ltrim("value", F.lit(BLANKS)).alias("doc"))
    as_array = F.from_json("doc", ArrayType(SESSION_RECORD))
    as_envelope = F.from_json("doc", StructType([StructField("sessions", ArrayType(SESSION_RECORD))]))
    records = doc.select(
        F.when(F.col("doc").startswith("["), as_array).otherwise(as_envelope["sessions"]).alias("records"))
    unreadable = F.array(F.lit(None).cast(SESSION_RECORD))
    return records.select(F.explode(F.coalesce("records", unreadable)).alias("r")).select("r.*")


def _documents(spark: SparkSession, path: str) -> DataFrame:
    """Sessions of JSON documents of any size: Spark splits a file at closing braces, where a session ends."""
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    between = F.col("value").rlike(f"^{_BETWEEN}$")
    flat = F.col("value").rlike(rf'^{_OPENING}\{{\s*"[^{{]*$')
    files = pieces.groupBy("file").agg(
        F.bool_or(~between & ~flat).alias("nested"), F.max("place").alias("last"),
        F.bool_or(between & (F.contains("value", F.lit("]")) | F.contains("value", F.lit("null")))).alias("complete"))
    odd = files.filter("nested OR NOT complete").collect()  # one row for each such file
    nested = [r.file for r in odd if r.nested]
    cut = [f"{r.last} {r.file}" for r in odd if not r.nested]  # their last session lacks its end
    pieces = pieces.filter(~between)
    if cut:
        pieces = pieces.withColumn("value", F.when(~F.concat_ws(" ", "place", "file").isin(cut), F.col("value")).otherwise("{"))
    bad = StructField("_bad", StringType())
    record = F.from_json(F.concat(F.regexp_extract("value", r"\{[^{]*$", 0), F.lit("}")), StructType([*SESSION_RECORD, bad]),
                         {"columnNameOfCorruptRecord": "_bad"})
    parsed = pieces.filter(~F.col("file").isin(nested)) if nested else pieces
    rows = parsed.select(record.alias("r")).select(
        *[F.when(F.col("r._bad").isNull(), F.col(f"r.{c}")).alias(c) for c in SESSION_RECORD.names])
    return rows.unionByName(_whole_documents(spark, nested)) if nested else rows


def read_session_json(spark: SparkSession, path: str, site_id: str | None = None,
                      lines: bool = False) -> DataFrame:
    """Raw sessions from JSON exports.

    With ``lines=False`` each file is one document: a top-level array of records, or an object whose ``sessions``
    member is that array. Files of any size are read by many tasks. Only files whose records hold braces, in nested objects
    or in text, are read whole, one task each; a first pass over the text finds them. With ``lines=True`` the files are JSON
    Lines. Either way an explicit schema applies, ids are read as text, and the result has the columns of the
    ``charge_sessions`` table, so ``clean_sessions`` applies unchanged (a missing station becomes 'unknown' there); no
    sessions give an empty table. A record that can't be read, such as one cut short, gives a row of nulls, which the quality
    report counts among the sessions without an id; the others of its file stay.
    """
    rows = spark.read.schema(SESSION_RECORD).json(path) if lines else _documents(spark, path)
    return rows.select(
        F.col("sessionID").alias("session_id"),
        F.lit(site_id).cast("string").alias("site_id"),
        F.col("stationID").alias("station_id"),
        F.col("connectionTime").alias("connection_time"),
        F.col("disconnectTime").alias("disconnect_time"),
        F.col("kWhDelivered").alias("kwh_delivered"),
    )


def write_session_json(df: DataFrame, path: str) -> str:
    """Write cleaned sessions as JSON Lines unless ``path`` already holds output."""
    df.write.mode("ignore").json(path)
    return path


def unpivot_matrix(wide: DataFrame, value: str) -> DataFrame:
    """Wide telemetry (first column the 1-based tick, then one column per zone id)
    to long rows (tick, zone_id, value). NULL cells are kept, so a rolling
    window over ticks sees the same rows as the matrix."""
    tick_col, zone_cols = wide.columns[0], wide.columns[1:]
    long = wide.unpivot([tick_col], [F.col(f"`{c}`").cast("double").alias(c) for c in zone_cols],
                        "zone_id", value)
    return long.select(F.col(tick_col).cast("int").alias("tick"), F.col("zone_id").cast("long").alias("zone_id"),
                       value)


def read_matrix_csv(spark: SparkSession, path: str, value: str) -> DataFrame:
    """A wide telemetry CSV with a header of zone ids, read with a schema built
    from that header (tick as integer, every zone as double), then unpivoted."""
    header = spark.read.text(path).limit(1).first()[0].split(",")
    schema = StructType([StructField(header[0], IntegerType())]
                        + [StructField(name, DoubleType()) for name in header[1:]])
    wide = spark.read.schema(schema).option("header", True).csv(path)
    return unpivot_matrix(wide, value)


CLOCK_CSV = StructType([StructField(c, IntegerType()) for c in ("year", "month", "day", "hour", "minute",
                                                                  "second")])

ZONES_CSV = StructType([
    StructField("num", IntegerType()), StructField("grid", LongType()), StructField("count", IntegerType()),
    StructField("fast_count", IntegerType()), StructField("slow_count", IntegerType()),
    StructField("area", DoubleType()), StructField("lon", DoubleType()), StructField("la", DoubleType()),
    StructField("CBD", IntegerType()), StructField("dynamic_pricing", IntegerType()),
])


def read_clock_csv(spark: SparkSession, path: str) -> DataFrame:
    """A clock file of six date parts per row; the tick is the 1-based row number
    in time order (the file is assumed chronological). The clock is one row per
    tick, so one ordered window over it is small."""
    parts = spark.read.schema(CLOCK_CSV).option("header", True).csv(path)
    order = Window.orderBy("year", "month", "day", "hour", "minute", "second")
    return parts.select(F.row_number().over(order).cast("int").alias("tick"), *CLOCK_CSV.fieldNames())


def read_zones_csv(spark: SparkSession, path: str, site_id: str | None = None) -> DataFrame:
    """A zone information file, renamed to the ``zone_info`` table."""
    z = spark.read.schema(ZONES_CSV).option("header", True).csv(path)
    return z.select(
        F.col("grid").alias("zone_id"), F.lit(site_id).cast("string").alias("site_id"),
        F.col("count").alias("charger_count"), "fast_count", "slow_count", F.col("area").alias("area_km2"),
        "lon", F.col("la").alias("lat"), F.col("CBD").alias("is_cbd"), "dynamic_pricing",
    )


def read_telemetry_csv(spark: SparkSession, folder: str, site_id: str | None = None) -> dict[str, DataFrame]:
    """The four telemetry files of a folder (occupancy.csv, volume.csv, time.csv,
    information.csv) as the ``zone_readings``, ``tick_clock`` and ``zone_info``
    tables. Matrix exports carry no arrival time, so received_at is NULL."""
    occupancy = read_matrix_csv(spark, f"{folder}/occupancy.csv", "occupancy")
    volume = read_matrix_csv(spark, f"{folder}/volume.csv", "volume")
    readings = occupancy.join(volume, ["tick", "zone_id"], "full").select(
        F.lit(site_id).cast("string").alias("site_id"), "zone_id", "tick", "occupancy", "volume",
        F.lit(None).cast("timestamp").alias("received_at"))
    return {
        "zone_readings": readings.select(*schemas.ZONE_READINGS.fieldNames()),
        "tick_clock": read_clock_csv(spark, f"{folder}/time.csv"),
        "zone_info": read_zones_csv(spark, f"{folder}/information.csv", site_id),
    }
