"""Readers for the raw tables.

Every reader applies an explicit schema, so a column that changes type in the
files fails loudly instead of being re-inferred, and Parquet column pruning and
filter pushdown apply to whatever the caller selects afterwards. Floating NaN is
turned into NULL on read: downstream aggregates then skip it, and comparisons
such as ``NaN > 0.48`` cannot misfire.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from chargeflow.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def _nan_to_null(df: DataFrame, schema: StructType) -> DataFrame:
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns(
        {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles}
    )


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a fixed schema (CSV with a header row); NaN doubles become NULL."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return _nan_to_null(reader.load(path), schema)


def read_charge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "charge_sessions"), schemas.CHARGE_SESSIONS)


def read_zone_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "zone_readings"), schemas.ZONE_READINGS)


def read_tick_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "tick_clock"), schemas.TICK_CLOCK)


def read_zone_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "zone_info"), schemas.ZONE_INFO)


def read_tariff_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "tariff_runs"), schemas.TARIFF_RUNS)


def read_advice_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "advice_replies"), schemas.ADVICE_REPLIES)


def read_charge_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "charge_sites"), schemas.CHARGE_SITES)
