"""Stream sources and batch-versioned tables written from ``foreachBatch``.

A versioned table keeps every micro-batch's output in its own folder
``batch=<id>-<attempt>``. Attempts never overwrite each other; a folder counts
once it holds Spark's ``_SUCCESS`` marker, and readers keep one committed
attempt per batch id, so a batch that is replayed after a failure is neither
lost nor counted twice.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargeflow.sources.storage import exists, is_dir, list_dir

_BATCH_DIR = re.compile(r"^batch=(\d+)-([0-9a-f]+)$")


def read_stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet`` (a folder of files, or one file)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single file is streamed through a one-file glob under its folder.
    return reader.option("basePath", data_dir).parquet(path[:-1] + "[" + path[-1] + "]")


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    """Write one micro-batch's rows as a new attempt folder of ``table``."""
    path = f"{table.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    return path


def committed_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed attempt folder per batch id (one per id, the lexically first)."""
    found: dict[int, str] = {}
    for name, _, _ in sorted(list_dir(spark, table)):
        m = _BATCH_DIR.match(name)
        folder = f"{table.rstrip('/')}/{name}"
        if m and exists(spark, f"{folder}/_SUCCESS"):
            found.setdefault(int(m.group(1)), folder)
    return found


def read_batches(spark: SparkSession, table: str, schema: StructType, latest_only: bool = False) -> DataFrame:
    """All committed batches of ``table`` (or only the newest one)."""
    batches = committed_batches(spark, table)
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [batches[max(batches)]] if latest_only else [batches[k] for k in sorted(batches)]
    return spark.read.schema(schema).parquet(*paths)


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """The committed rows of one batch of ``table``."""
    for name, _, _ in sorted(list_dir(spark, table)):
        m = _BATCH_DIR.match(name)
        folder = f"{table.rstrip('/')}/{name}"
        if m and int(m.group(1)) == batch_id and exists(spark, f"{folder}/_SUCCESS"):
            return spark.read.schema(schema).parquet(folder)
    raise FileNotFoundError(f"{table} has no batch {batch_id}; a stream without it needs a new checkpoint and table")
