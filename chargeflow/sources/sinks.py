"""Published tables: folders of versions, of which the newest complete one counts.

A new version replaces the one before for every reader, but deletes nothing, so
a reader of the older version isn't disturbed and a failed write leaves the
table as it was. Old versions can be deleted at any time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargeflow.sources.storage import exists, list_dir


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of ``table``; None if there is none."""
    names = sorted((name for name, _, _ in list_dir(spark, table) if name.startswith("version-")), reverse=True)
    return next((f"{table}/{name}" for name in names if exists(spark, f"{table}/{name}/_SUCCESS")), None)


def write_table(df: DataFrame, table: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                keep_existing: bool = False) -> str:
    """Write ``df`` as the newest version of ``table`` and return that version's path.

    With ``keep_existing``, a table that has a complete version stays as it is. CSV output carries a header row.
    """
    if keep_existing and (path := latest_version(df.sparkSession, table)):
        return path
    path = f"{table}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    writer = df.write.mode("error").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
