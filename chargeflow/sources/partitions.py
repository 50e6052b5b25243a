"""Tables whose partitions are replaced one by one, such as the dates that a late report touches.

An update writes the new partitions into a folder of its own and then a catalog that names the folder of every partition. The
newest catalog is the table: readers see an update as a whole or not at all, a failed one changes nothing, and partitions
that it doesn't touch are neither read nor written. Earlier folders stay for readers that still use them. One writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargeflow.sources.storage import exists, list_dir, read_text, write_bytes

CATALOG = "_catalog.json"


def read_catalog(spark: SparkSession, table: str) -> dict:
    """``partitions`` (value -> folder) and ``note`` of the newest update; empty for a table that doesn't exist."""
    for name in sorted((name for name, _, _ in list_dir(spark, table) if name.startswith("version=")), reverse=True):
        if exists(spark, path := f"{table}/{name}/{CATALOG}"):
            return json.loads(read_text(spark, path))
    return {"partitions": {}, "note": None}


def read_partitions(spark: SparkSession, table: str, schema: StructType, values: list[str] | None = None) -> DataFrame:
    """The table, or only its partitions ``values``; files of other partitions aren't listed."""
    found = read_catalog(spark, table)["partitions"]
    paths = sorted(found.values() if values is None else {found[v] for v in values if v in found})
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.names)


def replace_partitions(df: DataFrame, table: str, column: str, fresh: bool = False, note: object = None) -> list[str]:
    """Replace the partitions whose values of ``column`` occur in ``df``, and return these values.

    ``column`` is text without null and stays out of the files. With ``fresh`` all other partitions leave the table.
    ``note`` is kept in the catalog.
    """
    spark = df.sparkSession
    version = f"{table}/version={time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    # Each partition goes to few tasks, split by size, and so gets few files.
    df.hint("rebalance", column).write.partitionBy(column).parquet(version)
    written = {name.split("=", 1)[1]: f"{version}/{name}" for name, _, _ in list_dir(spark, version) if "=" in name}
    kept = {} if fresh else read_catalog(spark, table)["partitions"]
    write_bytes(spark, f"{version}/{CATALOG}", json.dumps({"partitions": kept | written, "note": note}).encode())
    return sorted(written)
