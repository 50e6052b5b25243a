"""Per-row results computed in Arrow batches and added as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chargeflow.llm.words import slices
from chargeflow.plans.workspace import ship_package


def add_columns(df: DataFrame, schema: str, start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without ``drop`` and with the columns of ``schema``, which replace any of the same name.

    ``start`` runs once in each task and returns the function that turns a batch of rows into the
    new columns. Batches hold about 2 MB of text, or one longer text.
    """
    ship_package(df.sparkSession)
    new = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new} - {text.lower()}
    df = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])
    gone = {text} if text.lower() in {f.name.lower() for f in new} else set()
    kept = [f.name for f in df.schema if f.name not in {*drop, *gone}]
    out = T.StructType([*(df.schema[c] for c in kept), *new])
    names = [f.name for f in out]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = start()
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns(part)], names)

    return df.mapInArrow(compute, out)


def filter_rows(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], np.ndarray]],
                text: str = "text") -> DataFrame:
    """The rows of ``df`` for which a function says true; all columns stay.

    ``start`` runs once in each task and returns the function, which gets about 2 MB of text at a time, or one longer text.
    """
    ship_package(df.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(keep(part)))

    return df.mapInArrow(compute, df.schema)
