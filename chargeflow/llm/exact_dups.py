"""Exact duplicates by a tree merge of sorted digest runs.

Texts become SHA-256 digests. Each partition sorts its digests into a run in which equal ones are merged. The runs then
meet in rounds: in each, the partitions of a group of ``fan`` deal their runs among themselves by one more
digit of the digest and merge what they get. After the last round each digest lies in one place,
and no partition has held more than its share. A text that a third of all rows hold shrinks
to one entry in every run before it travels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.links import lookup
from chargeflow.plans.workspace import materialize, ship_package

#: Rows of one run, about, and runs that meet in one merge.
RUN_ROWS = 500_000
FAN = 8

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = "digest binary, keep_id long, group_size long"


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), _CAPITALS, _SMALL), 256))


def merge_runs(table: pa.Table, smallest: bool) -> pa.Table:
    """One sorted run from several: equal digests become one entry with the id that stays and the number of rows."""
    digests = np.array(table.column("digest").to_pylist(), dtype="S32")
    order = np.argsort(digests, kind="stable")  # a merge sort, which finds the sorted runs and merges them
    digests = digests[order]
    starts = np.flatnonzero(np.concatenate(([True], digests[1:] != digests[:-1])))
    ids = table.column("keep_id").to_numpy()[order]
    pick = np.minimum if smallest else np.maximum
    return pa.table({
        "digest": table.column("digest").take(pa.array(order[starts])),
        "keep_id": pick.reduceat(ids, starts),
        "group_size": np.add.reduceat(table.column("group_size").to_numpy()[order], starts),
    })


def merge_in_rounds(runs: DataFrame, parts: int, fan: int, rounds: int, smallest: bool) -> DataFrame:
    """Merge runs (place, digest, keep_id, group_size) until each digest has one entry."""
    def merged(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            places = table.column("place").to_numpy()
            for place in np.unique(places):
                run = merge_runs(table.filter(pa.array(places == place)).drop_columns("place"), smallest)
                run = run.append_column("place", pa.array(np.full(run.num_rows, place)))
                yield from run.to_batches()

    schema = f"{_RUN}, place long"
    runs = runs.repartitionById(parts, F.col("place").cast("int")).mapInArrow(merged, schema)
    for k in range(rounds):
        # the partitions whose places differ only in digit k deal their runs by digit k of the digest
        unit = fan ** k
        number = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
        digit = F.floor(number / unit) % fan
        place = F.col("place") + (digit - F.floor(F.col("place") / unit) % fan) * unit
        runs = (runs.withColumn("place", place.cast("long"))
                .repartitionById(parts, F.col("place").cast("int")).mapInArrow(merged, schema))
    return runs.drop("place")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest",
                     run_rows: int = RUN_ROWS, fan: int = FAN) -> DataFrame:
    """The group of each row: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. The row with the
    smallest (or ``largest``) id of a group stays. ``group_size`` counts rows. Rows that repeat an id and its
    text are all marked alike. Rows without an id are their group's last choice; a group of none but such
    keeps them all. Two texts are taken as identical when their SHA-256 digests are.
    """
    ship_package(docs.sparkSession)
    smallest = keep == "smallest"
    none = F.lit(2**63 - 1 if smallest else -(2**63))
    rows = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), _digest(text).alias("digest")), "digests")
    rounds, parts, count = 1, fan, rows.count()
    while parts * run_rows < count:
        rounds, parts = rounds + 1, parts * fan
    runs = rows.select("digest", F.coalesce("doc_id", none).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("place"))
    groups = materialize(merge_in_rounds(runs, parts, fan, rounds, smallest), "digest-groups")
    found = lookup(rows, groups, ["digest"], "doc_id")
    keep_id = F.when(F.col("keep_id") != none, F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), "group_size",
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: one with the smallest id. All columns stay."""
    marks = exact_duplicates(docs, doc_id, text).where("kept")
    none = F.lit(-(2**63))
    stay = marks.select(F.coalesce("doc_id", none).alias("_id"), F.unhex("text_sha256").alias("_digest")).distinct()
    same = Window.partitionBy("_id", "_digest").orderBy("_id")
    return (docs.withColumn("_id", F.coalesce(F.col(doc_id).cast("long"), none)).withColumn("_digest", _digest(text))
            .join(stay, ["_id", "_digest"], "left_semi")
            .withColumn("_number", F.row_number().over(same)).where("_number = 1").select(*[f"`{c}`" for c in docs.columns]))
