"""Groups of linked rows: lookups that spread hot keys, block-wise pairing, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.plans.workspace import materialize

#: A key's rows are dealt over so many places in lookups.
BLOCKS = 64
#: Members of a large key that meet all others of it.
HUBS = 8


def lookup(rows: DataFrame, facts: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Left join of ``rows`` with ``facts`` (one row per key) where a key may hold a third of all rows.

    The facts first go to each (key, block) that occurs, then the rows meet them there, so that
    no task gets all rows of a key. ``row_id`` decides the block.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(row_id), F.lit(BLOCKS)))
    wanted = rows.select(*keys, "_block").distinct().join(facts, keys)
    return rows.join(wanted, [*keys, "_block"], "left").drop("_block")


def paired_blocks(members: DataFrame, keys: list[str], row_id: str, weight: str, most: int) -> DataFrame:
    """Deal the members of each key to tasks so that every two meet and no task gets more than about 2 * ``most``.

    Keys with one member are dropped. A key whose weights sum to at most ``most`` gets one group
    (``part`` 0, ``other`` 0). A heavier one is split into blocks by ``row_id``, and each
    pair of blocks is a group; ``block`` tells a member's own.
    """
    sizes = (members.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_weight"))
             .where("_n > 1")
             .select(*keys, F.ceil(F.col("_weight") / most).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(F.lit("block"), F.col(row_id)), F.greatest("_blocks", F.lit(1))).cast("int")
    return (lookup(members, sizes, keys, row_id).where("_blocks IS NOT NULL")
            .withColumn("_own", own)
            .withColumn("_with", F.explode(F.sequence(F.lit(0), F.greatest("_blocks", F.lit(1)) - 1)))
            .withColumn("part", F.least("_own", "_with")).withColumn("other", F.greatest("_own", "_with"))
            .withColumnRenamed("_own", "block").drop("_blocks", "_with"))


def linked_members(members: DataFrame, keys: list[str], row_id: str, weight: str, most: int,
                   find_links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of the links between members of one key, where most members of a large key are alike.

    ``find_links`` gets members with the group (``keys``, ``part``, ``other``) that each meets in, and returns links
    (a, b) that connect whatever is connected within a group. A group weighs at most about 2 * ``most``.

    A key heavier than ``most`` is split into blocks, and a few of its members, the hubs, join every block. Members that
    have thereby become one component needn't meet again. Only those outside of the key's largest component still meet all
    others, block by block, so no link is lost, and a key of near copies costs in proportion to its size.
    """
    sizes = (members.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_weight"))
             .where("_n > 1")
             .select(*keys, F.greatest(F.ceil(F.col("_weight") / most), F.lit(1)).cast("int").alias("_blocks")))
    members = materialize(lookup(members, sizes, keys, row_id).where("_blocks IS NOT NULL"), "members")
    spread = F.xxhash64(F.lit("block"), F.col(row_id))
    large = members.where("_blocks > 1")
    hubs = (large.where(F.col(weight) <= most / (4 * HUBS))  # together at most a quarter of a block
            .groupBy(*keys, "_blocks", F.pmod(F.xxhash64(F.lit("hub"), F.col(row_id)), F.lit(HUBS)))
            .agg(F.min(F.struct(row_id, weight)).alias("hub"))
            .select(*keys, "hub.*", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("part")))
    own = F.pmod(spread, F.col("_blocks")).cast("int")
    blocks = members.select(*keys, row_id, weight, own.alias("part")).unionByName(hubs).distinct()
    # written, so that Spark knows how few they are before it joins them with texts
    found = components(find_links(materialize(blocks.withColumn("other", F.col("part")), "meetings")))
    if large.isEmpty():
        return found

    placed = (large.join(found.withColumnRenamed("id", row_id), row_id, "left")
              .withColumn("component", F.coalesce("component", row_id)))
    largest = (placed.groupBy(*keys, "component").agg(F.sum(weight).alias("w"))
               .groupBy(*keys).agg(F.sum("w").alias("total"), F.max(F.struct("w", "component")).alias("top"))
               .where("total > top.w")
               .select(*keys, F.col("top.component").alias("_main"),
                       F.ceil((F.col("total") - F.col("top.w")) / most).cast("int").alias("_outside"),
                       F.ceil(F.col("top.w") / most).cast("int").alias("_inside")))
    # blocks of members outside of the largest component come first, and meet all blocks; the others meet only those
    outside = F.col("component") != F.col("_main")
    block = F.when(outside, F.pmod(spread, F.col("_outside"))).otherwise(F.col("_outside") + F.pmod(spread, F.col("_inside")))
    last = F.when(outside, F.col("_outside") + F.col("_inside")).otherwise(F.col("_outside")) - 1
    again = (lookup(placed, largest, keys, row_id).where("_main IS NOT NULL")
             .withColumn("_own", block.cast("int")).withColumn("_with", F.explode(F.sequence(F.lit(0), last)))
             .where("_own <> _with")
             .select(*keys, row_id, weight, F.least("_own", "_with").alias("part"), F.greatest("_own", "_with").alias("other")))
    known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return components(find_links(materialize(again, "meetings")).unionByName(known))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``keys`` (integer columns), one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(c[begin] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def grouped(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with each key's rows side by side in one partition, for :func:`sorted_groups`."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has long columns a and b; rows may repeat. Returns (id, component) for all ids with a link to
    another. Each round hangs neighbours on the smallest one seen from their larger, then from their smaller
    side, until every group is a star. Rounds grow with the logarithm of the longest chain. Each round is
    written to the shared folder, so lost executors cost one round.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = (lookup(both, least, ["a"], "b").where("b > a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        wide = materialize(wide, "links")
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = lookup(wide, least, ["a"], "b")
        edges = materialize(near.select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                        .alias("e")).select("e.*").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
