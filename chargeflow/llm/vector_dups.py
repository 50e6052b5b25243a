"""Near-duplicate vectors by p-stable hashing and exact cosines.

Vectors are brought to length one. In each table a vector's key is made of ``PROJECTIONS`` random projections, each cut
into steps of ``STEP``; near vectors fall into the same steps. Vectors of one label that share a key in any table
are compared by their cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.links import components, grouped, lookup, paired_blocks, sorted_groups
from chargeflow.plans.workspace import materialize, ship_package

#: Unit vectors with a cosine of 0.93 share a projection's step in 80 of 100 cases, and a key in at least one table in
#: 99.7 of 100; nearer ones more often. Unrelated vectors share a key once in about 2000 tables.
TABLES, PROJECTIONS, STEP = 32, 8, 1.5
#: Vectors of one block of a key.
BLOCK = 2000


def table_keys(vectors: np.ndarray) -> np.ndarray:
    """The 64-bit key of each unit vector in each table."""
    random = np.random.default_rng([5, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((vectors @ directions + random.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP)
    steps = steps.astype(np.int64).astype(np.uint64).reshape(len(vectors), TABLES, PROJECTIONS)
    keys = np.zeros(steps.shape[:2], np.uint64)
    for k in range(PROJECTIONS):
        keys = (keys + steps[:, :, k] + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as unit vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keys(vectors: DataFrame) -> DataFrame:
    def compute(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                for at in range(0, part.num_rows, 1000):
                    turn = part.slice(at, 1000)
                    keys = table_keys(_matrix(turn.column("vector")))
                    repeated = {c: turn.column(c).take(pa.array(np.repeat(np.arange(len(keys)), TABLES)))
                                for c in ("vec_id", "label", "dims")}
                    yield pa.RecordBatch.from_pydict(repeated | {
                        "tab": np.tile(np.arange(TABLES, dtype=np.int32), len(keys)), "key": keys.reshape(-1)})

    return vectors.select("vec_id", "label", "dims", "vector").mapInArrow(
        compute, "vec_id long, label long, dims int, tab int, key long")


def _compare(members: DataFrame, least: float) -> DataFrame:
    """(vec_id, root, n_links): for each vector with links in its group, a vector it reaches and what it links with.

    A pair that meets in several tables counts in the first. In a pair of blocks, only pairs across them count.
    """
    keys = ["label", "dims", "tab", "key", "part", "other"]

    def compute(batches):
        for group in sorted_groups(batches, keys):
            if group.num_rows < 2:
                continue
            ids, copies, own = (group.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
            vectors, table = _matrix(group.column("vector")), group.column("tab")[0].as_py()
            linked = vectors @ vectors.T >= least
            np.fill_diagonal(linked, False)
            if group.column("part")[0].as_py() != group.column("other")[0].as_py():
                linked &= own[:, None] != own
            if not linked.any():
                continue
            root, waiting = np.arange(len(ids)), np.ones(len(ids), bool)
            for start in np.flatnonzero(linked.any(axis=1)):
                front = np.array([start]) if waiting[start] else np.zeros(0, int)
                waiting[start] = False
                while len(front):
                    front = np.flatnonzero(linked[front].any(axis=0) & waiting)
                    waiting[front], root[front] = False, start
            if table:
                before = table_keys(vectors)[:, :table]
                for k in range(table):
                    linked &= before[:, k][:, None] != before[:, k]
            has = (root != np.arange(len(ids))) | linked.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(ids[root[has]]),
                                              pa.array((linked @ copies)[has])], ["vec_id", "root", "n_links"])

    return grouped(members, keys).mapInArrow(compute, "vec_id long, root long, n_links long")


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.93) -> DataFrame:
    """Links of each vector: (vec_id, n_links, component_id, kept).

    Two vectors link when their labels and lengths are equal and their cosine is at least ``least``. ``n_links`` counts
    rows, copies included; ``component_id`` is the smallest id reachable, and the row that has it is kept. Rows whose
    label or vector is null, or whose vector is zero, empty or holds a null or non-finite component, link with nothing.
    Equal vectors are compared once and counted as often as they occur. Rows that repeat an id count one by one and
    get the same component. Rows without an id link with nothing and are kept.
    """
    ship_package(vectors.sparkSession)
    v = F.col("vector")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    same = ["label", "dims", "set_a", "set_b"]
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .withColumn("usable", F.coalesce(usable, F.lit(False)))
            .withColumn("dims", F.when(F.col("usable"), F.size("vector")))
            .withColumn("set_a", F.when(F.col("usable"), F.xxhash64("vector")))
            .withColumn("set_b", F.when(F.col("usable"), F.xxhash64(F.lit(1), "vector"))))
    classes = materialize(
        rows.where("usable").groupBy(*same)
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")), "vector-classes")
    keyed = paired_blocks(_keys(classes).withColumn("weight", F.lit(1)), ["label", "dims", "tab", "key"], "vec_id",
                          "weight", BLOCK)
    met = keyed.join(classes.select("vec_id", "label", "dims", "copies", "vector"), ["vec_id", "label", "dims"])
    links = materialize(_compare(met, least), "vector-links")
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("near"))
    facts = (classes.select(*same, "copies", F.col("vec_id").alias("first_id"))
             .join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
             .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left"))
    found = lookup(rows.select("vec_id", *same), facts, same, "vec_id")
    component = F.coalesce("component", "first_id", "vec_id")
    return found.select("vec_id", F.coalesce(F.coalesce("near", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
