"""Where jobs write tables, checkpoints and models.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session). Only a local session without that setting gets a
fresh temporary folder; on a cluster the setting is required, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chargeflow.sources import table_path, write_table
from chargeflow.sources.storage import is_dir, list_dir, write_bytes


_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a local session without it gets a temporary one, the same for all its jobs.

    The setting is read itself: Spark's own checkpoint folder is a subfolder for one application, where the next
    application would find neither tables nor models.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="chargeflow-")
    _ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name`` made from the tables of ``data_dir`` is published, in every application."""
    source = data_dir.rstrip("/")
    key = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha1(source.encode()).hexdigest()[:8]}"
    return f"{shared_root(spark)}/chargeflow/tables/{key}/{name}"


def publish(df: DataFrame, data_dir: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the published table ``name`` of ``data_dir`` and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, table_folder(spark, data_dir, name), partition_by=partition_by))


def fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A key of the files of tables ``names``: path, size and modification time."""
    h = hashlib.sha1()
    for name in names:
        path = table_path(data_dir, name)
        h.update(path.encode())
        folder, leaf = path.rsplit("/", 1)
        files = list_dir(spark, path) if is_dir(spark, path) else [e for e in list_dir(spark, folder) if e[0] == leaf]
        h.update(repr(sorted(files)).encode())
    return h.hexdigest()[:16]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for table ``name`` under the shared folder."""
    return f"{shared_root(spark)}/chargeflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared location and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the whole upstream plan) and gives the optimizer the real size
    of the table for its broadcast decisions.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs whose operators run Python on executors call this. It puts an archive
    of the package into the shared folder and hands it to Spark, as
    ``--py-files`` would. A package that already comes from an archive has been
    handed over before.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    if sc.applicationId in _SHIPPED or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package_dir.rglob("*.py")):
            z.write(source, source.relative_to(package_dir.parent))
    path = f"{fresh_path(spark, 'pyfiles')}/chargeflow.zip"
    write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
