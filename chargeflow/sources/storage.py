"""Files and folders on whatever file system the cluster uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, size, modification time) of the entries of folder ``path``; [] if missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), int(st.getLen()), int(st.getModificationTime()))
            for st in fs.listStatus(hpath)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of a table's data files: ``path`` itself or all files below it."""
    fs, hpath = _fs(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        if not st.getPath().getName().startswith(("_", ".")):
            found.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(found)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and what is in it. Only for folders that the caller wrote itself in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, hpath = _fs(spark, path)
    content = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8")
    finally:
        content.close()
