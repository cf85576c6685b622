"""Small file-system operations through Hadoop's FileSystem API.

Going through Hadoop keeps these working for every scheme the cluster
supports (HDFS, object stores, local files).  Callers only ever delete paths
they created themselves in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise IOError(f"could not rename {src} to {dst}")


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, atomically replacing an existing ``dst`` where the store allows."""
    sc = spark.sparkContext
    jvm = sc._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(s.toUri(), sc._jsc.hadoopConfiguration())
    flags = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    flags[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(s, d, flags)


def delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def data_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the data files directly in ``folder`` (skipping ``_`` and ``.`` files)."""
    fs, p = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")) and n.endswith(suffix))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; an existing one is left as it is."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder``, or nothing when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder`` that hold data."""
    fs, p = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file as a whole."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file, which appears with all its text or not at all; an existing one is an error."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    _, draft = _fs(spark, f"{folder}/_{name}-{uuid.uuid4().hex[:12]}")  # readers skip names that begin like this
    stream = fs.create(draft, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(draft, p):
        raise FileExistsError(path)
