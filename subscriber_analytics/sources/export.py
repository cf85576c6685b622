"""Publish a table as one named CSV object, atomically.

The table is written as a single part into a private staging folder next to
the target and then renamed to ``<name>.csv``.  Until that rename nothing
named ``<name>.csv`` exists or changes, so a failure publishes nothing.  On
HDFS the rename is atomic; on object stores it is a copy, which still never
exposes a partial object under the final name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from . import fs
from .csv import write_csv


def export_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def csv_export_named(df: DataFrame, folder: str, name: str, replace: bool = True) -> str:
    """Publish ``df`` as ``folder/name.csv`` with a header and no index column."""
    spark = df.sparkSession
    target = export_path(folder, name)
    token = uuid.uuid4().hex[:12]
    staging = f"{folder.rstrip('/')}/_staging-{name}-{token}"
    fs.mkdirs(spark, folder)
    try:
        write_csv(df, staging, mode="errorifexists", single_file=True)
        parts = fs.data_files(spark, staging, suffix=".csv")
        if len(parts) != 1:
            raise IOError(f"expected one CSV part in {staging}, found {len(parts)}")
        if fs.exists(spark, target) and not replace:
            raise FileExistsError(target)
        fs.rename_replacing(spark, f"{staging}/{parts[0]}", target)
    finally:
        if fs.exists(spark, staging):
            fs.delete(spark, staging)
    return target


def export_if_absent(df: DataFrame, folder: str, name: str, replace: bool = False) -> bool:
    """Export when ``name.csv`` is absent; otherwise replace it only if ``replace`` is set.

    Returns whether anything was written.  The choice is an argument, never
    an interactive prompt.
    """
    if fs.exists(df.sparkSession, export_path(folder, name)) and not replace:
        return False
    csv_export_named(df, folder, name, replace=True)
    return True
