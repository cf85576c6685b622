"""Jobs that store, load, publish and export tables.

Jobs that write need a place to write to.  Given only ``(spark, base_dir)``
they write under a fresh folder inside the session's checkpoint directory
(``spark.checkpoint.dir``, which on a cluster names shared storage) and read
their result back from there, so the returned DataFrame reflects what was
actually stored.  The underlying functions in :mod:`subscriber_analytics.sources`
take explicit paths for production use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.filters import revenue_week_slice
from ..operators.master import enrich_facts, subscriber_dimensions
from ..session import new_work_dir
from ..sources import csv, documents, export, tables
from .inputs import Extracts


def crm_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the CRM extract, store the clean table and read it back."""
    path = new_work_dir(spark, "crm_clean") + "/crm_clean"
    tables.store_table(Extracts(spark, base_dir).crm_clean, path)
    return tables.read_stored(spark, path, schemas.CRM_CLEAN)


def device_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the device extract, store the clean table and read it back."""
    path = new_work_dir(spark, "device_clean") + "/device_clean"
    tables.store_table(Extracts(spark, base_dir).device_clean, path)
    return tables.read_stored(spark, path, schemas.DEVICE_CLEAN)


def revenue_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the revenue extract partitioned by week, every row kept, and read it back."""
    path = new_work_dir(spark, "revenue") + "/revenue"
    tables.store_table(Extracts(spark, base_dir).revenue, path, partition_by=["week_number"])
    return tables.read_stored(spark, path, schemas.REVENUE)


def store_master_table(x: Extracts, path: str) -> None:
    tables.store_table(x.master, path, partition_by=["week_number"])


def master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the master table, store it partitioned by week and read it back."""
    path = new_work_dir(spark, "master") + "/master"
    store_master_table(Extracts(spark, base_dir), path)
    return tables.read_stored(spark, path, schemas.MASTER)


def refresh_master_week(revenue: DataFrame, dims: DataFrame, master_path: str, week: int) -> None:
    """Rebuild one week of a stored master table, leaving all other weeks untouched.

    Only that week's revenue is read (a partition filter) and only that
    week's partition is replaced, so the refresh is idempotent.
    """
    rows = enrich_facts(revenue_week_slice(revenue, week), dims)
    tables.replace_week(rows, master_path, week)


def master_week_refresh(spark: SparkSession, base_dir: str, week: int = schemas.FIRST_WEEK) -> DataFrame:
    """Store the master table, rebuild week ``week`` twice, and read the table back."""
    x = Extracts(spark, base_dir)
    path = new_work_dir(spark, "master") + "/master"
    store_master_table(x, path)
    dims_path = new_work_dir(spark, "dimensions") + "/dimensions"
    tables.store_table(subscriber_dimensions(x.crm_clean, x.device_clean), dims_path)
    dims = spark.read.parquet(dims_path)
    for _ in range(2):
        refresh_master_week(x.revenue, dims, path, week)
    return tables.read_stored(spark, path, schemas.MASTER)


def document_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the clean CRM table into a new collection and read the collection back."""
    path = new_work_dir(spark, "collections") + "/crm"
    documents.document_sink(Extracts(spark, base_dir).crm_clean, path)
    return documents.document_scan(spark, path, schemas.CRM_CLEAN)


def json_bulk_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the clean CRM rows as JSON documents to an empty target and read it back."""
    path = new_work_dir(spark, "bulk") + "/crm"
    documents.json_bulk_load(Extracts(spark, base_dir).crm_clean, path)
    return documents.document_scan(spark, path, schemas.CRM_CLEAN)


def csv_sink_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean CRM table as CSV part files, replacing the target, and read it back."""
    path = new_work_dir(spark, "csv") + "/crm"
    csv.write_csv(Extracts(spark, base_dir).crm_clean, path, mode="overwrite")
    return csv.read_csv_strings(spark, path)


def csv_sink_single_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean device table as exactly one CSV file and read it back."""
    path = new_work_dir(spark, "csv") + "/device"
    csv.write_csv(Extracts(spark, base_dir).device_clean, path, mode="overwrite", single_file=True)
    return csv.read_csv_strings(spark, path, multiline=csv.has_line_breaks(spark, path))


def csv_export_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the clean device table as ``device.csv`` and read the object back."""
    folder = new_work_dir(spark, "exports")
    target = export.csv_export_named(Extracts(spark, base_dir).device_clean, folder, "device")
    return csv.read_csv_strings(spark, target, multiline=csv.has_line_breaks(spark, target))


def clean_and_publish(spark: SparkSession, base_dir: str, replace: bool = False) -> DataFrame:
    """Batch entry point: clean both extracts, load them as collections, read back and export.

    Any failed write raises and stops the job before later steps run.
    Returns one row per collection with the documents read back and the data
    rows in its exported CSV.
    """
    x = Extracts(spark, base_dir)
    root = new_work_dir(spark, "publish")
    exports = f"{root}/exports"
    counts = []
    for name, clean, schema in (("crm", x.crm_clean, schemas.CRM_CLEAN),
                                ("device", x.device_clean, schemas.DEVICE_CLEAN)):
        collection = f"{root}/collections/{name}"
        documents.document_sink(clean, collection)
        loaded = documents.document_scan(spark, collection, schema)
        export.export_if_absent(loaded, exports, name, replace=replace)
        target = export.export_path(exports, name)
        exported = csv.read_csv_strings(spark, target, multiline=csv.has_line_breaks(spark, target))
        counts.append(loaded.agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("collection"), "documents",
            exported.select(F.count(F.lit(1))).scalar().alias("exported_rows")))
    return counts[0].unionByName(counts[1])
