"""Document collections: one flat document per row.

With a document-store connector on the classpath, pass its format name and
options.  Without one, a collection is a folder of JSON lines, and the sink
plays the store's part by adding a document id ``_id``.  Null fields are
omitted from documents either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rows import row_json

ID_FIELD = "_id"
JSON_LINES = "json"


def _with_store_id(df: DataFrame) -> DataFrame:
    # A content hash: stable when a task is retried, unique for distinct rows.
    return df.withColumn(ID_FIELD, F.sha2(row_json(df, keep_nulls=True), 256))


def document_sink(df: DataFrame, collection: str, fmt: str = JSON_LINES, options: dict | None = None) -> None:
    """Write ``df`` as a new collection; an existing collection is an error and is left unchanged."""
    out = _with_store_id(df) if fmt == JSON_LINES else df
    writer = out.write.format(fmt).mode("errorifexists").options(**(options or {}))
    writer.save(collection) if fmt == JSON_LINES else writer.save()


def json_bulk_load(df: DataFrame, target: str, fmt: str = JSON_LINES, options: dict | None = None) -> None:
    """Append ``df``'s rows as documents, in parallel from the executors, keeping existing ones."""
    writer = df.write.format(fmt).mode("append").options(**(options or {}))
    writer.save(target) if fmt == JSON_LINES else writer.save()


def document_scan(spark: SparkSession, collection: str, schema: T.StructType, fmt: str = JSON_LINES,
                  options: dict | None = None) -> DataFrame:
    """Read a collection with a declared schema, without the store's document id.

    Fields missing from a document read as null.
    """
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    df = reader.load(collection) if fmt == JSON_LINES else reader.load()
    return df.drop(ID_FIELD).select(*[f.name for f in schema.fields])
