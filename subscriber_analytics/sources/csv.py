"""CSV reading and writing.

Writers keep leading and trailing spaces, escape quotes by doubling them and
write a header in every part file.  Readers keep spaces too.  Null and empty
strings are both written as an empty field, so both read back as null.

Values may hold line breaks, so readers give each file to one task.  Where no
value has any, which :func:`has_line_breaks` finds out, ``multiline=False``
splits large files among tasks.  Large extracts with line breaks in values are
best delivered as many part files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from . import fs
from .tables import conform

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
# A file is read by one task unless the reader is told otherwise; written files are bounded for that.
ROWS_PER_FILE = 1_000_000
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any value of a CSV holds a line break; all tasks share the search.

    A row that goes on in the next line has an open quote at the end of its
    first, which therefore holds an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV with a header and types inferred from the whole file.

    A missing path raises instead of yielding an empty table.
    """
    return spark.read.options(**READ_OPTIONS, multiLine=multiline, inferSchema=True).csv(path)


def read_csv_strings(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV with a header, every column as a string."""
    return spark.read.options(**READ_OPTIONS, multiLine=multiline).csv(path)


def read_revenue_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the revenue CSV, taking columns by name in any order and case, and cast them.

    Raises ``ValueError`` when a required column is missing.
    """
    return conform(read_csv_strings(spark, path, multiline), schemas.REVENUE, what=path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write CSV part files with a header; ``single_file`` gives exactly one part.

    One task has to write a single file.  It gets the finished rows from a
    temporary columnar copy beside ``path``, which takes far fewer bytes than the rows
    sent one by one, and everything before that runs in parallel.
    """
    def write(out: DataFrame, rows_per_file: int) -> None:
        out.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)

    if not single_file:
        return write(df, ROWS_PER_FILE)
    spark = df.sparkSession
    folder, slash, name = path.rstrip("/").rpartition("/")
    rows = f"{folder}{slash}_rows-{name}-{uuid.uuid4().hex[:12]}"
    try:
        df.write.option("compression", "zstd").parquet(rows)
        write(spark.read.schema(df.schema).parquet(rows).coalesce(1), 0)
    finally:
        if fs.exists(spark, rows):
            fs.delete(spark, rows)
