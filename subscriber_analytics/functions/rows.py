"""Row-level conversions that stay on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_json(df: DataFrame, keep_nulls: bool = False) -> Column:
    """One JSON object per row over all of ``df``'s columns.

    Null fields are omitted unless ``keep_nulls`` is set, in which case they
    are written as JSON null.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), options)
