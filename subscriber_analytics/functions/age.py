"""Customer age and ten-year age bands, computed from a clean birth year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DEFAULT_AS_OF_YEAR, UNKNOWN_YEAR

# Birth year that the reports always place in the first band, alongside the
# unknown year 0.
FIRST_BAND_YEAR = 2023
FIRST_BAND_LABEL = "0 - 10"


def customer_age(year: Column, as_of_year: int = DEFAULT_AS_OF_YEAR) -> Column:
    """``as_of_year - year`` as an integer; year 0 gives ``as_of_year``, and an age beyond 32 bits is null."""
    return (F.lit(as_of_year) - year.cast("long")).try_cast("int")


def age_segment(year: Column, as_of_year: int = DEFAULT_AS_OF_YEAR, width: int = 10) -> Column:
    """Label of the age band ``lo-hi`` of a birth year.

    ``lo = floor((age - 1) / width) * width`` and ``hi = ceil(age / width) *
    width`` with true division, so age 20 is ``10-20`` and age 21 ``20-30``.
    Birth year 2023 or the unknown year 0 is labelled ``0 - 10``.
    """
    age = F.lit(as_of_year).cast("long") - year.cast("long")
    lo = F.floor((age - 1) / F.lit(width)) * width
    hi = F.ceil(age / F.lit(width)) * width
    label = F.concat(lo.cast("long").cast("string"), F.lit("-"), hi.cast("long").cast("string"))
    return (F.when(year.isNull(), F.lit(None).cast("string"))
            .when((year == FIRST_BAND_YEAR) | (year == UNKNOWN_YEAR), F.lit(FIRST_BAND_LABEL))
            .otherwise(label))
