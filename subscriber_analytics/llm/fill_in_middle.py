"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, never inside a word,
and written with the middle last.  The cuts come from a digest of the row's id,
so a rerun gives the same result.  One regular expression for each row takes all
three parts in one match: its groups count the units of prefix and middle, and
are possessive, so long texts neither backtrack nor nest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "(?:[A-Za-z]+|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Units are counted in runs of this many, so that a long text is never held as millions of strings.
_RUN = 1000


def count_units(text: Column) -> Column:
    """The number of units of a text: runs of ASCII letters, and all other characters one by one."""
    run = f"{UNIT}{{{_RUN}}}+"
    rest = F.regexp_replace(text, f"\\A(?:{run})*+", "")
    # \G lets a run start only where the last one ended, so the remainder is not tried again from every character.
    return (F.regexp_count(text, F.lit(f"\\G{run}")).cast("long") * _RUN + F.regexp_count(rest, F.lit(UNIT))).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` to ``key`` and the text.

    ``plain_percent`` of the texts stay as they are, and so do empty texts and
    those that contain a mark; their two lengths are null.  A null text counts as
    empty, and a null key as an empty string.  Rows with the same key are cut by
    the same numbers.  A text is always handled whole.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("*", count_units(F.col("text")).alias("n"))
    cuts = [draw(i) % (F.col("n") + 1) for i in (0, 1)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= 100 - plain_percent), PLAIN)
            .when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    rows = rows.select("key", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    pattern = F.format_string(f"(?s)\\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\\z", "first", F.col("second") - F.col("first"))
    order = F.when(F.col("form") == PREFIX_FIRST, f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("key", "text", "n", "form", output.alias("output"))
    rows = rows.withColumn("cut", F.split("output", _MARKS, -1))
    parts = rows.withColumn("parts", _parts(F.col("cut"), F.col("form")))
    return parts.select(F.col("key").alias(key), F.col("text").alias(text), "n", "form", "output",
                        F.length(F.col("parts")[0]).cast("long").alias("prefix_chars"), F.length(F.col("parts")[1]).cast("long").alias("middle_chars"))


def _parts(cut: Column, form: Column) -> Column:
    """Prefix, middle and suffix from an output that is cut at its marks; null for a plain one."""
    return F.when(form == PREFIX_FIRST, F.array(cut[1], cut[3], cut[2])).when(form == SUFFIX_FIRST, F.array(cut[2], cut[3], cut[1]))


def restore(output: Column, form: Column) -> Column:
    """The original text of an output."""
    return F.when(form == PLAIN, output).otherwise(F.concat_ws("", _parts(F.split(output, _MARKS, -1), form)))
