"""Map free-text gender to a small set of labels.

Two mappings exist.  :func:`gender_rules` is the production rule chain: a
single JVM-side ``CASE`` expression.  :func:`fuzzy_gender_label` scores a
value against four labels by token-sorted longest-common-subsequence
similarity; it is Python, so it is only ever applied to the *distinct*
spellings of a column, never row by row over a large table.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers to Python workers by value, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MALE, FEMALE, OTHERS = "MALE", "FEMALE", "OTHERS"
RULE_UNKNOWN = "NOT_AVAILABLE"

# Labels the similarity mapping chooses from, in tie-breaking order.
FUZZY_LABELS = ("MALE", "FEMALE", "NOT AVAILABLE", "OTHERS")
FUZZY_UNKNOWN = "NOT AVAILABLE"
FUZZY_MIN_SCORE = 75


def gender_rules(g: Column) -> Column:
    """Ordered rules; the first that matches wins.  Nothing is trimmed.

    1. null stays null;
    2. ``M``, or upper-cased ``MALE.`` / ``MALE'`` -> MALE;
    3. ``F`` or ``FE`` -> FEMALE;
    4. longer than 4 characters and upper-cased contains ``FE`` or ``MA`` -> FEMALE;
    5. upper-cased contains ``MA`` -> MALE;
    6. upper-cased ``OTHER``, or exactly ``OTHERS`` -> OTHERS;
    7. anything else -> NOT_AVAILABLE.
    """
    u = F.upper(g)
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when((g == "M") | (u == "MALE.") | (u == "MALE'"), F.lit(MALE))
        .when((g == "F") | (g == "FE"), F.lit(FEMALE))
        .when((F.length(g) > 4) & (u.contains("FE") | u.contains("MA")), F.lit(FEMALE))
        .when(u.contains("MA"), F.lit(MALE))
        .when((u == "OTHER") | (g == "OTHERS"), F.lit(OTHERS))
        .otherwise(F.lit(RULE_UNKNOWN))
    )


_NON_WORD = re.compile(r"[^\w]", re.UNICODE)


def _token_sort(text: str) -> str:
    return " ".join(sorted(_NON_WORD.sub(" ", text.lower()).split()))


def _lcs_length(a: str, b: str) -> int:
    if not a or not b:
        return 0
    previous = [0] * (len(b) + 1)
    for ch in a:
        current = [0]
        for j, other in enumerate(b, start=1):
            current.append(previous[j - 1] + 1 if ch == other else max(previous[j], current[j - 1]))
        previous = current
    return previous[-1]


def token_sort_score(a: str, b: str) -> int:
    """``200 * LCS / (len1 + len2)`` over token-sorted forms, rounded half to even."""
    na, nb = _token_sort(a), _token_sort(b)
    if not na and not nb:
        return 0
    return int(round(200 * _lcs_length(na, nb) / (len(na) + len(nb))))



def fuzzy_gender_label(value: str | None) -> tuple[str, int]:
    """Best label and its score for one raw value (a small per-value helper)."""
    if value is None or value == "":
        return FUZZY_UNKNOWN, 0
    upper = value.upper()
    if upper in FUZZY_LABELS:
        return upper, 100
    best, best_score = FUZZY_UNKNOWN, -1
    for label in FUZZY_LABELS:
        score = token_sort_score(upper, label)
        if score > best_score:
            best, best_score = label, score
    return (best if best_score >= FUZZY_MIN_SCORE else FUZZY_UNKNOWN), best_score


FUZZY_RESULT = T.StructType([T.StructField("gender", T.StringType()), T.StructField("score", T.IntegerType())])


@F.pandas_udf(FUZZY_RESULT)
def fuzzy_gender(values: pd.Series) -> pd.DataFrame:
    """Arrow-batched similarity mapping; returns a struct of (gender, score).

    Each distinct value of a batch is scored once, so the Python work per
    batch grows with its number of spellings, not with its rows.
    """
    keys = values.astype(object).where(values.notna(), None)
    scored = {v: fuzzy_gender_label(v) for v in pd.unique(keys)}
    pairs = [scored[v] for v in keys]
    return pd.DataFrame({"gender": [p[0] for p in pairs], "score": [p[1] for p in pairs]})
