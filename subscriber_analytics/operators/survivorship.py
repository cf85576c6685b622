"""Pick one surviving row per subscriber.

Both survivor rules are expressed as an *aggregation*, ``min`` over a struct
whose leading fields are the ranking keys and whose trailing fields are the
row itself.  Unlike ``row_number()`` over a window, an aggregate combines on
the map side before the shuffle, so a subscriber that owns a large share of
all rows never lands in a single task.  Comparing structs field by field gives
the lexicographic order; each nullable tie-break column is preceded by its
``isNull`` flag so that nulls sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ACTIVE, DEACTIVE, IDLE, NOT_AVAILABLE, SUSPEND, UNKNOWN_YEAR
from .skew import left_join_unique

PROFILE = ["msisdn", "year_of_birth", "mobile_type", "gender"]
CRM_COLUMNS = ["msisdn", "gender", "year_of_birth", "system_status", "mobile_type", "value_segment"]
DEVICE_COLUMNS = ["msisdn", "imei_tac", "brand_name", "model_name", "os_name", "os_vendor"]
_COUNTS = {"active_count": ACTIVE, "suspend_count": SUSPEND, "idle_count": IDLE, "deactive_count": DEACTIVE}


def _nulls_last(*names: str) -> list[Column]:
    out: list[Column] = []
    for name in names:
        out += [F.col(name).isNull(), F.col(name)]
    return out


def best_row_per_key(df: DataFrame, key: str, rank: list[Column], payload: list[str]) -> DataFrame:
    """Keep, per ``key`` (null being one group), the row smallest by ``rank``.

    ``rank`` must end in a total order over ``payload`` for the result to be
    deterministic.  Runs as one hash-partitioned aggregation with a partial
    (map-side) phase.
    """
    ranked = F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)],
                      *[F.col(c).alias(f"p_{c}") for c in payload if c != key])
    best = df.groupBy(key).agg(F.min(ranked).alias("_best"))
    # The key is taken from the grouping column, not from the struct, so the
    # result keeps its hash partitioning on the key and later joins on it
    # need no further shuffle.
    return best.select(*[F.col(key) if c == key else F.col(f"_best.p_{c}").alias(c) for c in payload])


def _profile_status_counts(weight: Column) -> dict[str, Column]:
    return {name: F.sum(F.when(F.col("system_status") == status, weight).otherwise(F.lit(0))).cast("long")
            for name, status in _COUNTS.items()}


def crm_status_counts(crm: DataFrame) -> DataFrame:
    """Attach to every row the ACTIVE/SUSPEND/IDLE/DEACTIVE row counts of its profile.

    A profile is (msisdn, year, plan type, gender) with null equal to null:
    the four columns form one struct key, and structs compare equal when
    their fields do, nulls included.  Counts come from an aggregation with a
    map-side phase and are joined back with the hot-key split, so a profile
    holding a large share of the rows is not sent to a single task.
    """
    key = F.struct(*PROFILE)
    counts = (crm.groupBy(key.alias("_profile"))
              .agg(*[v.alias(k) for k, v in _profile_status_counts(F.lit(1)).items()]))
    joined = left_join_unique(crm.withColumn("_profile", key), counts, "_profile")
    return joined.select(*crm.columns, *_COUNTS)


def status_vote_keys(status: str | None, a: Column, s: Column, i: Column, d: Column) -> tuple[Column, Column]:
    """Vote keys k1 and k2 of a row whose status is ``status``, given its profile's counts.

    ``status=None`` stands for any text other than the four exact statuses.

    * k1: 0 for a DEACTIVE row when the profile has exactly one DEACTIVE row, else 1.
    * k2, ACTIVE: 0 if a > s > 0, a > i > 0 or s = i = 0.
    * k2, SUSPEND: 0 if a < s; 1 if a = s, or a = s + i with s > 0 and i > 0.
    * k2, IDLE: 1 if a = i.
    * k2 otherwise: 2.
    """
    one, two = F.lit(1), F.lit(2)
    if status == ACTIVE:
        return one, F.when(((a > s) & (s > 0)) | ((a > i) & (i > 0)) | ((s == 0) & (i == 0)), 0).otherwise(two)
    if status == SUSPEND:
        return one, F.when(a < s, 0).when((a == s) | ((a == s + i) & (s > 0) & (i > 0)), 1).otherwise(two)
    if status == IDLE:
        return one, F.when(a == i, 1).otherwise(two)
    if status == DEACTIVE:
        return F.when(d == 1, 0).otherwise(one), two
    return one, two


def _nulls_last_struct(*cols: Column) -> Column:
    fields = []
    for n, c in enumerate(cols):
        fields += [c.isNull().alias(f"n{n}"), c.alias(f"v{n}")]
    return F.struct(*fields)


def crm_survivor(crm: DataFrame) -> DataFrame:
    """One CRM row per msisdn by the status vote, then completeness.

    Input: rows after cast, fill and gender rules.  Within a profile every
    row shares msisdn, year, plan type and gender, and a row's vote keys
    depend only on its status, so a profile reduces to its four status
    counts plus, per status, the smallest value tier (and, for any other
    status text, the smallest status and tier).  That reduction is one
    aggregation with a map-side phase; the winner per msisdn is then a
    ``min`` over at most five candidates per profile, a second aggregation.
    Exact repeats count as votes and heavy subscribers combine map-side.
    """
    status, segment = F.col("system_status"), F.col("value_segment")
    exact = list(_COUNTS.values())
    per_profile = crm.groupBy(*PROFILE).agg(
        *[v.alias(k) for k, v in _profile_status_counts(F.lit(1)).items()],
        *[F.min(F.when(status == st, _nulls_last_struct(segment))).alias(f"_seg_{st}") for st in exact],
        F.min(F.when(~F.coalesce(status.isin(*exact), F.lit(False)), _nulls_last_struct(status, segment)))
        .alias("_other"),
    )
    a, s, i, d = (F.col(n) for n in _COUNTS)
    # Keys shared by every row of a profile: unknown year (k3) and unlabelled gender (k4).
    profile_keys = per_profile.withColumns({
        "_k3": F.when(F.col("year_of_birth") == UNKNOWN_YEAR, 1).otherwise(0),
        "_k4": F.when(F.col("gender").isin("MALE", "FEMALE", "OTHERS"), 0).otherwise(1),
    })

    def candidate(present: Column, status_text: str | None, st: Column, seg: Column) -> Column:
        k1, k2 = status_vote_keys(status_text, a, s, i, d)
        row = [F.col("gender"), F.col("year_of_birth"), st, F.col("mobile_type"), seg]
        fields = [k1.alias("r0"), k2.alias("r1"), F.col("_k3").alias("r2"), F.col("_k4").alias("r3")]
        for n, c in enumerate(row):
            fields += [c.isNull().alias(f"t{n}n"), c.alias(f"t{n}")]
        return F.when(present, F.struct(*fields))

    candidates = [candidate(F.col(k) > 0, st, F.lit(st), F.col(f"_seg_{st}.v0")) for k, st in _COUNTS.items()]
    candidates.append(candidate(F.col("_other").isNotNull(), None, F.col("_other.v0"), F.col("_other.v1")))
    best = profile_keys.select("msisdn", F.array_min(F.array(*candidates)).alias("_c"))
    winners = best.groupBy("msisdn").agg(F.min("_c").alias("_best"))
    return winners.select("msisdn", *[F.col(f"_best.t{n}").alias(c) for n, c in enumerate(CRM_COLUMNS[1:])])


def device_survivor(device: DataFrame) -> DataFrame:
    """One device row per msisdn, preferring a known brand, then model, OS and vendor.

    The order is lexicographic over four "is NOT_AVAILABLE" flags; ties are
    broken by TAC, brand, model, OS and vendor ascending with nulls last.
    """
    flags = [F.when(F.col(c) == NOT_AVAILABLE, 1).otherwise(0) for c in DEVICE_COLUMNS[2:]]
    rank = flags + _nulls_last(*DEVICE_COLUMNS[1:])
    return best_row_per_key(device, "msisdn", rank, DEVICE_COLUMNS)


# Names of the rank keys, in order, for the survivor audit.
DECIDING_KEYS = ("deactive_rule", "status_vote", "known_year", "known_gender")


def _row_vote_keys(a: Column, s: Column, i: Column, d: Column) -> tuple[Column, Column]:
    status = F.col("system_status")
    per_status = {st: status_vote_keys(st, a, s, i, d) for st in _COUNTS.values()}
    k1 = F.lit(1)
    k2 = F.lit(2)
    for st, (s1, s2) in per_status.items():
        k1 = F.when(status == st, s1).otherwise(k1)
        k2 = F.when(status == st, s2).otherwise(k2)
    return k1, k2


def crm_survivor_audit(crm: DataFrame) -> DataFrame:
    """Per msisdn: how many rows competed and which rank key chose the survivor.

    Input: rows after cast, fill and gender rules.  ``decided_by`` names the
    first key on which the surviving row beats the best other distinct row:
    deactive_rule, status_vote, known_year, known_gender, tie_break (the
    remaining column order), or single_row when only one distinct row exists.
    Every step is an aggregation or a join between per-subscriber
    aggregates; distinct rows per subscriber are bounded by the attribute
    values, not by the number of raw rows.
    """
    key = F.struct("msisdn").alias("_key")
    totals = crm.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.struct("year_of_birth", "mobile_type", "gender")).alias("profiles"))
    distinct_rows = crm.groupBy(*CRM_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    with_counts = distinct_rows.withColumns({
        name: F.sum(F.when(F.col("system_status") == status, F.col("_n")).otherwise(F.lit(0)))
        .over(Window.partitionBy(*PROFILE))
        for name, status in _COUNTS.items()})
    k1, k2 = _row_vote_keys(*(F.col(n) for n in _COUNTS))
    k3 = F.when(F.col("year_of_birth") == UNKNOWN_YEAR, 1).otherwise(0)
    k4 = F.when(F.col("gender").isin("MALE", "FEMALE", "OTHERS"), 0).otherwise(1)
    rank = F.struct(k1.alias("r0"), k2.alias("r1"), k3.alias("r2"), k4.alias("r3"),
                    _nulls_last_struct(*[F.col(c) for c in CRM_COLUMNS[1:]]).alias("rest"))
    ranked = with_counts.select(F.struct("msisdn").alias("_key"), rank.alias("_rank"))
    best = ranked.groupBy("_key").agg(F.min("_rank").alias("_best"), F.count(F.lit(1)).alias("distinct_rows"))
    others = ranked.join(best, "_key").where(F.col("_rank") != F.col("_best"))
    second = others.groupBy("_key").agg(F.min("_rank").alias("_second"))
    both = best.join(second, "_key", "left")
    decided = F.lit("tie_break")
    for n in reversed(range(len(DECIDING_KEYS))):
        decided = F.when(F.col(f"_best.r{n}") != F.col(f"_second.r{n}"), F.lit(DECIDING_KEYS[n])).otherwise(decided)
    decided = F.when(F.col("_second").isNull(), F.lit("single_row")).otherwise(decided)
    return (totals.join(both, "_key")
            .select(F.col("_key.msisdn").alias("msisdn"), "raw_rows", "distinct_rows", "profiles",
                    decided.alias("decided_by")))
