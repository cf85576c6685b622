"""Reference SQL, written independently of the DataFrame jobs, for DuckDB.

Each statement reads the raw extracts registered as views named
``crm_raw``, ``device_raw``, ``revenue_raw`` and ``revenue_feed`` and states
what one job returns.  The tests run them in DuckDB and compare with the
Spark jobs.  DuckDB upper-cases 'ß' to 'ẞ' where Spark follows the full
Unicode mapping to 'SS', so the statements map it explicitly.
"""

from __future__ import annotations

AS_OF_YEAR = 2023
FINAL_WEEK = 35


def upper_sql(expr: str) -> str:
    return f"replace(upper({expr}), 'ẞ', 'SS')"


CRM_CAST_YEAR = """
    CASE WHEN year_of_birth IS NULL OR isnan(year_of_birth) THEN NULL
         WHEN year_of_birth >= 2147483648 OR year_of_birth <= -2147483649 THEN NULL
         ELSE CAST(trunc(year_of_birth) AS INTEGER) END"""

GENDER_RULES = """
    CASE WHEN {g} IS NULL THEN NULL
         WHEN {g} = 'M' OR upper({g}) = 'MALE.' OR upper({g}) = 'MALE''' THEN 'MALE'
         WHEN {g} = 'F' OR {g} = 'FE' THEN 'FEMALE'
         WHEN length({g}) > 4 AND (contains(upper({g}), 'FE') OR contains(upper({g}), 'MA')) THEN 'FEMALE'
         WHEN contains(upper({g}), 'MA') THEN 'MALE'
         WHEN upper({g}) = 'OTHER' OR {g} = 'OTHERS' THEN 'OTHERS'
         ELSE 'NOT_AVAILABLE' END"""

CRM_PREPARED_CTE = f"""
crm_filled AS (
    SELECT msisdn, coalesce(gender, 'NOT_AVAILABLE') AS g,
           coalesce({CRM_CAST_YEAR}, 0) AS year_of_birth,
           system_status, mobile_type, value_segment
    FROM crm_raw
),
crm_prepared AS (
    SELECT msisdn, {GENDER_RULES.format(g='g')} AS gender, year_of_birth, system_status, mobile_type, value_segment
    FROM crm_filled
),
crm_counted AS (
    SELECT *,
        count(*) FILTER (WHERE system_status = 'ACTIVE') OVER p AS active_count,
        count(*) FILTER (WHERE system_status = 'SUSPEND') OVER p AS suspend_count,
        count(*) FILTER (WHERE system_status = 'IDLE') OVER p AS idle_count,
        count(*) FILTER (WHERE system_status = 'DEACTIVE') OVER p AS deactive_count
    FROM crm_prepared
    WINDOW p AS (PARTITION BY msisdn, year_of_birth, mobile_type, gender)
),
crm_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY
        CASE WHEN system_status = 'DEACTIVE' AND deactive_count = 1 THEN 0 ELSE 1 END,
        CASE WHEN system_status = 'ACTIVE' AND (
                  (active_count > suspend_count AND suspend_count > 0)
               OR (active_count > idle_count AND idle_count > 0)
               OR (suspend_count = 0 AND idle_count = 0)) THEN 0
             WHEN system_status = 'SUSPEND' AND active_count < suspend_count THEN 0
             WHEN system_status = 'SUSPEND' AND active_count = suspend_count THEN 1
             WHEN system_status = 'SUSPEND' AND active_count = suspend_count + idle_count
                  AND suspend_count > 0 AND idle_count > 0 THEN 1
             WHEN system_status = 'IDLE' AND active_count = idle_count THEN 1
             ELSE 2 END,
        CASE WHEN year_of_birth = 0 THEN 1 ELSE 0 END,
        CASE WHEN gender IN ('MALE', 'FEMALE', 'OTHERS') THEN 0 ELSE 1 END,
        gender NULLS LAST, year_of_birth NULLS LAST, system_status NULLS LAST,
        mobile_type NULLS LAST, value_segment NULLS LAST) AS rn
    FROM crm_counted
),
crm_survivor AS (
    SELECT msisdn, gender, year_of_birth, system_status, mobile_type, value_segment
    FROM crm_ranked WHERE rn = 1
),
crm_clean AS (
    SELECT msisdn AS MSISDN, {upper_sql('gender')} AS GENDER, year_of_birth AS YEAR_OF_BIRTH,
           {upper_sql('system_status')} AS SYSTEM_STATUS, {upper_sql('mobile_type')} AS MOBILE_TYPE,
           {upper_sql('value_segment')} AS VALUE_SEGMENT
    FROM crm_survivor
)"""

DEVICE_CLEAN_CTE = f"""
device_filled AS (
    SELECT msisdn, imei_tac,
           coalesce(brand_name, 'NOT_AVAILABLE') AS brand_name, coalesce(model_name, 'NOT_AVAILABLE') AS model_name,
           coalesce(os_name, 'NOT_AVAILABLE') AS os_name, coalesce(os_vendor, 'NOT_AVAILABLE') AS os_vendor
    FROM device_raw
),
device_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY
        CASE WHEN brand_name = 'NOT_AVAILABLE' THEN 1 ELSE 0 END,
        CASE WHEN model_name = 'NOT_AVAILABLE' THEN 1 ELSE 0 END,
        CASE WHEN os_name = 'NOT_AVAILABLE' THEN 1 ELSE 0 END,
        CASE WHEN os_vendor = 'NOT_AVAILABLE' THEN 1 ELSE 0 END,
        imei_tac NULLS LAST, brand_name NULLS LAST, model_name NULLS LAST, os_name NULLS LAST,
        os_vendor NULLS LAST) AS rn
    FROM device_filled
),
device_survivor AS (
    SELECT msisdn, imei_tac, brand_name, model_name, os_name, os_vendor FROM device_ranked WHERE rn = 1
),
device_clean AS (
    SELECT msisdn AS MSISDN, imei_tac AS IMEI_TAC, {upper_sql('brand_name')} AS BRAND_NAME,
           {upper_sql('model_name')} AS MODEL_NAME, {upper_sql('os_name')} AS OS_NAME, {upper_sql('os_vendor')} AS OS_VENDOR
    FROM device_survivor
)"""

def _master_cte(facts: str) -> str:
    return f"""
master AS (
    SELECT r.msisdn, r.week_number, r.revenue_usd,
           coalesce(c.GENDER, 'NA') AS gender, c.YEAR_OF_BIRTH AS year_of_birth,
           coalesce(c.SYSTEM_STATUS, 'NA') AS system_status, coalesce(c.MOBILE_TYPE, 'NA') AS mobile_type,
           coalesce(c.VALUE_SEGMENT, 'NA') AS value_segment, coalesce(d.IMEI_TAC, 'NA') AS imei_tac,
           coalesce(d.BRAND_NAME, 'NA') AS brand_name, coalesce(d.MODEL_NAME, 'NA') AS model_name,
           coalesce(d.OS_NAME, 'NA') AS os_name, coalesce(d.OS_VENDOR, 'NA') AS os_vendor
    FROM {facts} r
    LEFT JOIN crm_clean c ON r.msisdn = c.MSISDN
    LEFT JOIN device_clean d ON r.msisdn = d.MSISDN
),
closed AS (
    SELECT * FROM master
    WHERE week_number < (SELECT max(week_number) FROM master) OR week_number = {FINAL_WEEK}
)"""


MASTER_CTE = f"{CRM_PREPARED_CTE},{DEVICE_CLEAN_CTE},{_master_cte('revenue_raw')}"

MONEY_SUM = "CAST(sum(revenue_usd) AS DECIMAL(38,6))"
MONEY_SUM_CENTS = "CAST(round(sum(revenue_usd), 2) AS DECIMAL(38,2))"
AGE = f"CAST({AS_OF_YEAR} - year_of_birth AS INTEGER)"
AGE_SEGMENT = f"""CASE WHEN year_of_birth IS NULL THEN NULL
        WHEN year_of_birth = 2023 OR year_of_birth = 0 THEN '0 - 10'
        ELSE CAST(CAST(floor(({AS_OF_YEAR} - year_of_birth - 1) / 10.0) * 10 AS BIGINT) AS VARCHAR) || '-' ||
             CAST(CAST(ceil(({AS_OF_YEAR} - year_of_birth) / 10.0) * 10 AS BIGINT) AS VARCHAR) END"""


def _with_master(select: str) -> str:
    return f"WITH {MASTER_CTE}\n{select}"


def _weekly(column: str, measure: str, alias: str) -> str:
    return _with_master(f"""SELECT week_number, {column}, {measure} AS {alias}
FROM closed WHERE {column} <> 'NA' GROUP BY week_number, {column} ORDER BY week_number, {column}""")


def _overall(column: str, measure: str, alias: str, order: bool = True) -> str:
    tail = f" ORDER BY {column}" if order else ""
    return _with_master(f"""SELECT {column}, {measure} AS {alias}
FROM master WHERE {column} <> 'NA' GROUP BY {column}{tail}""")


def _weekly_range(column: str) -> str:
    return _with_master(f"""SELECT week_number, {column},
    CAST(round(max(revenue_usd), 2) AS DECIMAL(38,2)) AS highest_revenue,
    CAST(round(min(revenue_usd), 2) AS DECIMAL(38,2)) AS lowest_revenue
FROM closed WHERE {column} <> 'NA' GROUP BY week_number, {column} ORDER BY week_number, {column}""")


def _age_segment_distribution(column: str) -> str:
    return _with_master(f"""SELECT {column}, age_segment, CAST(count(*) AS BIGINT) AS distribution FROM (
    SELECT {column}, {AGE_SEGMENT} AS age_segment FROM master
    WHERE year_of_birth IS NOT NULL AND {column} <> 'NA')
GROUP BY {column}, age_segment ORDER BY age_segment, {column}""")


COUNT_DISTINCT_MSISDN = "CAST(count(DISTINCT msisdn) AS BIGINT)"

REPORT_SQL = {
    "weekly_devices": _with_master("""SELECT week_number, CAST(count(DISTINCT imei_tac) AS BIGINT) AS number_of_devices,
    CAST(count(*) FILTER (WHERE system_status = 'ACTIVE') AS BIGINT) AS active_devices
FROM master WHERE imei_tac <> 'NA' AND system_status <> 'NA' GROUP BY week_number ORDER BY week_number"""),
    "weekly_customers": _with_master(f"""SELECT week_number, {COUNT_DISTINCT_MSISDN} AS total_customers,
    CAST(count(*) FILTER (WHERE system_status = 'ACTIVE') AS BIGINT) AS active_customers
FROM master WHERE system_status <> 'NA' GROUP BY week_number ORDER BY week_number"""),
    "weekly_revenue_by_gender": _with_master(f"""SELECT week_number, gender, {MONEY_SUM} AS total_revenue
FROM closed WHERE gender IN ('MALE', 'FEMALE') GROUP BY week_number, gender ORDER BY week_number, gender"""),
    "weekly_revenue_by_age": _with_master(f"""SELECT week_number, {AGE} AS age, {MONEY_SUM} AS total_revenue
FROM closed WHERE year_of_birth IS NOT NULL AND year_of_birth <> 0
GROUP BY week_number, age ORDER BY week_number, age"""),
    "weekly_revenue_by_value_segment": _with_master(f"""SELECT week_number, value_segment, {AGE} AS age,
    {MONEY_SUM} AS total_revenue
FROM closed WHERE value_segment <> 'NA' AND year_of_birth IS NOT NULL AND year_of_birth <> 0
GROUP BY week_number, value_segment, age ORDER BY week_number, age, value_segment"""),
    "weekly_arpu_by_value_segment": _with_master(f"""SELECT week_number, value_segment, {MONEY_SUM} AS total_revenue,
    {COUNT_DISTINCT_MSISDN} AS customers,
    CAST({MONEY_SUM} AS DOUBLE) / count(DISTINCT msisdn) AS arpu
FROM closed WHERE value_segment <> 'NA' GROUP BY week_number, value_segment ORDER BY week_number, value_segment"""),
    "weekly_revenue_by_mobile_type": _weekly("mobile_type", MONEY_SUM, "total_revenue"),
    "weekly_revenue_by_brand": _weekly("brand_name", MONEY_SUM, "total_revenue"),
    "weekly_revenue_by_os": _weekly("os_name", MONEY_SUM, "total_revenue"),
    "weekly_revenue_by_os_vendor": _weekly("os_vendor", MONEY_SUM_CENTS, "total_revenue"),
    "weekly_distribution_by_os": _weekly("os_name", "CAST(count(*) AS BIGINT)", "total_distribution"),
    "weekly_distribution_by_brand": _weekly("brand_name", "CAST(count(*) AS BIGINT)", "total_distribution"),
    "weekly_distribution_by_mobile_type": _weekly("mobile_type", "CAST(count(*) AS BIGINT)", "total_distribution"),
    "weekly_revenue_range_by_brand": _weekly_range("brand_name"),
    "weekly_revenue_range_by_os": _weekly_range("os_name"),
    "overall_devices": _with_master("""SELECT CAST(count(DISTINCT imei_tac) AS BIGINT) AS number_of_devices,
    CAST(count(DISTINCT CASE WHEN system_status = 'ACTIVE' THEN imei_tac END) AS BIGINT) AS active_devices
FROM master WHERE imei_tac <> 'NA' AND system_status <> 'NA'"""),
    "overall_customers": _with_master(f"""SELECT {COUNT_DISTINCT_MSISDN} AS total_customers,
    CAST(count(DISTINCT CASE WHEN system_status = 'ACTIVE' THEN msisdn END) AS BIGINT) AS active_customers
FROM master WHERE system_status <> 'NA'"""),
    "overall_revenue_by_gender": _with_master(f"""SELECT gender, {MONEY_SUM} AS total_revenue
FROM master WHERE gender IN ('MALE', 'FEMALE') GROUP BY gender"""),
    "overall_revenue_by_age": _with_master(f"""SELECT {AGE} AS age, {MONEY_SUM} AS total_revenue
FROM master WHERE year_of_birth IS NOT NULL GROUP BY age ORDER BY age"""),
    "overall_revenue_by_value_segment": _overall("value_segment", MONEY_SUM, "total_revenue", order=False),
    "overall_revenue_by_mobile_type": _overall("mobile_type", MONEY_SUM, "total_revenue"),
    "overall_revenue_by_brand": _overall("brand_name", MONEY_SUM_CENTS, "total_revenue"),
    "overall_revenue_by_os": _overall("os_name", MONEY_SUM_CENTS, "total_revenue"),
    "overall_revenue_by_os_vendor": _overall("os_vendor", MONEY_SUM, "total_revenue"),
    "overall_distribution_by_os": _overall("os_name", COUNT_DISTINCT_MSISDN, "total_distribution"),
    "overall_distribution_by_brand": _overall("brand_name", COUNT_DISTINCT_MSISDN, "total_distribution"),
    "overall_distribution_by_mobile_type": _overall("mobile_type", COUNT_DISTINCT_MSISDN, "total_distribution"),
    "brand_by_age_segment": _age_segment_distribution("brand_name"),
    "os_by_age_segment": _age_segment_distribution("os_name"),
    "master_row_count": _with_master("SELECT CAST(count(*) AS BIGINT) AS row_count FROM master"),
}

STEP_SQL = {
    "crm_cast_birth_year": f"""SELECT msisdn, gender, {CRM_CAST_YEAR} AS year_of_birth,
    system_status, mobile_type, value_segment FROM crm_raw""",
    "crm_fill_nulls": f"""SELECT msisdn, coalesce(gender, 'NOT_AVAILABLE') AS gender,
    coalesce({CRM_CAST_YEAR}, 0) AS year_of_birth, system_status, mobile_type, value_segment FROM crm_raw""",
    "device_fill_nulls": """SELECT msisdn, imei_tac, coalesce(brand_name, 'NOT_AVAILABLE') AS brand_name,
    coalesce(model_name, 'NOT_AVAILABLE') AS model_name, coalesce(os_name, 'NOT_AVAILABLE') AS os_name,
    coalesce(os_vendor, 'NOT_AVAILABLE') AS os_vendor FROM device_raw""",
    "gender_rules": f"""SELECT gender_raw, {GENDER_RULES.format(g='gender_raw')} AS gender
FROM (SELECT DISTINCT gender AS gender_raw FROM crm_raw)""",
    "crm_standardize": f"""SELECT msisdn AS MSISDN, {upper_sql('gender')} AS GENDER, year_of_birth AS YEAR_OF_BIRTH,
    {upper_sql('system_status')} AS SYSTEM_STATUS, {upper_sql('mobile_type')} AS MOBILE_TYPE,
    {upper_sql('value_segment')} AS VALUE_SEGMENT FROM crm_raw""",
    "device_standardize": f"""SELECT msisdn AS MSISDN, imei_tac AS IMEI_TAC, {upper_sql('brand_name')} AS BRAND_NAME,
    {upper_sql('model_name')} AS MODEL_NAME, {upper_sql('os_name')} AS OS_NAME, {upper_sql('os_vendor')} AS OS_VENDOR
FROM device_raw""",
    "crm_status_counts": f"""WITH {CRM_PREPARED_CTE}
SELECT msisdn, gender, year_of_birth, system_status, mobile_type, value_segment,
    CAST(active_count AS BIGINT) AS active_count, CAST(suspend_count AS BIGINT) AS suspend_count,
    CAST(idle_count AS BIGINT) AS idle_count, CAST(deactive_count AS BIGINT) AS deactive_count
FROM crm_counted""",
    "crm_survivor": f"WITH {CRM_PREPARED_CTE}\nSELECT * FROM crm_survivor",
    "device_survivor": f"WITH {DEVICE_CLEAN_CTE}\nSELECT * FROM device_survivor",
    "crm_clean": f"WITH {CRM_PREPARED_CTE}\nSELECT * FROM crm_clean",
    "device_clean": f"WITH {DEVICE_CLEAN_CTE}\nSELECT * FROM device_clean",
    "customer_age": f"""WITH {CRM_PREPARED_CTE}
SELECT DISTINCT YEAR_OF_BIRTH AS year_of_birth, CAST({AS_OF_YEAR} - YEAR_OF_BIRTH AS INTEGER) AS age FROM crm_clean""",
    "age_segment": f"""WITH {CRM_PREPARED_CTE}
SELECT year_of_birth, {AGE_SEGMENT} AS age_segment
FROM (SELECT DISTINCT YEAR_OF_BIRTH AS year_of_birth FROM crm_clean)""",
    "revenue_week_slice": "SELECT msisdn, week_number, revenue_usd FROM revenue_raw WHERE week_number = 22",
    "master_table": _with_master("SELECT * FROM master"),
    "known_value_filter": _with_master("SELECT * FROM master WHERE brand_name <> 'NA'"),
    "male_female_filter": _with_master("SELECT * FROM master WHERE gender IN ('MALE', 'FEMALE')"),
    "closed_weeks": _with_master("SELECT * FROM closed"),
    "unmatched_revenue_by_week": f"""WITH {CRM_PREPARED_CTE},{DEVICE_CLEAN_CTE}
SELECT r.week_number, CAST(count(*) AS BIGINT) AS fact_rows,
    CAST(count(*) FILTER (WHERE c.MSISDN IS NULL) AS BIGINT) AS no_crm_rows,
    CAST(count(*) FILTER (WHERE d.MSISDN IS NULL) AS BIGINT) AS no_device_rows
FROM revenue_raw r
LEFT JOIN crm_clean c ON r.msisdn = c.MSISDN
LEFT JOIN device_clean d ON r.msisdn = d.MSISDN
GROUP BY r.week_number ORDER BY r.week_number""",
}


FEED_CHECKED_CTE = """
feed_json AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) THEN value END AS j
    FROM revenue_feed
),
feed_checked AS (
    SELECT topic, "partition", "offset", "timestamp", value,
        json_extract_string(j, '$.msisdn') AS msisdn,
        TRY_CAST(json_extract_string(j, '$.week_number') AS INTEGER) AS week_number,
        TRY_CAST(json_extract_string(j, '$.revenue_usd') AS DECIMAL(18,6)) AS revenue_usd,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
             WHEN json_type(j, '$.week_number') IS NULL
                  OR json_type(j, '$.week_number') NOT IN ('BIGINT', 'UBIGINT')
                  OR TRY_CAST(json_extract_string(j, '$.week_number') AS INTEGER) IS NULL THEN 'bad_week'
             WHEN json_type(j, '$.msisdn') IS NOT NULL AND json_type(j, '$.msisdn') NOT IN ('NULL', 'VARCHAR')
                  THEN 'bad_msisdn'
             WHEN json_type(j, '$.revenue_usd') IS NOT NULL AND json_type(j, '$.revenue_usd') <> 'NULL'
                  AND (json_type(j, '$.revenue_usd') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR TRY_CAST(json_extract_string(j, '$.revenue_usd') AS DECIMAL(18,6)) IS NULL)
                  THEN 'bad_revenue'
        END AS reason
    FROM feed_json
),
feed_valid AS (
    SELECT topic, "partition", "offset", "timestamp", msisdn, week_number, revenue_usd
    FROM feed_checked WHERE reason IS NULL
)"""

FEED_SQL = {
}


STREAM_MASTER_CTE = f"{FEED_CHECKED_CTE},{CRM_PREPARED_CTE},{DEVICE_CLEAN_CTE},{_master_cte('feed_valid')}"

STREAM_SQL = {
    "stream_enrich_master": f"WITH {STREAM_MASTER_CTE}\nSELECT * FROM master",
    "stream_weekly_revenue_totals": f"""WITH {FEED_CHECKED_CTE}
SELECT week_number, CAST(count(*) AS BIGINT) AS messages, {MONEY_SUM} AS total_revenue,
    {COUNT_DISTINCT_MSISDN} AS customers
FROM feed_valid GROUP BY week_number ORDER BY week_number""",
    "stream_weekly_revenue_by_brand": f"""WITH {STREAM_MASTER_CTE}
SELECT week_number, brand_name, {MONEY_SUM} AS total_revenue
FROM closed WHERE brand_name <> 'NA' GROUP BY week_number, brand_name ORDER BY week_number, brand_name""",
    "stream_weekly_customers": f"""WITH {STREAM_MASTER_CTE}
SELECT week_number, {COUNT_DISTINCT_MSISDN} AS total_customers,
    CAST(count(*) FILTER (WHERE system_status = 'ACTIVE') AS BIGINT) AS active_customers
FROM master WHERE system_status <> 'NA' GROUP BY week_number ORDER BY week_number""",
}


CRM_SURVIVOR_AUDIT_SQL = f"""WITH {CRM_PREPARED_CTE},
audit_rows AS (
    SELECT DISTINCT msisdn, gender, year_of_birth, system_status, mobile_type, value_segment,
        CASE WHEN system_status = 'DEACTIVE' AND deactive_count = 1 THEN 0 ELSE 1 END AS k1,
        CASE WHEN system_status = 'ACTIVE' AND ((active_count > suspend_count AND suspend_count > 0)
                  OR (active_count > idle_count AND idle_count > 0) OR (suspend_count = 0 AND idle_count = 0)) THEN 0
             WHEN system_status = 'SUSPEND' AND active_count < suspend_count THEN 0
             WHEN system_status = 'SUSPEND' AND (active_count = suspend_count
                  OR (active_count = suspend_count + idle_count AND suspend_count > 0 AND idle_count > 0)) THEN 1
             WHEN system_status = 'IDLE' AND active_count = idle_count THEN 1
             ELSE 2 END AS k2,
        CASE WHEN year_of_birth = 0 THEN 1 ELSE 0 END AS k3,
        CASE WHEN gender IN ('MALE', 'FEMALE', 'OTHERS') THEN 0 ELSE 1 END AS k4
    FROM crm_counted
),
audit_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY k1, k2, k3, k4,
        gender NULLS LAST, year_of_birth NULLS LAST, system_status NULLS LAST,
        mobile_type NULLS LAST, value_segment NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY msisdn) AS distinct_rows
    FROM audit_rows
),
audit_pairs AS (
    SELECT b.msisdn, b.distinct_rows,
        CASE WHEN s.msisdn IS NULL AND b.distinct_rows = 1 THEN 'single_row'
             WHEN b.k1 <> s.k1 THEN 'deactive_rule' WHEN b.k2 <> s.k2 THEN 'status_vote'
             WHEN b.k3 <> s.k3 THEN 'known_year' WHEN b.k4 <> s.k4 THEN 'known_gender'
             ELSE 'tie_break' END AS decided_by
    FROM audit_ranked b
    LEFT JOIN audit_ranked s ON s.msisdn IS NOT DISTINCT FROM b.msisdn AND s.rn = 2
    WHERE b.rn = 1
),
audit_totals AS (
    SELECT msisdn, count(*) AS raw_rows,
        count(DISTINCT (year_of_birth, mobile_type, gender)) AS profiles
    FROM crm_prepared GROUP BY msisdn
)
SELECT t.msisdn, CAST(t.raw_rows AS BIGINT) AS raw_rows, CAST(p.distinct_rows AS BIGINT) AS distinct_rows,
    CAST(t.profiles AS BIGINT) AS profiles, p.decided_by
FROM audit_totals t JOIN audit_pairs p ON t.msisdn IS NOT DISTINCT FROM p.msisdn"""


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by job name."""
    return {**STEP_SQL, **REPORT_SQL, **FEED_SQL, **STREAM_SQL, "crm_survivor_audit": CRM_SURVIVOR_AUDIT_SQL}
