"""Declared schemas, column lists and the markers for missing values."""

from __future__ import annotations

from pyspark.sql import types as T

# Marker written into a known row whose attribute is unknown.
NOT_AVAILABLE = "NOT_AVAILABLE"
# Marker for an attribute of a revenue fact that matched no clean record.
NO_MATCH = "NA"
# Birth year written when the year is unknown.
UNKNOWN_YEAR = 0

# Line statuses that take part in the CRM survivor vote, matched exactly.
ACTIVE, SUSPEND, IDLE, DEACTIVE = "ACTIVE", "SUSPEND", "IDLE", "DEACTIVE"

# First and last week of the revenue feed.
FIRST_WEEK = 22
FINAL_WEEK = 35

# Year the reports measure ages from.
DEFAULT_AS_OF_YEAR = 2023

MONEY = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(38, 6)
MONEY_CENTS = T.DecimalType(38, 2)

CRM_RAW = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("year_of_birth", T.DoubleType()),
    T.StructField("system_status", T.StringType()),
    T.StructField("mobile_type", T.StringType()),
    T.StructField("value_segment", T.StringType()),
])

DEVICE_RAW = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("imei_tac", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("os_name", T.StringType()),
    T.StructField("os_vendor", T.StringType()),
])

REVENUE = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("revenue_usd", MONEY),
])

FEED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CRM_CLEAN = T.StructType([
    T.StructField("MSISDN", T.StringType()),
    T.StructField("GENDER", T.StringType()),
    T.StructField("YEAR_OF_BIRTH", T.IntegerType()),
    T.StructField("SYSTEM_STATUS", T.StringType()),
    T.StructField("MOBILE_TYPE", T.StringType()),
    T.StructField("VALUE_SEGMENT", T.StringType()),
])

DEVICE_CLEAN = T.StructType([T.StructField(f.name.upper(), T.StringType()) for f in DEVICE_RAW.fields])

CRM_ATTRIBUTES = ["gender", "year_of_birth", "system_status", "mobile_type", "value_segment"]
DEVICE_ATTRIBUTES = ["imei_tac", "brand_name", "model_name", "os_name", "os_vendor"]
HANDSET_ATTRIBUTES = ["brand_name", "model_name", "os_name", "os_vendor"]

MASTER = T.StructType(
    REVENUE.fields
    + [T.StructField("gender", T.StringType()), T.StructField("year_of_birth", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["system_status", "mobile_type", "value_segment"]]
    + [T.StructField(c, T.StringType()) for c in DEVICE_ATTRIBUTES]
)
MASTER_COLUMNS = [f.name for f in MASTER.fields]
MASTER_STRING_ATTRIBUTES = [f.name for f in MASTER.fields[3:] if isinstance(f.dataType, T.StringType)]
