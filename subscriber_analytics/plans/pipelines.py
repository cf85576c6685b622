"""Cleaning pipelines for the two dimension extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import cleaning, survivorship


def crm_clean(crm_raw: DataFrame) -> DataFrame:
    """Raw CRM rows down to one standardised row per msisdn.

    Cast and fill the year, fill and map gender, vote a survivor per msisdn
    (status compared as raw text), then upper-case names and values.
    """
    return (crm_raw.transform(cleaning.crm_prepare)
            .transform(survivorship.crm_survivor)
            .transform(cleaning.crm_standardize))


def device_clean(device_raw: DataFrame) -> DataFrame:
    """Raw device rows down to one standardised row per msisdn.

    Fill unknown handset attributes, keep the most complete row per msisdn,
    then upper-case names and handset values.  Empty input passes through.
    """
    return (device_raw.transform(cleaning.device_fill_nulls)
            .transform(survivorship.device_survivor)
            .transform(cleaning.device_standardize))
