"""Every runnable job by name, for the command line."""

from __future__ import annotations

from . import cleaning_jobs, feed_jobs, io_jobs, reports, stream_jobs, subscriber_jobs, upkeep_jobs, views

_MODULES = (cleaning_jobs, io_jobs, feed_jobs, stream_jobs, subscriber_jobs, upkeep_jobs, views, reports)

_NAMES = [
    # cleaning steps and the clean tables
    "crm_cast_birth_year", "crm_fill_nulls", "gender_rules", "gender_fuzzy", "gender_mapping_comparison",
    "crm_standardize", "crm_status_counts", "crm_survivor", "crm_survivor_audit", "crm_clean",
    "device_fill_nulls", "device_standardize", "device_survivor", "device_clean",
    "customer_age", "age_segment", "rows_to_json",
    # revenue, master table and filters
    "revenue_week_slice", "revenue_ingest", "master_table", "master_week_refresh", "master_row_count",
    "known_value_filter", "male_female_filter", "closed_weeks", "unmatched_revenue_by_week",
    # loads and exports
    "document_sink", "json_bulk_load", "csv_sink_overwrite", "csv_sink_single_part", "csv_export_named",
    "clean_and_publish",
    # revenue topic
    "feed_decode", "feed_quarantine", "late_week_arrivals", "feed_reconciliation_by_week",
    "publish_week", "weekly_incremental_feed", "stream_enrich_master", "stream_weekly_revenue_totals",
    "stream_weekly_revenue_by_brand", "stream_weekly_customers",
    # reports
    "report_views", "weekly_devices", "weekly_customers", "weekly_revenue_by_gender", "weekly_revenue_by_age",
    "weekly_revenue_by_value_segment", "weekly_arpu_by_value_segment", "weekly_revenue_by_mobile_type",
    "weekly_revenue_by_brand",
    "weekly_revenue_by_os", "weekly_revenue_by_os_vendor", "weekly_distribution_by_os",
    "weekly_distribution_by_brand", "weekly_distribution_by_mobile_type", "weekly_revenue_range_by_brand",
    "weekly_revenue_range_by_os", "overall_devices", "overall_customers", "overall_revenue_by_gender",
    "overall_revenue_by_age", "overall_revenue_by_value_segment", "overall_revenue_by_mobile_type",
    "overall_revenue_by_brand", "overall_revenue_by_os", "overall_revenue_by_os_vendor",
    "overall_distribution_by_os", "overall_distribution_by_brand", "overall_distribution_by_mobile_type",
    "brand_by_age_segment", "os_by_age_segment", "approx_weekly_customers", "approx_overall_customers",
    "approx_revenue_quantiles_by_brand",
]


def _find(name: str):
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


JOBS = {name: _find(name) for name in _NAMES}
