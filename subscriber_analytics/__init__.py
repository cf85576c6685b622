"""Spark-native cleaning, enrichment and reporting for mobile-subscriber data.

The package turns three raw extracts (CRM records, handset records and weekly
revenue facts) plus the revenue message topic into one clean row per
subscriber, a wide master table of enriched revenue facts, and a set of weekly
and overall revenue and customer reports.  Every transformation is a lazy
DataFrame-to-DataFrame function, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["schemas", "session"]
