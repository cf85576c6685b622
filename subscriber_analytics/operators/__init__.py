"""DataFrame-to-DataFrame operators: cleaning, survivorship, enrichment, filters and reports."""
