"""End-to-end jobs: cleaning pipelines, the master table and report runs."""
