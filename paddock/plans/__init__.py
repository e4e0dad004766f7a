"""Multi-step jobs built from the operators.

runs_table  a stored, year-partitioned runs table kept current by merging
            revision batches
features    the five feature tables, the per-run race card, and the daily
            pace refresh
extraction  the extraction script (year folders) and raw-file ingestion
model       a win-probability model trained on the race-card features
"""
