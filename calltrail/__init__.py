"""calltrail: Spark jobs for emergency-call dispatch records.

The package turns landed call extracts and raw API responses into a clean
call table, a monthly summary with dictionary-encoded dimensions, data-quality
reports and publishable chunks.  Every job is a DataFrame plan that runs on
Spark executors; only bounded metadata (window lists, pivot years, partition
counts) ever reaches the Spark driver.
"""

__all__ = ["schema", "session"]
