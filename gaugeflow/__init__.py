"""Spark jobs for ingesting, validating, summarising and auditing station readings.

The library reads raw precipitation readings (delivered as table rows or as
recorded paged JSON responses), validates and normalises them, keeps a
day-partitioned fact table and a quarantine table, maintains per-station
missing-data metrics incrementally, and runs data-quality, maintenance and
analytics jobs over the results. Every job is a DataFrame plan run by Spark.
"""

from gaugeflow.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]
