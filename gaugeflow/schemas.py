"""Explicit schemas of the input and stored tables. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def nullable_schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A raw reading as a feed delivers it.
RAW = nullable_schema(
    ("date", StringType()),
    ("datatype", StringType()),
    ("station", StringType()),
    ("attributes", StringType()),
    ("value", IntegerType()),
)

# Raw readings as stored per load and page.
READINGS = nullable_schema(("load_id", LongType()), ("page_offset", IntegerType()), *[(f.name, f.dataType) for f in RAW])

LOAD_RUNS = nullable_schema(
    ("load_id", LongType()),
    ("dataset", StringType()),
    ("start_day", StringType()),
    ("end_day", StringType()),
    ("page_limit", IntegerType()),
    ("reported_count", LongType()),
    ("ingestion_ts", LongType()),
)

FEED_PAGES = nullable_schema(
    ("load_id", LongType()),
    ("page_offset", IntegerType()),
    ("attempt", IntegerType()),
    ("http_status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

SOURCE_DAY_COUNTS = nullable_schema(
    ("load_id", LongType()),
    ("dataset", StringType()),
    ("day", DateType()),
    ("reported_rows", LongType()),
)

STATE_UPDATES = nullable_schema(
    ("pipeline_name", StringType()),
    ("last_ingestion_ts_ms", LongType()),
    ("updated_at_ms", LongType()),
)

TABLE_FILES = nullable_schema(
    ("file_path", StringType()),
    ("table_name", StringType()),
    ("dataset", StringType()),
    ("partition_day", DateType()),
    ("run_id", LongType()),
    ("record_count", LongType()),
    ("size_bytes", LongType()),
    ("committed_at", TimestampType()),
)

BACKFILL_REQUESTS = nullable_schema(
    ("request_id", LongType()),
    ("dataset", StringType()),
    ("start_day", StringType()),
    ("end_day", StringType()),
    ("chunk_days", IntegerType()),
    ("requested_at", TimestampType()),
)

# Requests for one dataset and day each, and the recorded attempts to fetch their pages.
SOURCE_REQUESTS = nullable_schema(
    ("request_id", LongType()),
    ("dataset", StringType()),
    ("day", DateType()),
    ("requested_at", TimestampType()),
)

SOURCE_RESPONSES = nullable_schema(
    ("request_id", LongType()),
    ("page_offset", IntegerType()),
    ("attempt", IntegerType()),
    ("error", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

INPUT_TABLES = {
    "readings": READINGS,
    "load_runs": LOAD_RUNS,
    "feed_pages": FEED_PAGES,
    "source_day_counts": SOURCE_DAY_COUNTS,
    "state_updates": STATE_UPDATES,
    "table_files": TABLE_FILES,
    "backfill_requests": BACKFILL_REQUESTS,
    "source_requests": SOURCE_REQUESTS,
    "source_responses": SOURCE_RESPONSES,
}

# The validated fact table, partitioned by dataset and event day. load_id is
# kept beside the load stamp so that loads with tied stamps stay distinct.
GOOD = nullable_schema(
    ("eventtime", TimestampType()),
    ("datatype", StringType()),
    ("station", StringType()),
    ("attributes_arr", ArrayType(StringType(), True)),
    ("value", IntegerType()),
    ("date_epoch_ms", LongType()),
    ("ingestion_ts", LongType()),
    ("load_id", LongType()),
    ("dataset", StringType()),
    ("event_date", DateType()),
)
GOOD_COLUMNS = [
    "eventtime",
    "datatype",
    "station",
    "attributes_arr",
    "value",
    "date_epoch_ms",
    "ingestion_ts",
    "dataset",
    "event_date",
]

# The quarantine table: rejected rows in raw form, with reason and load stamp.
BAD_COLUMNS = ["date", "datatype", "station", "attributes", "value", "bad_reason", "ingestion_ts"]

METRICS_COLUMNS = ["station", "total_observations", "missing_observations", "missing_pct", "updated_at_ms"]
STATE_COLUMNS = ["pipeline_name", "last_ingestion_ts_ms", "updated_at_ms"]

STATE = nullable_schema(
    ("pipeline_name", StringType()),
    ("last_ingestion_ts_ms", LongType()),
    ("updated_at_ms", LongType()),
)

METRICS = nullable_schema(
    ("station", StringType()),
    ("total_observations", LongType()),
    ("missing_observations", LongType()),
    ("missing_pct", DoubleType()),
    ("updated_at_ms", LongType()),
)

