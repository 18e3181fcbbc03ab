"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

POSITION_FIXES = (
    "seq bigint, feed string, received_at timestamp, ts timestamp, mmsi string, "
    "latitude double, longitude double"
)
FEED_LINES_SCHEMA = "seq bigint, feed string, received_at timestamp, line string"
LANDED_FILES_SCHEMA = (
    "file_path string, feed string, landed_at timestamp, file_text string"
)
TOPIC_RECORDS_SCHEMA = (
    "topic string, partition_no bigint, record_offset bigint, record_time timestamp, "
    "record_key binary, record_value binary"
)
FILE_APPENDS_SCHEMA = (
    "file_path string, append_no bigint, appended_at timestamp, chunk binary"
)
FIX_LABELS_SCHEMA = "seq bigint, is_false_position boolean, activity string"
VESSEL_LABELS_SCHEMA = "mmsi string, vessel_kind string"

TABLE_SCHEMAS = {
    "position_fixes": POSITION_FIXES,
    "backfill_fixes": POSITION_FIXES,
    "feed_lines": FEED_LINES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "file_appends": FILE_APPENDS_SCHEMA,
    "fix_labels": FIX_LABELS_SCHEMA,
    "vessel_labels": VESSEL_LABELS_SCHEMA,
}


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in `schema`, or raise a `ValueError` listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError("unexpected input columns: " + "; ".join(errors))
    return df.select(*expected_types)
