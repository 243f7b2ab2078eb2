"""Table schemas. Non-nullable fields are those the jobs require to be populated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per file in a snapshot of the folders. The body is null if the file could not be read.
NOTE_FILES = (
    StructType()
    .add("file_path", StringType(), nullable=False)
    .add("collection_id", LongType(), nullable=False)
    .add("body", StringType())
    .add("modified_at", TimestampNTZType(), nullable=False)
)

# One row per tag line (or per note, if it has none) for each snapshot date of its collection.
NOTE_HISTORY = (
    StructType()
    .add("collection_id", LongType(), nullable=False)
    .add("snapshot_date", DateType(), nullable=False)
    .add("filename", StringType(), nullable=False)
    .add("word_count", IntegerType(), nullable=False)
    .add("note_type", StringType())
    .add("tags", ArrayType(StringType()))
)

# The compacted history: one row per note version, with its validity interval and the number of
# identical rows per snapshot. STORED_DATES lists each collection's snapshot dates.
NOTE_VERSIONS = (
    StructType([field for field in NOTE_HISTORY if field.name != "snapshot_date"])
    .add("valid_from", DateType(), nullable=False)
    .add("valid_to", DateType(), nullable=False)
    .add("copies", LongType(), nullable=False)
)
STORED_DATES = StructType(
    [NOTE_HISTORY["collection_id"], NOTE_HISTORY["snapshot_date"]]
)

# The legacy history format: one table per folder, partitioned by year and month.
FOLDER_HISTORY = (
    StructType()
    .add("date", DateType(), nullable=False)
    .add("filename", StringType(), nullable=False)
    .add("word_count", IntegerType(), nullable=False)
    .add("type", StringType())
    .add("tags", ArrayType(StringType()))
)

# The union of the legacy tables, with each row's vault id and source table name.
FOLDER_HISTORIES = StructType(
    [
        StructField("vault_id", LongType(), nullable=False),
        StructField("table_name", StringType(), nullable=False),
        *FOLDER_HISTORY,
    ]
)

# One row per delivery of a save or delete event. Rows with the same change_id are duplicates.
NOTE_CHANGES = (
    StructType()
    .add("change_id", LongType(), nullable=False)
    .add("collection_id", LongType(), nullable=False)
    .add("file_path", StringType(), nullable=False)
    .add("is_delete", BooleanType(), nullable=False)
    .add("body", StringType())
    .add("changed_at", TimestampNTZType(), nullable=False)
    .add("received_at", TimestampNTZType(), nullable=False)
)

# One row per collection: a vault folder whose metrics are computed separately.
NOTE_FOLDERS = (
    StructType()
    .add("collection_id", LongType(), nullable=False)
    .add("vault_id", LongType(), nullable=False)
    .add("root_path", StringType(), nullable=False)
)

# One row per note type. The lowest rank takes precedence when a tag line contains several types.
NOTE_TYPES = (
    StructType()
    .add("type_rank", LongType(), nullable=False)
    .add("note_type", StringType(), nullable=False)
)


class SchemaError(ValueError):
    """Raised when a table's columns, types or values do not match its declared schema."""


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns from ``df``; raise if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(schema.names)
