"""Column names and declared schemas shared by the whole library."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

USER_FIELDS = (
    "id",
    "firstname",
    "lastname",
    "email",
    "phone",
    "dob",
    "address",
    "city",
    "state",
    "zipcode",
    "country",
)
PLACE = ("country", "state", "city")
USER_KEY = (*PLACE, "id")
# USER_KEY reordered for grouping. Spark sorts fastest with a high-cardinality leading column.
MERGE_KEY = ("id", *PLACE)
DETAIL_FIELDS = tuple(name for name in USER_FIELDS if name not in USER_KEY)

# Ordering columns for deduplication: the row with the greatest tuple is the latest for its key.
MESSAGE_ORDER = ("log_time", "log_partition", "log_offset")
UPDATE_ORDER = ("ingestion_time", "update_id")
VERSION_ORDER = ("ingestion_time", "version_id")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USER_COLUMNS = dict.fromkeys(USER_FIELDS, STRING)

LINE_SCHEMA = schema_of(file_name=STRING, line_no=LONG, line_text=STRING)
LOG_SCHEMA = schema_of(
    log_offset=LONG,
    log_partition=LONG,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    log_time=TIMESTAMP,
    time_type=INT,
)
MESSAGE_POSITION = StructType([LOG_SCHEMA[name] for name in MESSAGE_ORDER])
UPDATE_SCHEMA = schema_of(update_id=LONG, ingestion_time=TIMESTAMP, **USER_COLUMNS)
VERSION_SCHEMA = schema_of(
    version_id=LONG, commit_id=LONG, ingestion_time=TIMESTAMP, **USER_COLUMNS
)
COMMIT_SCHEMA = schema_of(
    commit_id=LONG,
    run_id=LONG,
    batch_no=LONG,
    commit_kind=STRING,
    outcome=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)
FILE_SCHEMA = schema_of(
    file_id=LONG,
    partition_path=STRING,
    group_id=LONG,
    file_kind=STRING,
    commit_id=LONG,
    size_bytes=LONG,
    modified_at=TIMESTAMP,
)
CITY_SCHEMA = schema_of(city=STRING, state=STRING, country=STRING)
WORD_SCHEMA = schema_of(word=STRING, word_kind=STRING, country=STRING)
