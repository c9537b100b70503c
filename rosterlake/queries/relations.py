"""DuckDB SQL fragments for the reference queries that define each query's expected result."""

from rosterlake import schemas

FIELDS = ", ".join(schemas.USER_FIELDS)
PLACE_LIST = ", ".join(schemas.PLACE)
KEY = ", ".join(schemas.USER_KEY)
PARTITION_PATH = "country || '/' || state || '/' || city"
JSON_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"


def latest_per_key(relation: str, key: str, order_by: str) -> str:
    """Build a subquery that selects the row with the greatest ``order_by`` value for each key."""
    window_spec = f"PARTITION BY {key} ORDER BY row({order_by}) DESC"
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER ({window_spec}) = 1)"


def with_cleaned_places(relation: str) -> str:
    """Build a subquery that sanitizes the location columns and replaces nulls with ``unknown``."""
    location_exprs = ", ".join(
        f"regexp_replace(coalesce({name}, 'unknown'), '[^a-zA-Z0-9_-]', '_', 'g') AS {name}"
        for name in schemas.PLACE
    )
    return f"(SELECT * REPLACE ({location_exprs}) FROM {relation})"


def is_json(text_expr: str) -> str:
    """Build a strict JSON predicate; DuckDB alone accepts trailing commas, NaN and infinity."""
    strings_masked = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    nonstandard_pattern = r"(?i),\s*[}\]]|nan|inf"
    return f"(json_valid({text_expr}) AND NOT regexp_matches({strings_masked}, '{nonstandard_pattern}'))"


def with_user_fields(relation: str) -> str:
    """Build a subquery that adds the user fields extracted from the JSON column ``record``."""
    field_exprs = ", ".join(
        f"list_reverse(record ->> '$.*')[list_position(list_reverse(json_keys(record)), '{name}')]"
        f" AS {name}"
        for name in schemas.USER_FIELDS
    )
    return f"(SELECT *, {field_exprs} FROM {relation})"


def as_of(timestamp: object) -> str:
    """Build a time travel subquery for the table snapshot visible at ``timestamp``."""
    commit_filter = (
        f"outcome = 'completed' AND finished_at <= TIMESTAMPTZ '{timestamp}'"
    )
    commits = f"SELECT commit_id FROM table_commits WHERE {commit_filter}"
    visible_versions = f"user_versions WHERE commit_id IN ({commits})"
    return latest_per_key(visible_versions, KEY, "ingestion_time, version_id")


# The record is the shortest prefix of the message that ends in a brace and is a valid JSON object.
MESSAGES = with_user_fields(
    f"""(
    SELECT *, list_filter(
        list_transform(range(1, len(parts)), lambda n: array_to_string(parts[:n], '}}') || '}}'),
        lambda start: starts_with(ltrim(start, {JSON_WHITESPACE}), '{{') AND {is_json("start")}
    )[1] AS record
    FROM (SELECT *, string_split(decode(msg_value, 'replace'), '}}') AS parts FROM user_log))"""
)
KEYED_MESSAGES = with_cleaned_places(f"{MESSAGES} WHERE id IS NOT NULL")
MESSAGE_ORDER_BY = "log_time, log_partition, log_offset"
LATEST_MESSAGES = latest_per_key(KEYED_MESSAGES, KEY, MESSAGE_ORDER_BY)

LINES = with_user_fields(f"""(
    SELECT *, {is_json("line_text")} AS is_json,
           CASE WHEN is_json AND starts_with(ltrim(line_text, {JSON_WHITESPACE}), '{{')
                THEN line_text END AS record,
           min(CASE WHEN NOT is_json THEN line_no END) OVER (PARTITION BY file_name) AS stop
    FROM user_lines)""")
PUBLISHED_LINES = f"(SELECT * FROM {LINES} WHERE stop IS NULL OR line_no < stop)"

UPDATES = "(SELECT DISTINCT * FROM user_updates)"
KEYED_UPDATES = with_cleaned_places(f"{UPDATES} WHERE id IS NOT NULL")

IS_COMPACTED = """coalesce(commit_id < (
    SELECT max(commit_id) FROM table_commits
    WHERE commit_kind = 'compaction' AND outcome = 'completed'), false)"""
CURRENT = latest_per_key("user_versions", KEY, "ingestion_time, version_id")
COMPACTED = latest_per_key(
    f"user_versions WHERE {IS_COMPACTED}", KEY, "ingestion_time, version_id"
)
PENDING = latest_per_key(
    f"user_versions WHERE NOT {IS_COMPACTED}", KEY, "ingestion_time, version_id"
)
LATEST_PER_ID = latest_per_key("user_versions", "id", "ingestion_time, version_id")

COMMITTED_FILES = """(SELECT * FROM table_files
    WHERE commit_id IN (SELECT commit_id FROM table_commits WHERE outcome = 'completed'))"""
