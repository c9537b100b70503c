"""Pre-upsert checks on decoded incoming records."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.queries import relations as sql
from rosterlake.reports import incoming
from rosterlake.schemas import DETAIL_FIELDS
from rosterlake.sources.datasets import read_dataset


def clean_user_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sanitized location values and partition path.

    Locations are used as directory names, so nulls become ``unknown`` and any character other than
    an ASCII letter, digit, ``-`` or ``_`` becomes ``_``. Returns one row per ``update_id``.
    """
    return incoming.build_place_cleaning_report(
        read_dataset(spark, data_dir, "user_updates")
    )


CLEANED_PLACES_SQL = f"""
    SELECT update_id, {sql.PLACE_LIST}, {sql.PARTITION_PATH} AS partition_path,
           raw <> to_json([{sql.PLACE_LIST}]) AS changed
    FROM {sql.with_cleaned_places(f"(SELECT *, to_json([{sql.PLACE_LIST}]) AS raw FROM {sql.UPDATES})")}
"""


def lookup_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's state against the city lookup table.

    Raw location values are compared, since an incorrect state would create a separate partition.
    The ``verdict`` is ``match``, ``conflict``, ``missing`` for a null state or ``unlisted`` for an
    unknown city.
    """
    updates_df = read_dataset(spark, data_dir, "user_updates")
    return incoming.validate_states(
        updates_df, read_dataset(spark, data_dir, "city_states")
    )


STATE_VALIDATION_SQL = f"""
    SELECT update_id, country, sent.state, city, listed.state AS listed_state,
           CASE WHEN listed.state IS NULL THEN 'unlisted' WHEN sent.state IS NULL THEN 'missing'
                WHEN sent.state = listed.state THEN 'match' ELSE 'conflict' END AS verdict
    FROM {sql.UPDATES} sent LEFT JOIN city_states listed USING (country, city)
"""


def place_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct raw location names that map to the same partition after sanitization.

    Sanitization is lossy, so unrelated locations can collide. Returns one row per colliding raw
    spelling, with its record count and first ``update_id``.
    """
    return incoming.colliding_spellings(read_dataset(spark, data_dir, "user_updates"))


COLLIDING_SPELLINGS_SQL = f"""
    WITH spellings AS (
        SELECT {sql.PLACE_LIST}, country AS raw_country, state AS raw_state, city AS raw_city,
               count(DISTINCT update_id) AS update_count, min(update_id) AS first_update_id
        FROM user_updates GROUP BY ALL)
    SELECT first_update_id, {sql.PARTITION_PATH} AS partition_path, raw_country, raw_state, raw_city,
           count(*) OVER (PARTITION BY {sql.PLACE_LIST}) AS spelling_count, update_count
    FROM {sql.with_cleaned_places("spellings")} QUALIFY spelling_count > 1
"""


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, empty and invalid value counts and the maximum length for each field.

    An id must be a UUID, an email must contain ``@``, a phone must contain a digit, a birth date
    must be a valid ``yyyy-MM-dd`` date and an address must be a single line. Other fields have no
    validation rules.
    """
    return incoming.field_quality(read_dataset(spark, data_dir, "user_updates"))


FIELD_QUALITY_SQL = rf"""
    SELECT field_name, count(*) AS record_count, count(*) - count(text) AS null_count,
           count(*) FILTER (text = '') AS empty_count,
           count(*) FILTER (text <> '' AND NOT CASE field_name
               WHEN 'id' THEN regexp_full_match(
                   text, '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}')
               WHEN 'email' THEN contains(text, '@')
               WHEN 'phone' THEN regexp_matches(text, '[0-9]')
               WHEN 'dob' THEN regexp_full_match(text, '\d\d\d\d-\d\d-\d\d')
                               AND coalesce(year(try_cast(text AS DATE)) > 0, false)
               WHEN 'address' THEN NOT regexp_matches(text, '[\r\n]')
               ELSE true END) AS invalid_count,
           max(length(text))::INT AS max_length
    FROM {sql.UPDATES} UNPIVOT INCLUDE NULLS (text FOR field_name IN ({sql.FIELDS}))
    GROUP BY field_name
"""


def precombine_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the batch, keeping the latest record per key.

    Fields are not merged across records, and ties go to the last arrival. ``version_count`` is the
    number of input records for the key. Records without an id are dropped and locations sanitized.
    """
    return incoming.precombine(read_dataset(spark, data_dir, "user_updates"))


DEDUPLICATED_UPDATES_SQL = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {sql.KEY}) AS version_count
                     FROM {sql.KEYED_UPDATES})
    SELECT {sql.FIELDS}, update_id, ingestion_time, version_count
    FROM {sql.latest_per_key("counted", sql.KEY, "ingestion_time, update_id")}
"""


def classify_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming key as ``insert``, ``update``, ``unchanged`` or ``stale``.

    This is a dry run of the upsert and writes nothing. Each key's latest incoming record is
    compared with its current row, and ``changed_fields`` lists the fields an update would modify.
    """
    updates_df = read_dataset(spark, data_dir, "user_updates")
    return incoming.preview_upsert(
        updates_df, read_dataset(spark, data_dir, "user_versions")
    )


_CHANGED_FIELDS_SQL = ", ".join(
    f"if(sent.{name} IS DISTINCT FROM held.{name}, '{name}', NULL)"
    for name in DETAIL_FIELDS
)
CHANGE_KINDS_SQL = f"""
    SELECT {sql.KEY}, update_id, version_id,
           CASE WHEN version_id IS NULL THEN 'insert'
                WHEN sent.ingestion_time < held.ingestion_time THEN 'stale'
                WHEN coalesce({_CHANGED_FIELDS_SQL}) IS NULL THEN 'unchanged'
                ELSE 'update' END AS change_kind,
           if(change_kind = 'update', concat_ws(',', {_CHANGED_FIELDS_SQL}), NULL) AS changed_fields
    FROM {sql.latest_per_key(sql.KEYED_UPDATES, sql.KEY, "ingestion_time, update_id")} sent
    LEFT JOIN {sql.CURRENT} held USING ({sql.KEY})
"""


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, stored and new keys for each partition affected by the batch.

    The next compaction must rewrite these partitions, so comparing ``stored_ids`` with
    ``incoming_ids`` indicates the batch's write amplification.
    """
    updates_df = read_dataset(spark, data_dir, "user_updates")
    return incoming.partitions_touched(
        updates_df, read_dataset(spark, data_dir, "user_versions")
    )


AFFECTED_PARTITIONS_SQL = f"""
    SELECT {sql.PLACE_LIST}, count(is_sent) AS incoming_ids, count(is_held) AS stored_ids,
           count(*) - count(is_held) AS new_ids
    FROM (SELECT DISTINCT {sql.KEY}, true AS is_sent FROM {sql.KEYED_UPDATES})
    FULL JOIN (SELECT DISTINCT {sql.KEY}, true AS is_held FROM user_versions) USING ({sql.KEY})
    GROUP BY ALL HAVING incoming_ids > 0
"""
