"""Reports on the users table: lookups, previews, counts, age distribution and partition skew."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    median,
    min_by,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    when,
    xxhash64,
)

from rosterlake import storage
from rosterlake.functions.dates import age_in_years, parse_strict_date, to_utc_date
from rosterlake.operators.latest import latest
from rosterlake.operators.narrowing import prefilter_by_keys
from rosterlake.schemas import PLACE, USER_KEY, VERSION_ORDER
from rosterlake.sources.outputs import replace_table
from rosterlake.table.versions import get_current_rows

MIN_BIRTH_DATE = date(1900, 1, 1)
UNKNOWN_AGE = -1

_ROWS_PER_SCAN = 200
# A sketch keeps at most 2**14 hashes, 128 KiB, for a standard error of 0.8%.
_SKETCH_SIZE_BITS = 14

# Count each user only in their first city within a state, a country and the table. This turns the
# distinct count at every rollup level into a sum and avoids shuffling ids once per level.
_PLACE_ROLLUP = """
    WITH homes AS (
        SELECT country, state, city, ingestion_time,
               lag((country, state)) OVER (PARTITION BY id ORDER BY country, state, city) AS other
        FROM users_rt),
    cities AS (
        SELECT country, state, city, count(*) AS users, max(ingestion_time) AS newest,
               count_if(other IS DISTINCT FROM (country, state)) AS first_in_state,
               count_if(other.country IS DISTINCT FROM country) AS first_in_country,
               count_if(other IS NULL) AS first_in_table
        FROM homes GROUP BY country, state, city)
    SELECT CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
                ELSE 'all' END AS level_name,
           coalesce(country, '*') AS country, coalesce(state, '*') AS state,
           coalesce(city, '*') AS city, sum(users) AS row_count,
           CASE grouping_id() WHEN 0 THEN sum(users) WHEN 1 THEN sum(first_in_state)
                WHEN 3 THEN sum(first_in_country) ELSE sum(first_in_table) END AS user_count,
           max(newest) AS newest_ingestion
    FROM cities
    GROUP BY ROLLUP (country, state, city)
    HAVING count(*) > 0
"""


def find_users(versions: DataFrame, lookup_ids: DataFrame) -> DataFrame:
    """Return the current rows in all partitions for ``lookup_ids``, which can be of any size."""
    ids = lookup_ids.select("id").dropna()
    return get_current_rows(prefilter_by_keys(versions, ids, ["id"])).join(
        ids.distinct(), "id"
    )


def build_previews(
    versions: DataFrame, key_filters: Mapping[str, Column], row_limit: int
) -> DataFrame:
    """Return up to ``row_limit`` arbitrary current rows per key filter, labeled by ``preview``.

    Keys are selected from the first matching rows, and only those keys' versions are merged.
    """
    keys_by_preview = {
        name: _take_distinct_keys(versions.filter(key_filters[name]), row_limit)
        for name in key_filters
    }
    ids = sorted(
        {user_id for keys in keys_by_preview.values() for user_id in keys.values()}
    )
    preview_names = array(
        *(
            when(_serialize_key().isin(*keys), name)
            for name, keys in keys_by_preview.items()
        )
    )
    preview_rows = versions.filter(col("id").isin(ids))
    preview_rows = preview_rows.withColumn(
        "preview", explode(array_compact(preview_names))
    )
    row_no = row_number().over(Window.partitionBy("preview").orderBy(*USER_KEY))
    return latest(preview_rows, ["preview", *USER_KEY], VERSION_ORDER).withColumn(
        "row_no", row_no
    )


def compute_place_rollup(spark: SparkSession) -> DataFrame:
    """Count rows and distinct users by city, state, country and overall.

    The ``users_rt`` view must already be registered.
    """
    return spark.sql(_PLACE_ROLLUP)


def compute_age_distribution(users: DataFrame, as_of_date: date) -> DataFrame:
    """Count users by state and age, with their share of the state. Invalid birth dates give -1."""
    birth_date = col("born")
    age = when(
        birth_date.between(MIN_BIRTH_DATE, as_of_date),
        age_in_years(birth_date, as_of_date),
    )
    state_total = F.sum("row_count").over(Window.partitionBy("country", "state"))
    return (
        users.withColumn("born", parse_strict_date(col("dob")))
        .groupBy("country", "state", age.otherwise(UNKNOWN_AGE).alias("age"))
        .agg(count("*").alias("row_count"))
        .withColumn("state_share", col("row_count") / state_total)
    )


def partition_skew(versions: DataFrame) -> DataFrame:
    """Compare each partition's row count to the total and median, and find its most frequent id."""
    partition_stats = (
        versions.groupBy(*USER_KEY)
        .count()
        .groupBy(*PLACE)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("id_count"),
            min_by("id", struct(-col("count"), "id")).alias("top_id"),
            F.max("count").alias("top_id_rows"),
        )
    )
    partition_stats = storage.materialize(partition_stats, "partition-rows")
    # The exact median buffers only distinct counts, and n rows yield at most sqrt(2n) of those.
    table_stats = struct(
        F.sum("row_count").alias("rows"), median("row_count").alias("median")
    )
    return partition_stats.withColumn(
        "overall", partition_stats.agg(table_stats).scalar()
    ).select(
        *PLACE,
        "row_count",
        "id_count",
        (col("row_count") / col("overall.rows")).alias("row_share"),
        (col("row_count") / col("overall.median")).alias("times_median"),
        "top_id",
        "top_id_rows",
    )


def write_user_sketches(versions: DataFrame, output_path: str) -> DataFrame:
    """Write a mergeable sketch of user ids per country and UTC day, and return the saved table.

    A theta sketch keeps the smallest hashes, so it is unaffected by input order or duplicates.
    Ids are hashed first because the sketch would otherwise ignore an empty-string id.
    """
    ingest_day = to_utc_date(col("ingestion_time")).alias("ingest_day")
    sketches = versions.groupBy("country", ingest_day).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("id"), _SKETCH_SIZE_BITS).alias("sketch"),
    )
    return replace_table(sketches, output_path)


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per country using only the saved sketches."""
    cumulative_window = (
        Window.partitionBy("country")
        .orderBy("ingest_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sketch = theta_union_agg("sketch", _SKETCH_SIZE_BITS).over(
        cumulative_window
    )
    return sketches.select(
        "country",
        "ingest_day",
        "row_count",
        theta_sketch_estimate("sketch").alias("daily_users"),
        theta_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def _serialize_key() -> Column:
    return to_json(array(*USER_KEY))


def _take_distinct_keys(versions: DataFrame, limit: int) -> dict[str, str]:
    """Map up to ``limit`` distinct keys to their ids. Each scan stops once it has enough rows."""
    id_by_key = {}
    while len(id_by_key) < limit:
        unseen_keys = versions.filter(~_serialize_key().isin(*id_by_key)).select(
            _serialize_key(), "id"
        )
        id_by_key.update(rows := unseen_keys.take(_ROWS_PER_SCAN))
        if len(rows) < _ROWS_PER_SCAN:
            break
    return dict(list(id_by_key.items())[:limit])
