"""Analytical queries on the registered views."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.plans.pruning import build_pruning_report
from rosterlake.queries import relations as sql
from rosterlake.queries.inputs import read_history, create_table_with_pending_versions
from rosterlake.queries.views import COUNTRY, STATE
from rosterlake.reports.population import compute_age_distribution, compute_place_rollup
from rosterlake.storage import allocate_scratch_folder
from rosterlake.table import catalog
from rosterlake.table.metastore import publish_views

AGE_REFERENCE_DATE = date(2025, 3, 15)
STATE_STATEMENT = (
    f"SELECT * FROM users WHERE country = '{COUNTRY}' AND state = '{STATE}'"
)
BACKLOG_STATEMENT = """
    SELECT country, state, current_users, coalesce(compacted_users, 0) AS compacted_users
    FROM (SELECT country, state, count(*) AS current_users FROM users_rt GROUP BY country, state)
    LEFT JOIN (SELECT country, state, count(*) AS compacted_users FROM users_ro
               GROUP BY country, state) USING (country, state)
"""

_PLACES_STATEMENT = """
    SELECT :stage AS stage, '{view}' AS view_name, country, state, city, count(*) AS row_count,
           count(email) AS with_email, max(ingestion_time) AS newest_ingestion
    FROM {view} GROUP BY country, state, city
"""


def register_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table, register its views, then look them up in the catalog and summarize them.

    Returns one row each for ``users``, ``users_ro`` and ``users_rt``, with its row count, partition
    count and latest ingestion time, computed in SQL. The difference between the last two views is
    the data pending compaction.
    """
    catalog.register_table(
        create_table_with_pending_versions(spark, data_dir).snapshot()
    )
    return catalog.summarize_views(spark)


VIEW_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS row_count,
               count(DISTINCT {sql.PARTITION_PATH}) AS partition_count,
               max(ingestion_time) AS newest_ingestion FROM {relation}"""
    for name, relation in zip(
        catalog.VIEW_NAMES, (sql.CURRENT, sql.COMPACTED, sql.CURRENT)
    )
)


def publish_metastore_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish permanent views and count their rows by location before and after compaction.

    The counts run in a separate session that knows only the view names, like any SQL client of the
    metastore. ``stage`` is ``before`` or ``after``. The views are created in a temporary database.
    """
    table = create_table_with_pending_versions(spark, data_dir)
    scratch_dir = allocate_scratch_folder(spark, "views")
    database = f"rosterlake_{uuid.uuid4().hex}"
    client_session = spark.newSession()
    statement = "UNION ALL".join(
        _PLACES_STATEMENT.format(view=name) for name in catalog.VIEW_NAMES
    )

    def publish_and_query(stage: str) -> str:
        publish_views(table, database)
        client_session.sql(statement, {"stage": stage}).write.parquet(
            f"{scratch_dir}/{stage}"
        )
        return f"{scratch_dir}/{stage}"

    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        {"folder": f"{scratch_dir}/database"},
    )
    try:
        client_session.catalog.setCurrentDatabase(database)
        before_path = publish_and_query("before")
        table.compact()
        return spark.read.parquet(before_path, publish_and_query("after"))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


PUBLISHED_PLACES_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS view_name, {sql.PLACE_LIST}, count(*) AS row_count,
               count(email) AS with_email, max(ingestion_time) AS newest_ingestion
        FROM {sql.COMPACTED if (stage, name) == ("before", "users_ro") else sql.CURRENT}
        GROUP BY {sql.PLACE_LIST}"""
    for stage in ("before", "after")
    for name in catalog.VIEW_NAMES
)


def explain_partition_pruning(
    spark: SparkSession, data_dir: str, statement: str = STATE_STATEMENT
) -> DataFrame:
    """Create the table and report partition pruning for a query, by default on a single state.

    Returns one row per file scan with its file counts before and after pruning, along with the
    query's plan and row count.
    """
    catalog.register_table(
        create_table_with_pending_versions(spark, data_dir).snapshot()
    )
    return build_pruning_report(spark.sql(statement))


def run_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = BACKLOG_STATEMENT,
    output: str | None = None,
) -> DataFrame:
    """Run SQL on ``users``, ``users_ro`` and ``users_rt``, writing the result to ``output`` if set.

    The default statement compares user counts per state between ``users_rt`` and ``users_ro``.
    """
    catalog.register_history(*read_history(spark, data_dir))
    return catalog.run_sql(spark, statement, output)


STATE_BACKLOG_SQL = f"""
    WITH users_rt AS {sql.CURRENT}, users_ro AS {sql.COMPACTED} {BACKLOG_STATEMENT}
"""


def sql_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up user counts by city, state and country, using SQL on the real-time view.

    ``level_name`` is the aggregation level, and rolled-up location columns are ``*``. A user with
    rows in several cities adds each row to ``row_count`` but counts once in ``user_count``.
    """
    catalog.register_history(*read_history(spark, data_dir))
    return compute_place_rollup(spark)


PLACE_ROLLUP_SQL = " UNION ALL ".join(
    f"""SELECT '{level}' AS level_name, {place_cols}, count(*) AS row_count,
               count(DISTINCT id) AS user_count, max(ingestion_time) AS newest_ingestion
        FROM {sql.CURRENT} GROUP BY ALL HAVING row_count > 0"""
    for level, place_cols in {
        "city": "country, state, city",
        "state": "country, state, '*'",
        "country": "country, '*', '*'",
        "all": "'*', '*', '*'",
    }.items()
)


def sql_age_profile(
    spark: SparkSession, data_dir: str, today: date = AGE_REFERENCE_DATE
) -> DataFrame:
    """Return the age distribution of each state's users in the real-time view.

    Birth dates are free text. Values that are not a valid ``yyyy-MM-dd`` date between 1900 and
    ``today`` are counted under age -1, so that a state's shares still sum to 1.
    """
    catalog.register_history(*read_history(spark, data_dir))
    return compute_age_distribution(spark.table("users_rt"), today)


AGE_PROFILE_SQL = rf"""
    WITH births AS (
        SELECT *, try_cast(regexp_extract(dob, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS born
        FROM {sql.CURRENT}),
    ages AS (
        SELECT country, state,
               if(born BETWEEN DATE '1900-01-01' AND DATE '{AGE_REFERENCE_DATE}',
                  year(age(TIMESTAMP '{AGE_REFERENCE_DATE}', born::TIMESTAMP)), -1)::INT AS age,
               count(*) AS row_count
        FROM births GROUP BY ALL)
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY country, state) AS state_share FROM ages
"""
