"""User analytics: distinct counts, partition skew, entity resolution and location inference."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.queries import relations as sql
from rosterlake.reports import population
from rosterlake.reports.accounts import link_accounts
from rosterlake.reports.place_model import predict_places
from rosterlake.sources.datasets import read_dataset
from rosterlake.storage import allocate_scratch_folder


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot partitions and hot record keys, to tune write parallelism and bucket counts.

    Returns one row per partition, computed over all its versions: its share of the table's rows,
    its size relative to the median partition, and its most frequently written id.
    """
    return population.partition_skew(read_dataset(spark, data_dir, "user_versions"))


PARTITION_SKEW_SQL = f"""
    SELECT {sql.PLACE_LIST}, row_count, id_count, row_count / sum(row_count) OVER () AS row_share,
           row_count / median(row_count) OVER () AS times_median, top_id, top_id_rows
    FROM (SELECT {sql.PLACE_LIST}, sum(versions)::BIGINT AS row_count, count(*) AS id_count,
                 first(id ORDER BY versions DESC, id) AS top_id, max(versions) AS top_id_rows
          FROM (SELECT {sql.KEY}, count(*) AS versions FROM user_versions GROUP BY ALL)
          GROUP BY ALL)
"""


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per country from saved sketches.

    Distinct counts are not additive, but sketches are mergeable, so adding a day never requires
    rescanning earlier days. Estimates are typically within 1% of the exact count.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    sketches = population.write_user_sketches(
        versions, allocate_scratch_folder(spark, "sketches")
    )
    return population.estimate_distinct_users(sketches)


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster record keys that are transitively linked by shared emails or phone numbers.

    Upserts merge by id, so they cannot detect that two ids belong to one person. Matching includes
    historical versions. Emails are compared ignoring case and padding, and phones by digits only.
    Returns one row per id with its cluster's minimum id and size.
    """
    return link_accounts(read_dataset(spark, data_dir, "user_versions"))


def infer_unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country and state for users with an unknown location and for a holdout set.

    The model is trained on the zipcodes, phones and names of all other users. ``row_role`` is
    ``infer`` or ``check`` (holdout), and holdout accuracy is logged. The table is not modified.
    """
    return predict_places(read_dataset(spark, data_dir, "user_versions")).rows
