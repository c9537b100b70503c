"""Partition pruning statistics for queries on partitioned tables."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, from_json, inline_outer, lit
from pyspark.sql.types import ArrayType

from rosterlake.schemas import LONG, STRING, schema_of

_SCAN_SCHEMA = schema_of(
    partition_filters=STRING, folders_read=LONG, files_read=LONG, files_listed=LONG
)


class FileScan(NamedTuple):
    """The partition filters and pruning statistics of one file scan in a plan."""

    partition_filters: str
    folders_read: int
    files_read: int
    files_listed: int


def get_formatted_plan(query: DataFrame) -> str:
    """Return the output of ``query.explain("formatted")`` as a string."""
    return (
        query.sparkSession.sql("EXPLAIN FORMATTED TABLE {query}", query=query)
        .first()
        .plan
    )


def get_file_scans(query: DataFrame) -> list[FileScan]:
    """Return the file scans in the physical plan of ``query`` without executing it.

    The explain output omits file counts after pruning, so this inspects the JVM plan directly.
    """
    leaves = query._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    return [
        FileScan(
            partition_filters=node.partitionFilters().mkString(" AND "),
            folders_read=node.selectedPartitions().partitionCount(),
            files_read=node.selectedPartitions().totalNumberOfFiles(),
            files_listed=len(node.relation().inputFiles()),
        )
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]


def build_pruning_report(query: DataFrame) -> DataFrame:
    """Return one row per file scan, with the query's row count (``rows_found``) and ``plan``."""
    scans_json = json.dumps([scan._asdict() for scan in get_file_scans(query)])
    return query.agg(count("*").alias("rows_found")).select(
        inline_outer(from_json(lit(scans_json), ArrayType(_SCAN_SCHEMA))),
        "rows_found",
        lit(get_formatted_plan(query)).alias("plan"),
    )
