"""Publish the users table to a metastore, for SQL sessions that do not have this library.

Data folders are registered as partitions of one external Parquet table. Three permanent views
select the writes of one commit. Replacing a view is atomic, so readers never see a partial commit.
Publishing avoids listing storage: it adds and drops only partitions that differ between commits.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Sequence

from rosterlake import storage
from rosterlake.schemas import PLACE, STRING, USER_FIELDS
from rosterlake.sources import partitioned
from rosterlake.table.journal import Commit, Write
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.snapshot import Snapshot

_PUBLISHED_COMMIT = "rosterlake.commit"
_VIEW_COLUMNS = ", ".join(
    [
        *USER_FIELDS,
        "ingestion_time",
        f"concat_ws('/', {', '.join(PLACE)}) AS partition_path",
    ]
)


def publish_views(table: KeyedTable, database: str = "default") -> None:
    """Point ``users``, ``users_ro`` and ``users_rt`` in an existing database at the latest commit.

    Republish after later commits, and before cleanup removes the published commit's files.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a database name")
    spark, snapshot = table.spark, table.snapshot()
    head = snapshot.commit
    files_table = _create_files_table(snapshot, database)
    registered = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {files_table}").collect()
    }
    if to_add := _get_active_folders(head) - registered:
        spark.sql(
            f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, to_add))}"
        )
    stale_folders = registered - _get_active_folders(head)
    views = _build_view_queries(snapshot, files_table, stale_folders) | {
        "users": f"SELECT * FROM {database}.users_rt"
    }
    for name, query in views.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {query}")
        spark.sql(f"ALTER VIEW {database}.{name} AS {query}")

    # Keep the previous views' partitions registered for in-flight queries.
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {files_table}").collect())
    previous_commit_no = min(int(properties.get(_PUBLISHED_COMMIT, 0)), head.commit_no)
    if previous_commit_no == head.commit_no:
        return
    if to_drop := stale_folders - _get_active_folders(
        table.journal.read(previous_commit_no)
    ):
        spark.sql(
            f"ALTER TABLE {files_table} DROP IF EXISTS {', '.join(map(_format_partition_spec, to_drop))}"
        )
    spark.sql(
        f"ALTER TABLE {files_table} SET TBLPROPERTIES ('{_PUBLISHED_COMMIT}' = {head.commit_no})"
    )


def _get_active_folders(commit: Commit) -> set[str]:
    return {
        name
        for write in commit.newest_bases() + commit.changes
        for name in write.folders()
    }


def _create_files_table(snapshot: Snapshot, database: str) -> str:
    """Create the external table if it does not exist, and return its name."""
    spark = snapshot.spark
    partition_columns = ("write", *snapshot.levels)
    folder = storage.qualify_path(spark, snapshot.data_folder)
    digest = hashlib.sha1("/".join([folder, *partition_columns]).encode()).hexdigest()
    table_name = f"{database}.users_files_{digest[:12]}"
    schema = partitioned.get_storage_schema(snapshot.layout.stored_schema, PLACE)
    for column in partition_columns:
        if column not in PLACE:
            schema.add(column, STRING)
    storage.make_folder(spark, folder)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(partition_columns)}) LOCATION :folder""",
        {"folder": folder},
    )
    return table_name


def _build_view_queries(
    snapshot: Snapshot, files_table: str, stale_folders: Collection[str]
) -> dict[str, str]:
    """Build the ``users_ro`` and ``users_rt`` queries. Scans filter on partition columns only."""
    layout = snapshot.layout
    head = snapshot.commit
    partition_columns = snapshot.levels
    partition_sql = partitioned.partition_folder_sql(partition_columns)
    folder = partitioned.partition_folder_sql(["write", *partition_columns])
    digest_flags = sorted(
        set(map(partitioned.has_digest, _get_active_folders(head))) or {False}
    )

    def build_scan_sql(writes: Sequence[Write], condition: str = "true") -> str:
        return " UNION ALL ".join(
            f"""SELECT {", ".join(partitioned.build_decode_expressions(layout.stored_schema, PLACE, has_digest))}
                FROM {files_table}
                WHERE write IN {_format_sql_list(write.name for write in writes)} AND {condition}
                  AND {folder} NOT IN {_format_sql_list(stale_folders)}
                  AND {partitioned.has_digest_sql(partition_columns)} = {has_digest}"""
            for has_digest in digest_flags
        )

    bases = head.newest_bases()
    is_pending = f"{partition_sql} IN {_format_sql_list(head.pending_partitions())}"
    order_by_sql = ", ".join(f"{name} DESC" for name in (*layout.order_by, "commit_no"))
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(layout.key)} ORDER BY {order_by_sql})"
    return {
        "users_ro": f"SELECT {_VIEW_COLUMNS} FROM ({build_scan_sql(bases)})",
        "users_rt": f"""
            SELECT {_VIEW_COLUMNS} FROM ({build_scan_sql(bases, f"NOT {is_pending}")})
            UNION ALL
            SELECT {_VIEW_COLUMNS}
            FROM (SELECT *, {rank_sql} AS standing FROM ({build_scan_sql(bases + head.changes, is_pending)}))
            WHERE standing = 1 AND NOT is_deleted""",
    }


def _format_sql_list(names: Iterable[str]) -> str:
    """Format folder names as a SQL ``IN`` list. Folder names never need escaping."""
    return "('" + "', '".join(sorted(names)) + "')"


def _format_partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return (
        "PARTITION (" + ", ".join(f"{name} = '{value}'" for name, value in pairs) + ")"
    )
