"""A plain Parquet copy of the current users, refreshed incrementally by partition.

The mirror is one flat folder. Location values are stored as data columns, so that readers do not
infer ``001`` as a number or an empty string as null. Each file holds rows from one partition.
"""

import hashlib
import json

from pyspark.sql.functions import lit, sha1

from rosterlake import storage
from rosterlake.schemas import INT, PLACE, TIMESTAMP, USER_COLUMNS, schema_of
from rosterlake.sources.outputs import replace_parts
from rosterlake.sources.partitioned import partition_folder_from_row
from rosterlake.table.keyed import KeyedTable

MIRROR_SCHEMA = schema_of(**USER_COLUMNS, ingestion_time=TIMESTAMP, run_no=INT)


def refresh_mirror(table: KeyedTable, folder: str) -> int | None:
    """Overwrite the partitions that changed since the last run, and return this run's number.

    The first run for a table is a full copy, and a run with no changes returns ``None``. The run
    is recorded as the last step, so an interrupted run is redone on the next call.
    """
    spark = table.spark
    snapshot = table.snapshot()
    part_ids = None
    source_path = storage.qualify_path(spark, table.folder)
    commit_no = snapshot.commit.commit_no
    runs = storage.find(spark, f"{folder}/_runs", "[0-9]*")
    last_run = (
        json.loads(storage.read_text(spark, f"{folder}/_runs/{runs[-1]}"))
        if runs
        else {}
    )
    if last_run.get("table") == source_path:
        changed_partitions = _get_changed_partitions(
            table, range(last_run["commit_no"] + 1, commit_no + 1)
        )
        if not changed_partitions:
            return None
        snapshot = snapshot.within(changed_partitions)
        part_ids = {
            hashlib.sha1(partition.encode()).hexdigest()
            for partition in changed_partitions
        }

    run_no = int(runs[-1]) + 1 if runs else 1
    columns = {"run_no": lit(run_no), "part": sha1(partition_folder_from_row(PLACE))}
    users_df = (
        snapshot.realtime().withColumns(columns).select(*MIRROR_SCHEMA.names, "part")
    )
    replace_parts(users_df, folder, part_ids)
    run_metadata = json.dumps({"table": source_path, "commit_no": commit_no})
    storage.create_text_file(spark, f"{folder}/_runs/{run_no:010d}", run_metadata)
    return run_no


def _get_changed_partitions(table: KeyedTable, commit_range: range) -> set[str]:
    partitions = {
        name
        for commit_no in commit_range
        for name in table.journal.read(commit_no).touched
    }
    return {"/".join(name.split("/")[: len(PLACE)]) for name in partitions}
