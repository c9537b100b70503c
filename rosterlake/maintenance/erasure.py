"""Hard-delete users from a table's files, rather than only hiding them from its views."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame

from rosterlake import storage
from rosterlake.maintenance.cleaning import CleanReport, remove_obsolete
from rosterlake.operators.narrowing import prefilter_by_keys
from rosterlake.table.files import write_files
from rosterlake.table.index import read_saved_stats, save_stats
from rosterlake.table.journal import Commit, Write, restrict, rows_by_partition
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.snapshot import Snapshot


def erase_ids(table: KeyedTable, ids_to_erase: DataFrame) -> CleanReport:
    """Erase each given ``id`` from all partitions, old base versions and pending changes.

    Only folders containing a matching id are rewritten, and a single commit publishes them all. The
    replaced folders are then deleted. Erasure is complete once the report lists no remaining
    folders: those written by another process are listed there and must be deleted manually.
    """
    snapshot = table.snapshot()
    with storage.materialized(
        ids_to_erase.select("id").dropna().distinct(), "erased-ids"
    ) as ids:
        if partitions_by_write := _find_affected_partitions(snapshot, ids):
            snapshot = table.snapshot(
                table.journal.append(
                    _build_erasure_commit(snapshot, partitions_by_write, ids)
                )
            )
    return remove_obsolete(snapshot)


def _find_affected_partitions(
    snapshot: Snapshot, ids: DataFrame
) -> dict[str, set[str]]:
    stored_rows = snapshot.scan(snapshot.commit.bases + snapshot.commit.changes)
    matches = prefilter_by_keys(stored_rows, ids, ["id"]).join(ids, "id", "left_semi")
    partitions_by_write = defaultdict(set)
    # Safe to collect: at most one row per folder referenced by the commit.
    for write_name, partition in (
        matches.select("write", "partition_folder").distinct().collect()
    ):
        partitions_by_write[write_name].add(partition)
    return partitions_by_write


def _build_erasure_commit(
    snapshot: Snapshot, partitions_by_write: dict[str, set[str]], ids: DataFrame
) -> Commit:
    head = snapshot.commit
    replacements = {
        write.name: _rewrite_without_ids(
            snapshot, kind, write, partitions_by_write.get(write.name, ()), ids
        )
        for kind, writes in (("base", head.bases), ("delta", head.changes))
        for write in writes
    }
    # If erasure empties a partition's latest base, an older base must not become current again.
    emptied_partitions = set()
    for write in head.newest_bases():
        emptied_partitions |= (
            write.partitions.keys() - rows_by_partition(replacements[write.name]).keys()
        )
    bases = [
        replacement for write in head.bases for replacement in replacements[write.name]
    ]
    return head.successor(
        "erase",
        touched=sorted(set().union(*partitions_by_write.values())),
        bases=restrict(bases, lambda name: name not in emptied_partitions),
        changes=[
            replacement
            for write in head.changes
            for replacement in replacements[write.name]
        ],
    )


def _rewrite_without_ids(
    snapshot: Snapshot,
    kind: str,
    write: Write,
    partitions: Collection[str],
    ids: DataFrame,
) -> list[Write]:
    """Rewrite ``partitions`` without ``ids``; return writes for the retained and rewritten data."""
    if not partitions:
        return [write]
    replacements = restrict([write], lambda name: name not in partitions)
    if write.index:
        replacements = [
            save_stats(snapshot, w, read_saved_stats(snapshot, [w]))
            for w in replacements
        ]
    affected_rows = snapshot.scan(restrict([write], lambda name: name in partitions))
    rewritten, _ = write_files(
        snapshot, kind, affected_rows.join(ids, "id", "left_anti")
    )
    return [*replacements, rewritten] if rewritten.rows else replacements
