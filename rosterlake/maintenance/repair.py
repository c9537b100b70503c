"""Repair user records that are stored in the wrong partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rosterlake import storage
from rosterlake.functions.places import UNKNOWN, with_clean_places
from rosterlake.schemas import USER_KEY
from rosterlake.table.journal import Commit
from rosterlake.table.keyed import KeyedTable


def remove_moved_rows(table: KeyedTable) -> Commit | None:
    """Delete stale rows from the previous partitions of users who moved, in a single commit.

    Afterwards ids are unique across partitions, and upserts with a global key keep them unique.
    """
    users = table.snapshot().realtime()
    return table.upsert(users.limit(0), deletes=table.layout.left_behind(users))


def repair_states(table: KeyedTable, cities: DataFrame) -> DataFrame:
    """Backfill unknown states for users whose city maps to exactly one state, in a single commit.

    Returns the affected rows with ``new_state`` and ``outcome``: ``moved`` if the user was not in
    the target partition, ``replaced`` if an older row there was overwritten, or ``dropped`` if a
    newer row already exists there.
    """
    state_lookup = (
        with_clean_places(cities)
        .groupBy("country", "city")
        .agg(when(F.min("state") == F.max("state"), F.min("state")).alias("new_state"))
        .filter(col("new_state") != UNKNOWN)
    )
    before = table.snapshot()
    repairable = (
        before.realtime()
        .filter(col("state") == UNKNOWN)
        .join(state_lookup, ["country", "city"])
    )
    repairable = storage.materialize(repairable, "misfiled")
    repaired = repairable.withColumn("state", col("new_state"))
    table.upsert(repaired, deletes=repairable)

    ordering_key = struct(*table.layout.order_by)
    existing = before.realtime_for(repaired, USER_KEY).select(
        *USER_KEY, ordering_key.alias("rival")
    )
    outcome = (
        when(col("rival").isNull(), "moved")
        .when(ordering_key >= col("rival"), "replaced")
        .otherwise("dropped")
    )
    return repaired.join(existing, list(USER_KEY), "left").select(
        "country", "city", "id", "version_id", "new_state", outcome.alias("outcome")
    )
