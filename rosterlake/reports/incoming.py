"""Pre-upsert data quality checks on decoded records. Redelivered rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    some,
    struct,
    when,
)

from rosterlake.functions.dates import parse_strict_date
from rosterlake.functions.places import partition_path, with_clean_places
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.operators.latest import latest
from rosterlake.operators.narrowing import prefilter_by_keys
from rosterlake.schemas import (
    DETAIL_FIELDS,
    MERGE_KEY,
    PLACE,
    UPDATE_ORDER,
    USER_FIELDS,
    USER_KEY,
)
from rosterlake.sources.messages import prepare_valid_records
from rosterlake.table.versions import get_current_rows

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def build_place_cleaning_report(updates: DataFrame) -> DataFrame:
    """Return each record's cleaned place, partition path and whether cleaning ``changed`` it."""
    places = _select_distinct_places(updates).withColumn("raw", struct(*PLACE))
    return with_clean_places(places).select(
        "update_id",
        *PLACE,
        partition_path().alias("partition_path"),
        (col("raw") != struct(*PLACE)).alias("changed"),
    )


def validate_states(updates: DataFrame, cities: DataFrame) -> DataFrame:
    """Validate each record's raw state against the city lookup table and add a ``verdict``."""
    state_lookup = cities.select("country", "city", col("state").alias("listed_state"))
    verdict = (
        when(col("listed_state").isNull(), "unlisted")
        .when(col("state").isNull(), "missing")
        .when(col("state") == col("listed_state"), "match")
        .otherwise("conflict")
    )
    joined = _select_distinct_places(updates).join(
        state_lookup, ["country", "city"], "left"
    )
    return joined.select("update_id", *PLACE, "listed_state", verdict.alias("verdict"))


def colliding_spellings(updates: DataFrame) -> DataFrame:
    """Find distinct raw place spellings that normalize to the same partition path."""
    raw_cols = {f"raw_{name}": col(name) for name in PLACE}
    spellings = (
        _select_distinct_places(updates)
        .groupBy(*PLACE)
        .agg(
            count("*").alias("update_count"),
            F.min("update_id").alias("first_update_id"),
        )
        .withColumns(raw_cols)
        .transform(with_clean_places)
        .withColumn("partition_path", partition_path())
    )
    # Non-Latin names all normalize to underscores, so a single path can be heavily skewed.
    path_window = BlockedWindow.by_hash(spellings, ["partition_path"], *raw_cols)
    return (
        path_window.apply(
            spellings, spelling_count=path_window.total(count("*"), F.sum)
        )
        .filter(col("spelling_count") > 1)
        .select(
            "first_update_id",
            "partition_path",
            *raw_cols,
            "spelling_count",
            "update_count",
        )
    )


def field_quality(updates: DataFrame) -> DataFrame:
    """Profile each user field: record, null, empty and invalid counts, and maximum length."""
    validation_rules = {
        "id": col("id").rlike(_UUID_PATTERN),
        "email": col("email").contains("@"),
        "phone": col("phone").rlike("[0-9]"),
        "dob": parse_strict_date(col("dob")).isNotNull(),
        "address": ~col("address").rlike(r"[\r\n]"),
    }
    # Project to lengths and validity flags first to keep the deduplication shuffle small.
    field_metrics = updates.select(
        "update_id",
        *(F.length(name).alias(name) for name in USER_FIELDS),
        *(rule.alias(f"{name}_is_valid") for name, rule in validation_rules.items()),
    ).distinct()

    def summarize_field(name: str) -> Column:
        length = col(name)
        is_invalid = (
            (length > 0) & ~col(f"{name}_is_valid")
            if name in validation_rules
            else lit(False)
        )
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("record_count"),
            count_if(length.isNull()).alias("null_count"),
            count_if(length == 0).alias("empty_count"),
            count_if(is_invalid).alias("invalid_count"),
            F.max(length).alias("max_length"),
        )

    summaries = array(*map(summarize_field, USER_FIELDS)).alias("summaries")
    return field_metrics.agg(summaries).select(inline("summaries"))


def precombine(updates: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per key, counting its updates in ``version_count``."""
    incoming = prepare_valid_records(updates)
    counts = incoming.groupBy(*MERGE_KEY).agg(
        count_distinct("update_id").alias("version_count")
    )
    latest_records = latest(incoming, MERGE_KEY, UPDATE_ORDER).join(
        counts, list(MERGE_KEY)
    )
    return latest_records.select(
        *USER_FIELDS, "update_id", "ingestion_time", "version_count"
    )


def preview_upsert(updates: DataFrame, versions: DataFrame) -> DataFrame:
    """Dry-run an upsert and classify the change for each incoming key.

    ``change_kind`` is ``insert``, ``update`` with the ``changed_fields``, ``unchanged``, or
    ``stale`` if the stored row is newer. Versions of other keys are not shuffled.
    """
    incoming = prepare_valid_records(updates)
    stored = get_current_rows(prefilter_by_keys(versions, incoming, USER_KEY)).select(
        *USER_KEY,
        "version_id",
        struct("ingestion_time", *DETAIL_FIELDS).alias("stored"),
    )
    field_diffs = [
        when(~col(name).eqNullSafe(col("stored")[name]), name) for name in DETAIL_FIELDS
    ]
    change_kind = (
        when(col("stored").isNull(), "insert")
        .when(col("ingestion_time") < col("stored.ingestion_time"), "stale")
        .when(col("differing") == "", "unchanged")
        .otherwise("update")
    )
    changed_fields = when(col("change_kind") == "update", col("differing"))
    return (
        latest(incoming, MERGE_KEY, UPDATE_ORDER)
        .join(stored, list(MERGE_KEY), "left")
        .withColumn("differing", concat_ws(",", *field_diffs))
        .withColumn("change_kind", change_kind)
        .withColumn("changed_fields", changed_fields)
        .select(*USER_KEY, "update_id", "version_id", "change_kind", "changed_fields")
    )


def partitions_touched(updates: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the incoming, stored and new ids in each partition that a batch writes to."""
    incoming = prepare_valid_records(updates).select(
        *USER_KEY, lit(True).alias("is_incoming")
    )
    stored = prefilter_by_keys(versions, incoming.select(*PLACE).distinct(), PLACE)
    is_incoming = col("is_incoming")
    is_stored = col("is_stored")
    return (
        incoming.union(stored.select(*USER_KEY, lit(False)))
        .groupBy(*MERGE_KEY)
        .agg(
            some(is_incoming).alias("is_incoming"),
            some(~is_incoming).alias("is_stored"),
        )
        .groupBy(*PLACE)
        .agg(
            count_if(is_incoming).alias("incoming_ids"),
            count_if(is_stored).alias("stored_ids"),
            count_if(~is_stored).alias("new_ids"),
        )
        .filter(col("incoming_ids") > 0)
    )


def _select_distinct_places(updates: DataFrame) -> DataFrame:
    return updates.select("update_id", *PLACE).distinct()
