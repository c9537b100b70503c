"""Expressions for country, state and city partition values and partition paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

from rosterlake.schemas import PLACE

UNKNOWN = "unknown"


def clean_place(value: Column) -> Column:
    """Sanitize a partition value, replacing null with ``unknown`` and unsafe characters with ``_``."""
    return regexp_replace(coalesce(value, lit(UNKNOWN)), "[^a-zA-Z0-9_-]", "_")


def with_clean_places(rows: DataFrame) -> DataFrame:
    """Sanitize the country, state and city columns of ``rows``."""
    return rows.withColumns({name: clean_place(col(name)) for name in PLACE})


def partition_path() -> Column:
    """Build the row's partition path as ``country/state/city``."""
    return concat_ws("/", *PLACE)


def is_partition_path(path: Column) -> Column:
    """Check whether ``path`` has exactly three segments, none in Hive-style ``name=value`` form."""
    return path.rlike(r"\A[^/=]*/[^/=]*/[^/=]*\z")


def parse_partition_path(path: Column) -> dict[str, Column]:
    """Split a partition path into country, state and city. All are null if the path is invalid."""
    segments = when(is_partition_path(path), split(path, "/"))
    return {name: get(segments, index) for index, name in enumerate(PLACE)}


def matches_location(
    country: str, state: str | None = None, city: str | None = None
) -> Column:
    """Build a predicate on country and, optionally, state and city. Values must be sanitized."""
    condition = col("country") == country
    if state is not None:
        condition &= col("state") == state
    if city is not None:
        condition &= col("city") == city
    return condition


def matches_partition_paths(paths: Sequence[str]) -> Column:
    """Build a predicate that matches any of the partition paths and supports Parquet pushdown."""
    pushdown_filter = lit(False)
    for segments in (path.split("/") for path in paths):
        # A path can only have extra segments if a location name contains a slash.
        pushdown_filter |= (
            matches_location(*segments)
            if len(segments) == len(PLACE)
            else len(segments) > len(PLACE)
        )
    return pushdown_filter & partition_path().isin(*paths)
