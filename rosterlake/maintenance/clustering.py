"""Write Z-ordered table copies, so that a filter on any clustering column can skip most files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rosterlake import storage
from rosterlake.functions.records import evaluate_once
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.operators.ranges import range_partition_id, sample_for_bounds
from rosterlake.sources.partitioned import (
    rebalance_partitions,
    read_partitions,
    write_partitions,
)

_Z_VALUE_BITS = 63
_RANK_CODE_BITS = 16


def write_z_ordered(
    df: DataFrame,
    columns: Sequence[str],
    key_columns: Sequence[str],
    folder: str,
    files: int | None = None,
    values: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` Z-ordered by ``columns`` and read it back with ``z_value`` and ``file_no``.

    Each column's distinct values are mapped to evenly spaced codes, which suits low-cardinality
    columns. ``key_columns`` splits skewed Z-values across files. If ``files`` is omitted, Spark
    chooses the file count from the data size. ``values`` is an optional DataFrame that has the same
    distinct values in ``columns`` as ``df`` and is cheaper to scan.
    """
    rank_codes = _build_rank_codes(df if values is None else values, columns)
    encoded = df.withColumn("z_value", lit(0))
    for column_index, name in enumerate(columns):
        column_codes = rank_codes.filter(col("_column") == column_index).select(
            name, "_z_bits"
        )
        z_value = col("z_value") + coalesce("_z_bits", lit(0))
        encoded = encoded.join(column_codes, name, "left").select(
            *df.columns, z_value.alias("z_value")
        )
    sort_keys = ["z_value", *key_columns]
    partitioned = (
        encoded.repartitionByRange(files, *sort_keys)
        if files
        else encoded.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "file_no", spark_partition_id()
    )
    return storage.write_table(sorted_df, folder)


def write_clustered(
    df: DataFrame,
    columns: Sequence[str],
    key_columns: Sequence[str],
    folder: str,
    num_slices: int,
) -> DataFrame:
    """Write ``df`` as equal-sized slices of a Z-order curve and read it back with ``slice_no``.

    Values are encoded by quantile, which suits high-cardinality columns and needs no dictionary.
    ``key_columns`` breaks ties between rows with the same Z-value. Each slice is a folder whose
    file count depends on its size. ``df`` is scanned several times.
    """
    # Use as many quantiles as slices, so slices stay distinct even if the columns are correlated.
    bits = _bits_per_column(columns, max(num_slices - 1, 1).bit_length())
    codes = {
        f"_code_{i}": range_partition_id(df, [name], 2**bits)
        for i, name in enumerate(columns)
    }
    z_value = sum(
        _z_bits(code, str(i), len(codes), bits) for i, code in enumerate(codes)
    )
    salted_z_value = z_value + xxhash64(*key_columns) / 2.0**64

    def with_z_position(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(codes).withColumn(
            "_point", evaluate_once(salted_z_value)
        )

    slice_no = range_partition_id(
        with_z_position(sample_for_bounds(df, num_slices)), ["_point"], num_slices
    )
    sliced = with_z_position(df).select(*df.columns, slice_no.alias("slice_no"))
    write_partitions(
        rebalance_partitions(sliced, ["slice_no"]), folder, ["slice_no"], columns
    )
    return read_partitions(df.sparkSession, folder, sliced.schema, ["slice_no"])


def _bits_per_column(columns: Sequence[str], requested_bits: int) -> int:
    if not 1 <= len(columns) <= _Z_VALUE_BITS:
        raise ValueError(f"a Z-order takes from 1 to {_Z_VALUE_BITS} columns")
    return min(requested_bits, _Z_VALUE_BITS // len(columns))


def _z_bits(code: str, column_index: str, column_count: int, bits: int) -> Column:
    """Spread the bits of ``code`` for interleaving into the Z-value. Column 0 takes the most
    significant bit of each level. ``code`` and ``column_index`` are SQL expressions."""
    spread_bits_sql = " | ".join(
        f"shiftleft(bigint(getbit({code}, {bit})), {bit * column_count})"
        for bit in range(bits)
    )
    return expr(f"shiftleft({spread_bits_sql}, {column_count - 1} - {column_index})")


def _build_rank_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of ``_z_bits`` per ``_column`` index and distinct non-null value.

    Each value keeps its original column name and type, with the other columns set to null, so that
    all columns are handled in a single scan and ranking.
    """
    bits = _bits_per_column(columns, _RANK_CODE_BITS)
    value_structs = [
        struct(
            lit(column_index).alias("_column"),
            *(when(lit(other == name), col(other)).alias(other) for other in columns),
        )
        for column_index, name in enumerate(columns)
    ]
    values = df.select(inline(array(*value_structs))).dropna(
        "all", subset=list(columns)
    )
    values = storage.materialize(values.distinct(), "z-order-values")
    window = BlockedWindow.by_range(values, ["_column"], columns)
    ranked = window.apply(
        values,
        _rank=window.running_sum(lit(1)),
        _values=window.total(count("*"), F.sum),
    )
    encoded = ranked.withColumn("_code", expr(f"(_rank - 1) * {2**bits} div _values"))
    z_bits = _z_bits("_code", "_column", len(columns), bits).alias("_z_bits")
    return storage.materialize(
        encoded.select("_column", *columns, z_bits), "z-order-codes"
    )
