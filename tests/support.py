"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlake import schemas
from rosterlake.sources.datasets import DATASETS, dataset_path

DEFAULT_PLACE = {"country": "Velmora", "state": "Tamberel", "city": "Korvassa"}


def at(day=1, **timedelta_kwargs):
    """Return midnight UTC on the given day of March 2025, plus an optional offset."""
    return datetime(2025, 3, day, tzinfo=timezone.utc) + timedelta(**timedelta_kwargs)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_datasets(data_dir, datasets):
    for name, rows in datasets.items():
        pq.write_table(
            make_arrow_table(rows, DATASETS[name]), dataset_path(data_dir, name)
        )
    return str(data_dir)


def record(user_id, **fields):
    """Serialize a user record to JSON, with the location defaulting to ``DEFAULT_PLACE``."""
    return json.dumps({"id": user_id, **DEFAULT_PLACE, **fields})


def messages(spark, values, first_offset=0):
    """Build a DataFrame of text messages in one log partition, timestamped one second apart."""
    rows = [
        {
            "log_partition": 0,
            "log_offset": offset,
            "log_time": at(seconds=offset),
            "msg_value": None if value is None else value.encode(),
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return make_df(spark, rows, schemas.LOG_SCHEMA)


def updates(spark, *rows):
    """Build a DataFrame of decoded updates.

    Rows default to ``DEFAULT_PLACE``, a shared ingestion time and sequential update IDs.
    """
    update_rows = [
        {"update_id": n, "ingestion_time": at(), **DEFAULT_PLACE, **row}
        for n, row in enumerate(rows)
    ]
    return make_df(spark, update_rows, schemas.UPDATE_SCHEMA)


def versions(spark, *rows):
    """Build a DataFrame of stored record versions.

    Rows default to ``DEFAULT_PLACE``, a single commit and sequential version IDs.
    """
    defaults = {"commit_id": 1, "ingestion_time": at(), **DEFAULT_PLACE}
    version_rows = [{"version_id": n, **defaults, **row} for n, row in enumerate(rows)]
    return make_df(spark, version_rows, schemas.VERSION_SCHEMA)


def make_numbered_versions(spark, count, **columns):
    """Build versions for ``count`` users at ``DEFAULT_PLACE``, using ``version_id`` as the ID."""
    version_id_col = explode(sequence(lit(1), lit(count)).cast("array<long>"))
    versions_df = versions(spark, {}).withColumn("version_id", version_id_col)
    return versions_df.withColumns({"id": col("version_id").cast("string"), **columns})


def collect_rows(df, *columns):
    """Collect DataFrame rows as tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Return a multiset for order-independent comparison, rounding floats to nine decimals."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over the datasets in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_matches_sql(result_df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert to_multiset(collect_rows(result_df)) == to_multiset(expected)


def list_parquet_files(root_dir):
    """Map each Parquet file path under ``root_dir`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(root_dir).rglob("*.parquet")
    }
