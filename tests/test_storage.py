"""Tests for temporary storage, ownership checks on deletion and output replacement."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from rosterlake import storage
from rosterlake.session import default_setting
from rosterlake.sources.outputs import read_output, replace_output
from tests.support import list_parquet_files, collect_rows


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = storage.materialize(spark.range(5), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_materialized_context_cleans_up_on_error(spark):
    with pytest.raises(KeyError), storage.materialized(spark.range(5), "test") as df:
        folder = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert df.count() == 5 and folder.exists()
        raise KeyError
    assert not folder.exists()


def test_only_owned_folders_can_be_removed(spark, tmp_path):
    owned_dir = storage.allocate_folder_path(str(tmp_path), "own")
    Path(owned_dir, "inner").mkdir(parents=True)
    assert not storage.remove_if_owned(spark, str(tmp_path))
    assert not storage.remove_if_owned(spark, owned_dir, "..")
    assert storage.remove_if_owned(spark, owned_dir, "inner") and not list(
        Path(owned_dir).iterdir()
    )
    assert storage.remove_if_owned(spark, owned_dir) and not list(tmp_path.iterdir())


def test_create_text_file_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "note")
    storage.create_text_file(spark, path, "first é")
    with pytest.raises(FileExistsError):
        storage.create_text_file(spark, path, "second")
    assert storage.read_text(spark, path) == "first é"


def test_replace_output_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "part-precious.txt").write_text("keep")
    for row_count in (1, 2, 3, 4):
        replace_output(spark.range(row_count, numPartitions=1), str(tmp_path))
        assert read_output(spark, str(tmp_path)).count() == row_count
    assert len(list_parquet_files(tmp_path)) == 1
    assert (tmp_path / "part-precious.txt").read_text() == "keep"


def test_earlier_process_output_is_archived_and_hidden_from_parquet_readers(
    spark, tmp_path, new_process
):
    for start in (0, 2, 4):
        new_process()
        replace_output(spark.range(start, start + 2, numPartitions=1), str(tmp_path))
    assert pq.read_table(tmp_path).to_pydict() == {"id": [4, 5]}
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [(4,), (5,)]
    assert len(list_parquet_files(tmp_path / "_replaced")) == 2


def test_failed_write_preserves_previous_output(spark, tmp_path):
    replace_output(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException):
        replace_output(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), str(tmp_path)
        )
    assert read_output(spark, str(tmp_path)).count() == 3


def test_default_setting_respects_session_value_and_resets_on_exit(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with default_setting(spark, config_key, "1"), default_setting(
        spark, config_key, "2"
    ):
        assert spark.conf.get(config_key) == "1"
    assert spark.conf.get(config_key, None) is None
