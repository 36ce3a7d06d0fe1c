"""Tests for published tables and scratch storage in the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from rollscore import PublishedTable
from rollscore.sources import parameters
from rollscore.sources.folders import materialize, new_scratch_path, scratch_scope


def test_failed_write_leaves_previous_version_readable(spark, output):
    PublishedTable(spark, output).publish(spark.range(2))
    with pytest.raises(PySparkException):
        PublishedTable(spark, output).publish(
            spark.range(9).where("assert_true(id < 8) IS NULL")
        )

    table = PublishedTable(spark, output)
    assert (table.versions, table.read().count()) == ([0], 2)
    table.publish(spark.range(3))
    assert PublishedTable(spark, output).read().count() == 3


def test_versions_are_visible_only_after_commit_and_immutable(spark, tmp_path):
    (tmp_path / "v00000005-abc").mkdir()
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(1), version=5)
    with pytest.raises(FileExistsError):
        table.publish(spark.range(1), version=5)


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    path = str(tmp_path / "scores [a] {b}*")
    PublishedTable(spark, path).publish(spark.range(2))
    assert PublishedTable(spark, path).read().count() == 2


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_path = materialize_and_get_path(spark.range(1))
    with scratch_scope(spark):
        scoped_path = materialize_and_get_path(spark.range(1))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists()
    assert not scoped_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "scratch"
        )


def test_oversized_parameter_table_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(parameters, "MAX_PARAMETER_ROWS", 3)
    assert len(parameters.collect_parameter_rows(spark.range(3))) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        parameters.collect_parameter_rows(spark.range(4))


def test_retention_deletes_only_versions_published_by_same_instance(spark, output):
    PublishedTable(spark, output).publish(spark.range(1))
    table = PublishedTable(spark, output, keep_versions=2)
    for num_rows in range(2, 6):
        table.publish(spark.range(num_rows))
    assert table.versions == PublishedTable(spark, output).versions == [0, 3, 4]
    assert table.read().count() == 5
