"""Versioned output tables with atomic commits, so a failed job never exposes partial writes."""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rollscore.sources.folders import (
    escape_glob,
    glob,
    get_fs_and_path,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Standard CSV: include a header, escape quotes by doubling them and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMMITTED_VERSION_PATTERN = re.compile(
    r"(?P<folder>.*/v(?P<version>[0-9]+)-[0-9a-f]+)/_SUCCESS"
)


class PublishedTable:
    """A versioned table directory that exposes only committed versions to readers.

    Each write goes to a new subdirectory, ``v<number>-<token>``, and is committed once Spark writes
    its ``_SUCCESS`` marker. Nothing is overwritten, so the latest committed version stays readable
    even if a later write fails.

    An instance caches the directory listing and then tracks its own writes. Only one writer at a
    time is supported; create a new instance to see versions published by another process.

    ``keep_versions`` sets the retention for tables where each version is a full snapshot. It
    applies only to versions published by this instance; pre-existing versions are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ) -> None:
        if keep_versions is not None and keep_versions < 2:
            raise ValueError(
                "keep at least two versions: the one before may still be read"
            )
        self.spark = spark
        self.path = path
        self.keep_versions = keep_versions
        self._own_versions: list[int] = []

    def child(self, name: str) -> PublishedTable:
        """Return the table in the subdirectory ``name``."""
        return PublishedTable(
            self.spark, posixpath.join(self.path, name), self.keep_versions
        )

    @property
    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        return sorted(self._folders)

    def folder(self, version: int | None = None) -> str:
        """Return the directory of a committed version, by default the latest."""
        if not self._folders:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self._folders[max(self._folders) if version is None else version]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version, by default the latest."""
        return self.spark.read.parquet(escape_glob(self.folder(version)))

    def read_all(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given versions (by default all) of an append-only table."""
        selected = self.versions if versions is None else versions
        return self.spark.read.parquet(
            *(escape_glob(self.folder(version)) for version in selected)
        )

    def publish(
        self, df: DataFrame, version: int | None = None, folder_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, by default as the next version, and read it back."""
        version_dir = self._save(
            df.write.format("parquet").partitionBy(*folder_by), version
        )
        return self.spark.read.schema(df.schema).parquet(escape_glob(version_dir))

    def publish_csv(self, df: DataFrame, folder_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version in CSV, which conflates empty strings and nulls."""
        writer = df.write.format("csv").options(**_CSV_OPTIONS).partitionBy(*folder_by)
        version_dir = self._save(writer, None)
        return (
            self.spark.read.schema(df.schema)
            .options(**_CSV_OPTIONS)
            .csv(escape_glob(version_dir))
        )

    def _save(self, writer: DataFrameWriter, version: int | None) -> str:
        version_dirs = self._folders
        version = max(version_dirs, default=-1) + 1 if version is None else version
        if version in version_dirs:
            raise FileExistsError(
                f"version {version} of {self.path} is already published"
            )
        version_dir = posixpath.join(
            self.path, f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version_dir
        )
        log.info("published %s", version_dir)
        version_dirs[version] = version_dir
        self._own_versions.append(version)
        if self.keep_versions and len(self._own_versions) > self.keep_versions:
            fs, expired_path = get_fs_and_path(
                self.spark, version_dirs.pop(self._own_versions.pop(0))
            )
            fs.delete(expired_path, True)
        return version_dir

    @cached_property
    def _folders(self) -> dict[int, str]:
        markers = glob(
            self.spark, posixpath.join(escape_glob(self.path), "v*", "_SUCCESS")
        )
        matches = filter(None, map(_COMMITTED_VERSION_PATTERN.fullmatch, markers))
        return {int(match["version"]): match["folder"] for match in matches}


def get_output_table(
    spark: SparkSession,
    output: str | None,
    label: str,
    keep_versions: int | None = None,
) -> PublishedTable:
    """Return the table at ``output``, or a new table in the shared scratch directory if unset."""
    return PublishedTable(
        spark, output or new_scratch_path(spark, label), keep_versions
    )
