"""Publish versioned outputs at a stable path without deleting earlier versions.

Readers always use ``<output>/current``. Each write is staged in a hidden, numbered sibling directory such as
``_v000001``. Once it is complete, the previous version is renamed back to its number and the new one is renamed to
``current``. Readers therefore never see a partial write or a mix of two runs, and a failed run leaves the last good
version in place. Earlier versions are retained until their owner deletes them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.files import SharedPath

CURRENT = "current"
_MARKER = "_PUBLISHED"


class VersionedOutput:
    """An output directory with a current version and its earlier versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = SharedPath(spark, path)
        self._current = self._path / CURRENT

    def publish(self, write_fn: Callable[[str], object], run_id: str = "") -> str:
        """Call ``write_fn`` with a staging directory, promote it to the current version, and return the stable path."""
        previous_version = self._marker().get("version", 0)
        if not previous_version and self._current.exists():
            raise FileExistsError(
                f"{self._current} is in the way, and was not published by a job"
            )
        new_version = max([previous_version, *self._numbers()]) + 1
        staging_dir = self._folder(new_version)
        write_fn(str(staging_dir))
        staging_dir.create_file(
            _MARKER, json.dumps({"version": new_version, "run_id": run_id})
        )
        if previous_version:
            self._current.move_to(self._folder(previous_version))
        staging_dir.move_to(self._current)
        return str(self._current)

    def current(self) -> str:
        """Return the current version's directory, or the path itself for a file or an unversioned directory."""
        if self._marker():
            return str(self._current)
        if self._numbers() or not self._path.exists():
            raise FileNotFoundError(f"nothing to read at {self._path}")
        return str(self._path)

    def published_by(self) -> str | None:
        """Return the ID of the run that published the current version, if any."""
        return self._marker().get("run_id")

    def outdated_folders(self) -> list[str]:
        """List the directories of all earlier versions, including incomplete writes. Their owner may delete them."""
        current_version = self._marker().get("version", 0)
        return [
            str(self._folder(version))
            for version in sorted(self._numbers())
            if version < current_version
        ]

    def _marker(self) -> dict:
        marker = self._current / _MARKER
        return json.loads(marker.read_text()) if marker.exists() else {}

    def _numbers(self) -> list[int]:
        names = self._path.names("_v[0-9]*", hidden=True)
        return [int(name[2:]) for name in names if re.fullmatch("_v[0-9]{6,}", name)]

    def _folder(self, version: int) -> SharedPath:
        return self._path / f"_v{version:06d}"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a new version of a Parquet table and return it as stored."""
    published_dir = VersionedOutput(df.sparkSession, path).publish(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(published_dir)
