"""Versioned output with atomic commits.

Spark's overwrite mode deletes the old data before writing the new, so a failure in between loses
both. Here, each write goes to a new folder and is committed by a small version file, written last,
that lists the active folders::

    <path>/write=<id>/...
    <path>/_versions/<number>.json

A run never deletes another run's data. Each path supports one writer at a time and any number of
concurrent readers.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from swingwatch.sources.files import Folder, UniqueFolder

WRITE_COLUMN = "write"


class VersionLog:
    """The commit log for a path, stored as numbered version files."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._latest = {"number": 0}

    def latest(self) -> dict:
        """Return the contents of the latest version file, with ``number`` 0 if there is none."""
        number = self._latest["number"]
        while self._folder.has(_version_file_name(number + 1)):
            step = 1
            while self._folder.has(_version_file_name(number + 2 * step)):
                step *= 2
            number += step
        if number != self._latest["number"]:
            self._latest = json.loads(
                self._folder.read_text(_version_file_name(number))
            )
        return self._latest

    def commit(self, version: dict) -> None:
        """Commit a version. Raises ``FileExistsError`` if its ``number`` already exists."""
        self._folder.create_text(
            _version_file_name(version["number"]), json.dumps(version)
        )
        self._latest = version


def create_write_folder(spark: SparkSession, path: str) -> UniqueFolder:
    """Return a unique folder under ``path`` for a new write."""
    return UniqueFolder(spark, path, f"{WRITE_COLUMN}=")


def resolve_settings_version(spark: SparkSession, path: str, **settings) -> int:
    """Return the settings version for ``path``, incrementing it if the settings have changed."""
    version_log = VersionLog(Folder(spark, f"{path}/_settings"))
    serialized = repr(settings)
    if version_log.latest().get("settings") != serialized:
        version_log.commit(
            {"number": version_log.latest()["number"] + 1, "settings": serialized}
        )
    return version_log.latest()["number"]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an output folder and commit it as the current version of ``path`` on success."""
    version_log = VersionLog(Folder(spark, path))
    write_folder = create_write_folder(spark, path)
    number = version_log.latest()["number"] + 1
    yield write_folder.path
    version_log.commit({"number": number, "folders": [write_folder.name]})


def get_current_version_folder(spark: SparkSession, path: str) -> str:
    """Return the folder last committed by ``new_version`` under ``path``."""
    latest = VersionLog(Folder(spark, str(path))).latest()
    if not latest["number"]:
        raise FileNotFoundError(f"nothing has been finished at {path}")
    return f"{path}/{latest['folders'][0]}"


def _version_file_name(number: int) -> str:
    return f"_versions/{number:010d}.json"
