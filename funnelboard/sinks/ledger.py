"""A small metadata store for a job's state, kept alongside its output."""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import SparkSession

from funnelboard.sinks.folders import read_file, write_file


class SettingsMismatchError(ValueError):
    """Raised when a folder contains results that were produced with different settings."""


class MetadataStore:
    """A JSON key-value store with atomic updates.

    Writes alternate between two files. A failure can corrupt only the file being written, leaving the other valid.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "ledger") -> None:
        self._spark = spark
        self._paths = [f"{folder}/_{name}-{slot}.json" for slot in range(2)]

    def read(self) -> dict:
        """Return the last committed values, or an empty dict for a new store."""
        return self._newest()[1]

    def update(self, **values: object) -> None:
        """Commit new values for the given keys, leaving other keys unchanged."""
        revision, current_values = self._newest()
        content = json.dumps([revision + 1, current_values | values]).encode()
        write_file(self._spark, self._paths[revision % 2], content, replace=True)

    def _newest(self) -> list:
        snapshots = [[0, {}]]
        for path in self._paths:
            with suppress(json.JSONDecodeError):
                snapshots.append(json.loads(read_file(self._spark, path)))
        return max(snapshots, key=lambda snapshot: snapshot[0])


def pin_settings(spark: SparkSession, folder: str, settings: object) -> None:
    """Pin an incremental job's output folder to the settings of its first run.

    Raises:
        SettingsMismatchError: If the folder was first used with different settings.
    """
    store = MetadataStore(spark, folder, "settings")
    pinned = store.read().get("settings")
    if pinned is None:
        store.update(settings=repr(settings))
    elif pinned != repr(settings):
        raise SettingsMismatchError(
            f"{folder} was made with {pinned}; use another folder for {settings}"
        )
