"""A commit log of a job's completed work, used to resume after a restart."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from feedgauge.sources.files import Folder


class CommitLog:
    """Sequentially numbered JSON entries in a directory. The latest holds the current state.

    A job commits an entry only after its data is durably written, so an earlier interruption
    leaves the previous entry in effect. The log supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        names = self._folder.names()
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.latest: dict = (
            json.loads(self._folder.read_text(names[-1])) if names else {}
        )

    def record(self, **changes) -> None:
        """Commit a new entry that applies ``changes`` on top of the latest one."""
        entry = {**self.latest, **changes}
        self._folder.write_text(f"{self._number + 1:012d}.json", json.dumps(entry))
        self._number += 1
        self.latest = entry
