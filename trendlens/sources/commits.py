"""File-based commit log that makes table writes atomic."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from trendlens.sources import files


@dataclass(frozen=True)
class CommittedFolder:
    """Table storage where each write goes to a new folder and is visible only once a commit file references it.

    Nothing is deleted here; :meth:`superseded_folders` lists folders that can be removed once no reader uses them.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not self.path.strip():
            raise ValueError("A table needs a path")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._commit_path(1))

    def note(self) -> dict:
        """Return the metadata stored with the latest commit."""
        return self._last_commit()["note"]

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or failed writes that the latest commit does not reference."""
        commit = self._last_commit()
        unused = set(files.list_names(self.spark, self.path)) - set(
            commit.get("parts", {}).values()
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(unused)
            if name[:10].isdigit() and name < commit["folder"]
        ]

    def _next_folder(self) -> str:
        return f"{self._version() + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, folder: str, **details) -> None:
        commit = json.dumps({**details, "folder": folder})
        files.create_text(self.spark, self._commit_path(int(folder[:10])), commit)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so exponential search avoids a file listing."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def _last_commit(self) -> dict:
        version = self._version()
        if not version:
            raise FileNotFoundError(f"Nothing was published to {self.path} yet")
        return json.loads(files.read_text(self.spark, self._commit_path(version)))
