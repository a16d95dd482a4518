"""A version log that tracks the data directories in each snapshot of a table.

Jobs never overwrite or delete data. They write a new directory, then commit a numbered manifest
that lists the table's directories. A job that stops before committing leaves the table unchanged,
and queries reading an older version are unaffected.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from fleetlake.sources import files

# Each write goes to a ``write=<number>-<random>`` directory, which Spark reads as a partition.
WRITE_COLUMN = "write"


@dataclass(frozen=True)
class Version:
    """A snapshot. ``folders`` are relative to the table root; ``notes`` holds writer progress."""

    number: int
    folders: list[str]
    schema: dict | None = None
    notes: dict = field(default_factory=dict)

    def written_since(self, version_number: int) -> list[str]:
        """Return this snapshot's directories that were written in ``version_number`` or later."""
        return [path for path in self.folders if path >= _write_prefix(version_number)]


@dataclass(frozen=True)
class VersionLog:
    """Version history of the table in ``folder``, numbered from 1. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def latest_number(self) -> int:
        """Binary search for the latest version (0 if none); live tables have too many to list."""
        low, high = 0, 1
        while files.exists(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low

    def latest(self) -> Version | None:
        return self.get(self.latest_number())

    def get(self, version_number: int) -> Version | None:
        if version_number < 1:
            return None
        return Version(
            **json.loads(files.read_text(self.spark, self._path(version_number)))
        )

    def add(self, version: Version) -> None:
        files.write_new_text(
            self.spark, self._path(version.number), json.dumps(asdict(version))
        )

    def superseded(self, keep: int = 2) -> list[str]:
        """List older write directories not referenced by the latest ``keep`` versions."""
        latest = self.latest_number()
        retained = [
            self.get(number) for number in range(max(latest - keep, 0) + 1, latest + 1)
        ]
        if not retained:
            return []
        referenced_dirs = {
            path.split("/")[0] for version in retained for path in version.folders
        }
        return [
            files.join_path(self.folder, name)
            for name in files.list_subdirs(self.spark, self.folder)
            if _write_prefix(1) <= name < _write_prefix(retained[0].number)
            and name not in referenced_dirs
        ]

    def _path(self, version_number: int) -> str:
        return files.join_path(self.folder, "_versions", f"{version_number:010d}.json")


def new_write_dir_name(version_number: int) -> str:
    """Return a unique directory name for a version, so retries avoid earlier attempts' files."""
    return f"{_write_prefix(version_number)}-{uuid.uuid4().hex[:8]}"


def _write_prefix(version_number: int) -> str:
    return f"{WRITE_COLUMN}={version_number:010d}"
