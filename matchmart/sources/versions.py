"""Atomic replacement of stored tables.

A writer populates a new directory and then commits it by creating an empty marker file that names
it. Readers resolve versions through the markers, so they never see an incomplete or rejected
version, and any version they have opened stays readable. Nothing is overwritten or deleted; old
versions are left to the storage's retention policy.
"""

import uuid

from pyspark.sql import SparkSession

from matchmart.sources.files import StoragePath
from matchmart.sources.tables import TableFolder


class NotPublished(LookupError):
    """Raised when a location has no published version yet."""


class VersionedFolder:
    """A versioned directory whose tables are replaced together atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers = f"{self.root}/_published"

    def draft(self) -> TableFolder:
        """Return a new, empty version that is invisible to readers until :meth:`publish`."""
        return TableFolder(self.spark, f"{self.root}/{uuid.uuid4().hex}")

    def publish(self, draft: TableFolder) -> None:
        """Commit the draft as the current version."""
        next_version = 1 + max((version for version, _ in self._published()), default=0)
        name = draft.path.rpartition("/")[2]
        StoragePath(
            self.spark, f"{self._markers}/{next_version:010d}-{name}"
        ).create_empty()

    def history(self) -> list[TableFolder]:
        """Return the published versions, oldest first."""
        return [
            TableFolder(self.spark, f"{self.root}/{name}")
            for _, name in self._published()
        ]

    def current(self) -> TableFolder:
        """Return the latest published version, a snapshot unaffected by later commits."""
        history = self.history()
        if not history:
            raise NotPublished(f"Nothing is published at {self.root}.")
        return history[-1]

    def _published(self) -> list[tuple[int, str]]:
        markers = (
            name.partition("-")
            for name in StoragePath(self.spark, self._markers).names()
        )
        return [
            (int(version), name) for version, _, name in markers if version.isdigit()
        ]
