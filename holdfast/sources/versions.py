"""Atomic commits using immutable data directories and numbered manifests.

Every write goes to a new directory and then adds a manifest to ``_versions`` listing the active
directories. As a result, a failed job leaves the previous version readable, a job can overwrite
its own input, and metadata (``notes``, such as the ingested batches) is committed atomically with
the data. Only one writer at a time is supported, and this module never deletes anything.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession

from holdfast.sources.files import Location


class Versions:
    """The manifest log of a table, model or record published as ``folder/name``."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.name = name
        self.location = Location(spark, folder) / name

    def exists(self) -> bool:
        return self._pointer(1).exists()

    def current(self) -> dict:
        """Return the latest manifest; its ``number`` is 0 if nothing has been published.

        Streams create too many manifests to list. Versions are contiguous, so use binary search.
        """
        latest, upper_bound = 0, 1
        while self._pointer(upper_bound).exists():
            latest, upper_bound = upper_bound, 2 * upper_bound
        search_range = range(latest + 1, upper_bound)
        latest += bisect_left(
            search_range, True, key=lambda n: not self._pointer(n).exists()
        )
        return (
            self.version(latest)
            if latest
            else {"number": 0, "folders": [], "notes": {}}
        )

    def version(self, number: int) -> dict:
        return json.loads(self._pointer(number).read_text())

    def history(self) -> Iterator[dict]:
        """Yield the manifests whose data directories still exist, latest first."""
        for manifest in map(self.version, range(self.current()["number"], 0, -1)):
            if all((self.location / folder).exists() for folder in manifest["folders"]):
                yield manifest

    @property
    def notes(self) -> dict:
        """The metadata committed with the current version."""
        return self.current()["notes"]

    def folders(self) -> list[str]:
        """Return the data directory paths of the current version."""
        return [str(self.location / folder) for folder in self.current()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return superseded or orphaned directories, which only time travel may still need."""
        referenced = {folder.split("/")[0] for folder in self.current()["folders"]}
        names = (name for name in self.location.children() if name.startswith("data-"))
        return [str(self.location / name) for name in names if name not in referenced]

    def new_folder(self) -> str:
        """Generate a unique name for a data directory under :attr:`location`."""
        return f"data-{uuid.uuid4().hex}"

    def advance(self, previous: dict, **changes) -> None:
        """Commit the version after ``previous``. Fails if another writer already committed it."""
        manifest = {**previous, **changes, "number": previous["number"] + 1}
        self._pointer(manifest["number"]).create_text(json.dumps(manifest))

    def _pointer(self, number: int) -> Location:
        return self.location / f"_versions/{number:012d}.json"
