"""Versioned Parquet tables. Spark reads and writes the data; a manifest commits each write."""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.reshape import create_empty_df, union_by_name
from holdfast.sources.files import Location
from holdfast.sources.versions import Versions

# Holds staged exports and backups of the exports they replaced.
EXPORTS_DIR = "_exports"

# Parquet readers skip files whose names begin with an underscore.
EXPORT_NOTES_FILE = "_notes.json"


class MissingTableError(LookupError):
    """A required table has not been published."""


class Table(Versions):
    """A table made up of the plain Parquet directories listed in its latest manifest.

    Writes are atomic and, except for :meth:`replace_partitions`, return the written rows.
    """

    def read(self, manifest: dict | None = None) -> DataFrame:
        """Read the current snapshot or that of ``manifest``. Later writes do not affect it."""
        manifest = manifest or self.current()
        if not manifest["number"]:
            raise MissingTableError(
                f"No table {self.name} has been published at {self.location}"
            )
        return self._scan(StructType.fromJson(manifest["schema"]), manifest["folders"])

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Scan only the partitions that :meth:`replace_partitions` wrote for ``values``."""
        manifest = self.current()
        partitions = _partition_names(values)
        folders = [
            path for path in manifest["folders"] if path.split("/")[-1] in partitions
        ]
        return self.read(manifest | {"folders": folders})

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table's data with ``df`` and its metadata with ``notes``."""
        return self._add(self.current() | {"folders": [], "notes": {}}, df, notes)

    def append(self, df: DataFrame, **notes) -> DataFrame:
        """Append ``df``, which must match the table's columns and types."""
        manifest = self.current()
        return self._add(manifest, self._conform(manifest, df), notes)

    def merge(
        self, df: DataFrame, resolve: Callable[[DataFrame], DataFrame], **notes
    ) -> DataFrame:
        """Union the existing rows with ``df``, apply ``resolve`` and overwrite the table."""
        merged = resolve(union_by_name([self.read_or_empty(df.schema), df]))
        return self.replace(merged, **self.notes | notes)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable, **notes
    ) -> None:
        """Overwrite the partitions where ``column`` is one of the dates or integers in ``values``.

        Other partitions are not rewritten. A listed partition with no rows in ``df`` is emptied.
        """
        manifest = self.current()
        values = list(values)
        folder = self.new_folder()
        df = self._conform(manifest, df).where(F.col(column).isin(values))
        writer = df.withColumn("part", F.col(column)).write.partitionBy("part")
        writer.parquet(str(self.location / folder))
        partitions = _partition_names(values)
        unchanged = [
            path
            for path in manifest["folders"]
            if path.split("/")[-1] not in partitions
        ]
        added = [
            f"{folder}/{p}"
            for p in (self.location / folder).children()
            if p in partitions
        ]
        self._publish(manifest, unchanged + added, df.schema, notes)

    def _add(self, manifest: dict, df: DataFrame, notes: dict) -> DataFrame:
        folder = self.new_folder()
        df.write.parquet(str(self.location / folder))
        self._publish(manifest, [*manifest["folders"], folder], df.schema, notes)
        return self._scan(df.schema, [folder])

    def _publish(
        self, manifest: dict, folders: list[str], schema: StructType, notes: dict
    ) -> None:
        notes = manifest["notes"] | notes
        self.advance(manifest, folders=folders, schema=schema.jsonValue(), notes=notes)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(str(self.location / f) for f in folders)
        )

    def _conform(self, manifest: dict, df: DataFrame) -> DataFrame:
        if not manifest["number"]:
            return df
        schema = StructType.fromJson(manifest["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.name} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.select(schema.names)


def _partition_names(values: Iterable) -> set[str]:
    return {f"part={value}" for value in values}


def publish(df: DataFrame, folder: str, name: str, **notes) -> DataFrame:
    """Overwrite the table ``folder/name`` with ``df`` and return the written rows."""
    return Table(df.sparkSession, folder, name).replace(df, **notes)


def export(df: DataFrame, folder: str, name: str, **notes) -> DataFrame:
    """Export ``df`` to ``folder/name`` as a plain Parquet directory that any tool can read.

    The data is staged and then renamed into place, so readers never see partial output or a mix of
    two builds. The previous export is backed up under ``EXPORTS_DIR`` and restored if the swap
    fails. ``notes`` are stored in the directory as JSON, so they are swapped along with the data.
    """
    destination = Location(df.sparkSession, folder) / name
    staging_dir = (
        Location(df.sparkSession, folder) / EXPORTS_DIR / f"{name}-{uuid.uuid4().hex}"
    )
    df.write.parquet(str(staging_dir / "draft"))
    if notes:
        (staging_dir / "draft" / EXPORT_NOTES_FILE).create_text(json.dumps(notes))
    try:
        if destination.exists():
            destination.move_to(staging_dir / "superseded")
        (staging_dir / "draft").move_to(destination)
    finally:
        if not destination.exists() and (staging_dir / "superseded").exists():
            (staging_dir / "superseded").move_to(destination)
    return df.sparkSession.read.schema(df.schema).parquet(str(destination))


def read_export_notes(spark: SparkSession, folder: str, name: str) -> dict:
    """Read the metadata of the current export at ``folder/name``."""
    notes_file = Location(spark, folder) / name / EXPORT_NOTES_FILE
    if not notes_file.exists():
        raise MissingTableError(
            f"No table {name} has been published with notes in {folder}"
        )
    return json.loads(notes_file.read_text())
