"""A versioned Parquet table whose parts are added or replaced atomically.

Plain Parquet cannot be overwritten from a query that reads it, and an interrupted overwrite loses
rows. New rows therefore go to a new folder, and a small versioned manifest, written last, maps
each part to its folder. Incomplete writes are never visible, and writes do not affect readers.

Only one writer may run at a time. It can :meth:`~VersionedTable.expire` the data it wrote;
:meth:`~VersionedTable.unused_folders` lists any other folders that can be deleted.
"""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.frames import create_literal_df
from stallbook.sources import files


@dataclass(frozen=True)
class Manifest:
    """A table version: the folder of each part and the writer's commit metadata."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored at ``path`` with the schema ``ddl``."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = str(path)
        self.ddl = ddl
        self._known: Manifest | None = None
        self._written: set[str] = set()

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or version 0 if nothing has been committed."""
        if self._known is None:
            self._known = self._find_latest()
        while next_manifest := self._read_manifest(self._known.version + 1):
            self._known = next_manifest
        return self._known

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.read_folders(self.manifest().parts.values())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [self._data_path(folder) for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def has_folders(self, folders: Iterable[str]) -> bool:
        return all(
            files.exists(self.spark, self._data_path(folder)) for folder in folders
        )

    def commit(
        self,
        df: DataFrame,
        part: str = "all",
        replacing: Collection[str] = (),
        **metadata,
    ) -> None:
        """Commit ``df`` as ``part``, replacing its previous rows and the ``replacing`` parts."""
        current = self.manifest()
        folder = f"{current.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        self._write(df, folder)
        if self.manifest() != current:
            raise RuntimeError(
                f"Another writer has changed {self.path}; run the job again."
            )
        retained_parts = {
            name: part_folder
            for name, part_folder in current.parts.items()
            if name not in replacing
        }
        manifest = Manifest(
            current.version + 1, retained_parts | {part: folder}, metadata
        )
        files.write_json(
            self.spark, self._manifest_path(manifest.version), asdict(manifest)
        )

    def expire(self) -> None:
        """Delete data written by this instance that the latest version does not reference.

        Call it before a commit rather than after, to give readers one commit interval to finish.
        """
        for folder in self._written - set(self.manifest().parts.values()):
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._data_path(folder)
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(folder)

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the latest version, for a retention job to delete."""
        referenced_folders = set(self.manifest().parts.values())
        names = files.list_names(self.spark, f"{files.escape_glob(self.path)}/data/*")
        return [
            self._data_path(name) for name in names if name not in referenced_folders
        ]

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _read_manifest(self, version: int) -> Manifest | None:
        document = files.read_json(self.spark, self._manifest_path(version))
        return Manifest(**document) if document else None

    def _find_latest(self) -> Manifest:
        """List manifests to find the latest. Done only once, as a stream writes one per batch."""
        names = files.list_names(
            self.spark, f"{files.escape_glob(self.path)}/manifests/*.json"
        )
        versions = (int(name.removesuffix(".json")) for name in reversed(names))
        return next(filter(None, map(self._read_manifest, versions)), Manifest())

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(self._data_path(folder))
        self._written.add(folder)
