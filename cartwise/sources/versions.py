"""Numbered versions of a table under one folder, of which a marker file names the current one.

Every version is written to files of its own, and its marker comes last. A
failure at any point leaves the version before it as it was, and readers never
see half a version. Nothing is overwritten, so this also holds on object stores.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

# Folders written by this process; only these are ever removed.
_MADE: dict[str, list[str]] = {}


class Versions:
    """The versions under ``path``; each marker holds a small JSON object about its version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.made = _MADE.setdefault(self.path, [])

    def _store(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def committed(self) -> list[int]:
        store, markers = self._store(f"{self.path}/_current")
        if not store.exists(markers):
            return []
        names = [status.getPath().getName() for status in store.listStatus(markers)]
        return sorted(int(name) for name in names if name.isdigit())

    def latest(self, before: int | None = None) -> int | None:
        """The newest version, or the newest under ``before``."""
        return max((v for v in self.committed() if before is None or v < before), default=None)

    def about(self, version: int) -> dict:
        store, marker = self._store(f"{self.path}/_current/{version}")
        stream = store.open(marker)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def folder(self, version: int) -> str:
        """Where the files of ``version`` go; to be called before they are written."""
        folder = f"{self.path}/version={version}"
        if folder not in self.made:
            self.made.append(folder)
        return folder

    def commit(self, version: int, about: dict) -> None:
        """Make ``version`` the current one. A version that is committed already has the same content."""
        store, marker = self._store(f"{self.path}/_current/{version}")
        if store.exists(marker):
            return
        _, draft = self._store(f"{self.path}/_current/_{uuid.uuid4().hex}")
        stream = store.create(draft)
        stream.write(bytearray(json.dumps(about).encode()))
        stream.close()
        if not store.rename(draft, marker) and not store.exists(marker):
            raise OSError(f"{marker} could not be written")

    def remove_unused(self, used: set[int]) -> None:
        """Remove the files of versions that this process wrote and that are not in ``used``."""
        for folder in [f for f in self.made if int(f.rpartition("=")[2]) not in used]:
            store, path = self._store(folder)
            store.delete(path, True)
            self.made.remove(folder)
