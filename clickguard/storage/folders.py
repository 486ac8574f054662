"""Atomic writes of Parquet folders on any Hadoop file system that supports atomic rename."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_METADATA_FILE = "_note.json"


class FolderManager:
    """Manages the subfolders of ``path``. An instance only deletes subfolders that it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of a subfolder or file."""
        return f"{self.path}/{name}"

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))

    def has(self, name: str) -> bool:
        """Return whether a subfolder or file exists."""
        return self._files.exists(self._at(name))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the subfolders and files matching a glob pattern."""
        matches = self._files.globStatus(self._at(pattern)) or ()
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def ensure(self) -> None:
        """Create ``path`` if it does not exist."""
        self._files.mkdirs(self._at(""))

    def names(self, subfolder: str = "") -> list[str]:
        """List the non-hidden entries of ``path``, or of ``subfolder``, in ascending order."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def note(self, name: str) -> dict:
        """Read the metadata published with a subfolder."""
        with closing(self._files.open(self._at(f"{name}/{_METADATA_FILE}"))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def claim(self, name: str) -> str:
        """Take ownership of a subfolder that does not exist yet and return its path for the caller to write to."""
        if self.has(name):
            raise FileExistsError(self.path_of(name))
        self._own.add(name)
        return self.path_of(name)

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: Callable[[str], dict] | None = None,
    ) -> bool:
        """Write ``df`` to a hidden staging folder and rename it to ``name``. Return False if ``name`` exists.

        ``note`` is called with the staging folder's name after the write and returns the metadata to publish.
        """
        if self.has(name):
            return False
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            df.write.partitionBy(*partition_by).parquet(self.claim(staging_name))
            if note is not None:
                self.write_text(
                    f"{staging_name}/{_METADATA_FILE}", json.dumps(note(staging_name))
                )
            return self._move_into_place(staging_name, name)
        finally:
            self.retire(staging_name)

    def _move_into_place(self, staging_name: str, name: str) -> bool:
        # If a concurrent writer has just created the target, the rename nests the staging folder inside it.
        nested_name = f"{name}/{staging_name}"
        self.claim(nested_name)
        moved = (
            not self.has(name)
            and self._files.rename(self._at(staging_name), self._at(name))
            and not self.has(nested_name)
        )
        self.retire(nested_name)
        if moved:
            self._own.add(name)
        elif not self.has(name):
            raise OSError(f"could not publish {self.path_of(name)}")
        return moved

    def retire(self, name: str) -> None:
        """Delete a subfolder, or a folder directly inside it, only if this instance created that subfolder."""
        if name in self._own or name.rpartition("/")[0] in self._own:
            self._files.delete(self._at(name), True)
            self._own.discard(name)

    def retire_all_but(self, names: Sequence[str]) -> None:
        """Delete all subfolders created by this instance except ``names``."""
        for name in self._own.difference(names):
            self.retire(name)
