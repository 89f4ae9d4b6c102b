"""Directory operations and a progress journal for any Hadoop-compatible file system."""

import json
from collections import deque
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: deque[str] = deque()

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the directory."""
        return self._fs.makeQualified(self._root).toString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names matching a glob pattern, optionally limited to the ``last`` N."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        start = 0 if last is None else max(0, len(statuses) - last)
        return [
            statuses[index].getPath().getName() for index in range(start, len(statuses))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{name}.draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        self._published.append(name)

    def retract_all_but(self, count: int) -> None:
        """Delete the files published by this instance, except for the latest ``count``."""
        while len(self._published) > count:
            self._fs.delete(self._child(self._published.popleft()), False)

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the Spark application exits, and return its path."""
        if self.contains(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def release_temporary(self, name: str) -> None:
        """Delete a subdirectory early, but only if ``create_temporary`` created it in this application."""
        if self._fs.cancelDeleteOnExit(self._child(name)):
            self._fs.delete(self._child(name), True)

    def _child(self, name: str) -> Any:
        return self._to_path(self._root, name)


class Journal:
    """A single-writer log of sequentially numbered JSON entries that record completed work.

    Each instance prunes its own older entries on append, so long-running jobs such as streams do not accumulate them.
    """

    KEPT_NOTES = 4

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def recent(self, count: int) -> list[dict]:
        """Return up to ``count`` entries, newest first."""
        names = self._folder.names("*.json", last=count)
        return [json.loads(self._folder.read_text(name)) for name in reversed(names)]

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return next(iter(self.recent(1)), {})

    def append(self, entry: dict, after: dict) -> dict:
        """Append and return the entry that follows ``after``. Raises ``FileExistsError`` on a write conflict."""
        entry = {**entry, "number": after.get("number", 0) + 1}
        name = f"{entry['number']:012d}.json"
        if any(
            latest_name > name for latest_name in self._folder.names("*.json", last=1)
        ):
            raise FileExistsError(f"{self._folder.path} was written by another job")
        self._folder.publish_text(name, json.dumps(entry))
        self._folder.retract_all_but(self.KEPT_NOTES)
        return entry
