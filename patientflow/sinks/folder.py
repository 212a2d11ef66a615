"""Storage for small JSON records on any file system that Spark can write to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, self._root = resolve_hadoop_path(spark, path)

    def exists(self) -> bool:
        return self._files.isDirectory(self._root)

    def has_content(self) -> bool:
        """Check whether the path is a non-empty folder or a file."""
        return (
            self._files.exists(self._root)
            and len(self._files.listStatus(self._root)) > 0
        )

    def names(self) -> list[str]:
        """Return the entry names in ascending order, or an empty list if the folder doesn't exist."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def has_record(self, name: str) -> bool:
        return self._files.exists(self._record_path(name))

    def read_record(self, name: str) -> dict[str, Any] | None:
        if not self.has_record(name):
            return None
        stream = self._files.open(self._record_path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Write to a hidden temp file and rename it, so readers never see a partial record. Never overwrites."""
        temp_path = self._new_path(self._root, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self.has_record(name) or not self._files.rename(
            temp_path, self._record_path(name)
        ):
            raise FileExistsError(
                f"Another run has already written {self.path}/{name}.json"
            )

    def _record_path(self, name: str) -> Any:
        return self._new_path(self._root, f"{name}.json")
