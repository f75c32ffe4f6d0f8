"""Lightweight file operations through the Hadoop FileSystem API, using Spark's URI schemes and credentials."""

import os
import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on any storage that Spark can access. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(self._path(path)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match ``pattern``, in sorted order."""
        return [self._name(match) for match in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last name in sorted order that matches ``pattern``, or None if there is no match."""
        matches = self._matches(pattern)
        return self._name(matches[-1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            # If the target exists, a rename fails on HDFS but overwrites it on POSIX, where a hard link fails instead.
            (self._link if self.uri.startswith("file:") else self.rename)(
                temp_name, name
            )
        except FileExistsError:
            return False
        finally:
            self.delete(temp_name)
        return True

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising FileExistsError if the target exists or the rename fails."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def delete(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def _link(self, name: str, new_name: str) -> None:
        src_path, dst_path = (
            f"{self.uri.removeprefix('file:')}/{part}" for part in (name, new_name)
        )
        os.makedirs(os.path.dirname(dst_path), exist_ok=True)
        try:
            os.link(src_path, dst_path)
        except OSError:
            # Either the target exists, which rename also detects, or this mount does not support hard links.
            self.rename(name, new_name)

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")
