"""Directory utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tagtide.session import ensure_checkpoint_dir

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class Folder:
    """A path or URI, resolved by the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not use the session's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path) and file_system.getFileStatus(path).isFile()

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def delete(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def write_file(self, name: str, content: bytes) -> None:
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path)) as file:
            file.write(content)

    def write_settings(self, settings: dict) -> None:
        """Write settings, such as a model's labels, to a JSON file in this directory."""
        self.write_file(_SETTINGS_FILE, json.dumps(settings).encode())

    def read_settings(self) -> dict:
        file_system, path = (self / _SETTINGS_FILE)._resolve()
        with closing(file_system.open(path)) as file:
            return json.loads(file.readAllBytes())

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def numbered(self, prefix: str) -> list[int]:
        """Return ``n`` for each entry named ``<prefix>=<n>``, in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in self.names()
            if name.startswith(f"{prefix}=")
        )

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create the subdirectory ``name``. Return False if it already exists.

        ``write_fn`` writes to a staging directory that Spark's readers ignore, which is then renamed to ``name``.
        """
        file_system, target = (self / name)._resolve()
        if file_system.exists(target):
            return False
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging_dir.path)
        if not file_system.rename(staging_dir._resolve()[1], target):
            raise OSError(f"could not rename {staging_dir.path} to {name}")
        return True

    def versions(self) -> list[int]:
        """Return the version numbers written by :meth:`add_version`, in ascending order."""
        return self.numbered("version")

    def add_version(self, write_fn: Callable[["Folder"], None]) -> "Folder":
        """Write a new version of an artifact, such as a model, and return its directory. Earlier versions are kept."""
        name = f"version={max(self.versions(), default=0) + 1}"
        self.write_once(name, lambda path: write_fn(Folder(self.spark, path)))
        return self / name

    def latest_version(self) -> "Folder":
        """Return the directory of the latest version committed by :meth:`add_version`."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing is stored in {self.path}")
        return self / f"version={versions[-1]}"


def resolve_job_folder(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> Folder:
    """Return a job's working directory: ``work_dir`` if set, otherwise a unique path under the checkpoint directory."""
    if work_dir is not None:
        return Folder(spark, str(work_dir))
    return (
        Folder(spark, ensure_checkpoint_dir(spark)) / f"{job_name}-{uuid.uuid4().hex}"
    )
