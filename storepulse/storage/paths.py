"""Path utilities for Hadoop-compatible file systems."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark,
            self._location.rpartition("/")[0] if "/" in self._location else ".",
        )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size_bytes(self) -> int:
        """Return the total size of the files at or under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def matching_bytes(self) -> int:
        """Like :meth:`size_bytes`, but supports globs and returns 0 if nothing matches."""
        file_system, path = self._resolve()
        matches = file_system.globStatus(path) or []
        return sum(
            file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def partition_values(self, column: str) -> list[str]:
        """List the partition values of the ``column=value`` directories directly under this path."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(str(target))
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        staging_path = self.parent / f"_draft-{uuid4().hex}"
        file_system, path = staging_path._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.rename(self)


class FolderTracker:
    """Tracks the directories created by this run, so cleanup deletes only those."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def __contains__(self, folder: SharedPath) -> bool:
        return str(folder) in self._made

    def add(self, folder: SharedPath) -> None:
        self._made.add(str(folder))

    def release(self, folder: SharedPath) -> None:
        """Delete ``folder`` if this run created it."""
        if folder in self:
            self._made.remove(str(folder))
            file_system, path = folder._resolve()
            file_system.delete(path, True)
