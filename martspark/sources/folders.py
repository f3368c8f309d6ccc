"""A minimal wrapper around the Hadoop FileSystem API, for any file system Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory, which need not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists, or the directory itself if no name is given."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._list(subdir))

    def has_data(self, subdir: str = "") -> bool:
        """Return whether there is a non-empty file, at any depth, that Spark would not skip."""
        return any(self._file_sizes(subdir))

    def matching(self, subdir: str, patterns: Sequence[str]) -> list[str]:
        """Return the sorted paths, relative to ``subdir``, matching one glob pattern per level."""
        statuses = self._files.globStatus(self._at("/".join([subdir, *patterns]))) or ()
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-len(patterns) :]) for path in paths)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. It must not exist yet."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist yet."""
        destination = self._at(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._at(source), destination
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def merge(self, source: str, target: str) -> None:
        """Move any remaining data files from the ``source`` directory into ``target``."""
        if not self.exists(target):
            self.move(source, target)
            return
        for name in self.names(source):
            if not name.startswith(("_", ".")):
                self.move(f"{source}/{name}", f"{target}/{name}")

    def _file_sizes(self, subdir: str) -> Iterator[int]:
        for status in self._list(subdir):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._file_sizes(f"{subdir}/{name}")
            else:
                yield status.getLen()

    def _list(self, subdir: str):
        return self._files.listStatus(self._at(subdir)) if self.exists(subdir) else ()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
