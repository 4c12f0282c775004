"""Basic file operations on any file system the Spark session is configured for."""

from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop object store URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every executor."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def length(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete a file or folder. Use only on paths created by the current run."""
        self._files.delete(self._path, True)

    def child_names(self) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            child.getPath().getName() for child in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def move_to(self, target: "Location") -> None:
        self._files.mkdirs(target._path.getParent())
        self._rename(self._path, target._path)

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )


def open_with_arrow(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :attr:`Location.uri` to an Arrow file system and path, for use in Python tasks."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    escaped_path = quote(path, safe="/:@")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{escaped_path}"
    )
