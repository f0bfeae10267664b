"""Basic file operations on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def ensure(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._files.mkdirs(self._locate(name))
        return self.path(name)

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        return sorted(status.getPath().getName() for status in statuses)

    def visible_names(self) -> list[str]:
        """List the top-level entries, excluding the hidden ones that Spark's readers ignore."""
        return [name for name in self.names_in(".") if not name.startswith(("_", "."))]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the target already exists."""
        if self.has(new_name):
            raise FileExistsError(self.path(new_name))
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(name), target):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
