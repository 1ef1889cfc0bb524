"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a Spark path: a plain path or a URI such as hdfs:// or s3a://."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False
        self.path = path

    def modified(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self._system.exists(self._path)
            else None
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. See `create`."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file. Raises FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self.path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on exit. Raises FileExistsError if it already exists."""
        if self._system.exists(self._path):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary_folder(self) -> None:
        """Delete the temporary directory now. Raises PermissionError unless this instance created it."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not made here")
        self._system.delete(self._path, True)

    def copy_to(self, target: "Location") -> None:
        """Atomically copy this file to `target`, overwriting any existing file. Fails if `target` is a directory."""
        hadoop = self._spark._jvm.org.apache.hadoop
        conf = self._system.getConf()
        temp_path = target._path.suffix(f".{uuid4().hex}.pending")
        output_stream = target._system.create(temp_path, False)
        hadoop.io.IOUtils.copyBytes(
            self._system.open(self._path), output_stream, conf, True
        )
        target._system.deleteOnExit(temp_path)
        options = self._spark.sparkContext._gateway.new_array(
            hadoop.fs.Options.Rename, 1
        )
        options[0] = hadoop.fs.Options.Rename.OVERWRITE
        hadoop.fs.FileContext.getFileContext(target._system.getUri(), conf).rename(
            temp_path, target._path, options
        )
