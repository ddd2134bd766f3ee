"""Read and write small control files on any file system configured for Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory accessed through the session's Hadoop configuration, so paths resolve as they do in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._read_text = getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString
        self._folder = self._path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, independent of the working directory and default file system."""
        return self._files.makeQualified(self._folder).toString()

    def arrow_uri(self) -> str:
        """Return the directory's URI for use with ``pyarrow.fs``."""
        return (
            self._files.makeQualified(self._folder)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def create(self) -> str:
        """Create the directory if it does not exist and return its :meth:`arrow_uri`."""
        self._files.mkdirs(self._folder)
        return self.arrow_uri()

    def has_file(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._files.exists(self._path(self._folder, name))

    def read_file(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._path(self._folder, name))
        try:
            return self._read_text(stream, "UTF-8")
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(self._folder, f"_{uuid4().hex}")
        target_path = self._path(self._folder, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )
