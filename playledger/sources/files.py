"""File system operations not covered by the DataFrame API, for any Spark-supported storage."""

from functools import cached_property

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Hadoop FileSystem wrapper for `location`, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        stat_to_paths, array_to_string = self._listing_methods
        paths = stat_to_paths(self._system.listStatus(self._path(folder)))
        if not paths:
            return []
        # Fetch all paths from the JVM as one string, "{a,b}", to avoid Py4J calls for each path.
        listing = array_to_string(paths)
        return f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def create_empty(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def delete(self, folder: str) -> None:
        """Recursively delete a directory. Use only on directories created by this run."""
        self._system.cancelDeleteOnExit(self._path(folder))
        self._system.delete(self._path(folder), True)

    def delete_on_exit(self, folder: str) -> None:
        """Mark a directory just created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(folder))

    @cached_property
    def _listing_methods(self) -> tuple:
        """JVM listing helpers, cached because resolving each name segment costs a Py4J call."""
        apache = self._jvm.org.apache
        return (
            apache.hadoop.fs.FileUtil.stat2Paths,
            apache.commons.lang3.ArrayUtils.toString,
        )
