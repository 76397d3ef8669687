"""Hadoop FileSystem helpers for marker files and temporary directories."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted on application exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class TempDirManager:
    """Allocates temporary directories under a parent and cleans up only those it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def new_name(self) -> str:
        """Generate and track a unique directory name without creating the directory."""
        name = uuid.uuid4().hex
        self._names.add(name)
        return name

    def remove_all_but(self, names_to_keep: set[str]) -> None:
        """Delete all directories tracked by this manager except those in `names_to_keep`."""
        for name in self._names - names_to_keep:
            fs, hadoop_path = _get_filesystem_and_path(
                self._spark, f"{self._parent}/{name}"
            )
            fs.delete(hadoop_path, True)
        self._names &= names_to_keep
