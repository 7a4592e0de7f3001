"""File and directory operations on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from contextlib import closing
from functools import lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    return _resolve(spark.sparkContext, path)


@lru_cache(maxsize=1024)
def _resolve(sc: SparkContext, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically in every process."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it exists."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


class HadoopFileSystem:
    """Reads and writes small files through the Spark session's Hadoop file systems."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def names(self, folder: str) -> list[str]:
        return list_directory(self._spark, folder)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = resolve(self._spark, path)
        return fs.isFile(hadoop_path)

    def read(self, path: str) -> bytes:
        fs, hadoop_path = resolve(self._spark, path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, path: str, content: bytes) -> None:
        """Write a file atomically by renaming a temporary file, failing if the target exists."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}-{uuid4().hex}"
        create_file(self._spark, temp_path, content)
        fs, hadoop_path = resolve(self._spark, path)
        if fs.exists(hadoop_path) or not fs.rename(
            resolve(self._spark, temp_path)[1], hadoop_path
        ):
            raise FileExistsError(f"Another writer has made {path}")
