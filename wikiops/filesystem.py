"""File utilities that access the cluster's storage through the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for `path`."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return the URI, size and modification time of a file or directory as a single string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{status.getPath().toString()} {size} {status.getModificationTime()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path` if it does not exist, tolerating concurrent creation."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    try:
        fs.createNewFile(hadoop_path)
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to `path`, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the content of the small file at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_if_absent(spark: SparkSession, path: str, content: bytes) -> bytes:
    """Store `content` in a new directory at `path` if absent; return the first writer's content.

    The content is written to a staging directory, which is then renamed. The rename never
    overwrites a non-empty directory, so concurrent calls return the same content wherever
    directory renames are atomic, as on HDFS and POSIX file systems.
    """
    staging_path = f"{path}-{uuid4().hex}"
    write_bytes(spark, f"{staging_path}/content", content)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.rename(get_fs_and_path(spark, staging_path)[1], hadoop_path)
    return read_bytes(spark, f"{path}/content")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_subfolders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> Iterator[str]:
    """Yield the names of the subdirectories containing `file_name`, in descending order.

    Subdirectories are listed once and checked lazily, so stopping early skips the remaining
    existence checks.
    """
    fs, pattern = get_fs_and_path(spark, f"{folder}/*")
    entries = fs.globStatus(pattern) or []
    for index in reversed(range(len(entries))):
        subfolder = entries[index].getPath()
        if fs.exists(subfolder.suffix(f"/{file_name}")):
            yield subfolder.getName()
