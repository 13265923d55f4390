"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the file names that match a glob pattern, in descending order.

    Names are fetched lazily from the JVM, so taking only a few from a long listing is cheap.
    """
    fs, hadoop_path = _resolve_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path) or []
    for index in reversed(range(len(sorted_statuses))):
        yield sorted_statuses[index].getPath().getName()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
