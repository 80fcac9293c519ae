"""File system utilities not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Object stores: a file becomes visible only once fully written, and renames are not atomic.
WHOLE_WRITE_SCHEMES = {"s3", "s3a", "gs"}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def dir_contains(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether ``path`` is a directory containing an entry called ``name``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path) and exists(spark, f"{path}/{name}")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` atomically, so concurrent readers see either the old or the new content in full."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() in WHOLE_WRITE_SCHEMES:
        return write_text(spark, path, text)
    fs_package = spark._jvm.org.apache.hadoop.fs
    temp_path = fs_package.Path(
        hadoop_path.getParent(), f"_{hadoop_path.getName()}-{uuid.uuid4().hex}"
    )
    write_text(spark, temp_path.toString(), text)
    if not fs.rename(temp_path, hadoop_path):
        # HDFS requires an explicit OVERWRITE option to rename onto an existing file.
        options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_content_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at ``path``, which may be a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def get_content_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files are replaced or added at ``path``, which may be a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    metadata = [path]
    for status in fs.globStatus(hadoop_path) or []:
        summary = fs.getContentSummary(status.getPath())
        metadata += [
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        ]
    return "|".join(map(str, metadata))
