"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

import json
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def get_file_status(spark: SparkSession, path: str):
    """Return the Hadoop ``FileStatus`` of a file or directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path)


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each data file directly under ``path``, keyed by file name."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    entries = (
        (status.getPath().getName(), status) for status in fs.listStatus(hadoop_path)
    )
    return {
        name: status.getLen()
        for name, status in entries
        if not name.startswith(("_", ".")) and status.isFile()
    }


def read(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    return json.loads(read(spark, path))


def create_json(spark: SparkSession, path: str, value: dict) -> None:
    """Serialise ``value`` as JSON and write it atomically with :func:`create`."""
    create(spark, path, json.dumps(value).encode())


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
