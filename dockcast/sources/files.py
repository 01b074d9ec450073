"""Hadoop FileSystem helpers for marker files and listings on local disk, HDFS or object stores."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_TABLE_FILE_PREFIXES = ("part-", "_")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Fingerprint data files by path, size and modification time, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    stats = files_df.agg(F.count("*"), F.sum("length"), digest).first()
    return "".join(
        f"{line}\n" for line in (*paths, "{} files, {} bytes, {}".format(*stats))
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if the folder contains anything but a previous table's files."""
    for name in list_folder(spark, folder):
        if not name.lstrip(".").startswith(_TABLE_FILE_PREFIXES):
            raise FileExistsError(f"{folder} is not replaced, because it holds {name}")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move fully written files to a new path, such as a stream's input folder."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {target}")


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
