"""Lightweight metadata operations on Hadoop-compatible file systems. None of them delete files."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, such as ``file:/data/orders``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in ``folder`` that match a glob, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _entries(spark, folder, pattern)]


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def max_numeric_suffix(
    spark: SparkSession, folder: str, prefix: str = ""
) -> int | None:
    """Return the largest ``N`` among entries named ``<prefix><N>`` in ``folder``, or None."""
    suffixes = (
        name.removeprefix(prefix)
        for name in glob_names(spark, folder, f"{prefix}[0-9]*")
    )
    return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=None)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has anything besides markers, checksums and temporary output."""
    return len(_entries(spark, folder, "[^_.]*")) > 0


def _entries(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def write_line(spark: SparkSession, path: str, line: str = "") -> None:
    """Write a single line to ``path``, overwriting any existing file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(line.encode())


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty line of an optionally compressed UTF-8 file, or None."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    jvm = spark._jvm
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    with closing(reader):
        lines = (line.removeprefix("\ufeff") for line in iter(reader.readLine, None))
        return next(filter(None, lines), None)
