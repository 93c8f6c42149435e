"""Write binary files directly from Spark tasks to any filesystem that PyArrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from smeltery.errors import InvalidInputError
from smeltery.sources.task_files import resolve_filesystem
from smeltery.storage.filesystem import qualify_path, has_data, make_folder

Result = TypeVar("Result")


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create ``output_dir``, which may already exist if empty, and return its fully qualified path."""
    if has_data(spark, output_dir):
        raise InvalidInputError(f"{output_dir} already holds files")
    make_folder(spark, output_dir)
    return qualify_path(spark, output_dir)


def write_task_file(
    output_dir: str, suffix: str, write_fn: Callable[[pa.NativeFile], Result]
) -> tuple[str, Result]:
    """Write this task's single part file with ``write_fn``, and return the file name and result.

    Data goes to a hidden temporary file, which is renamed on completion. The final name depends
    only on the partition id, so failed or retried tasks leave no partial or duplicate part file.
    """
    fs, path = resolve_filesystem(output_dir)
    file_name = f"part-{TaskContext.get().partitionId():07d}{suffix}"
    temp_path = posixpath.join(path, f".{file_name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path, compression=None) as stream:
        result = write_fn(stream)
    fs.move(temp_path, posixpath.join(path, file_name))
    return file_name, result
