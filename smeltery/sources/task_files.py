"""Files that a task streams by itself, on any file system that PyArrow reaches.

The module travels with the tasks, so it must import nothing else from the package.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
# PyArrow's names for the file systems that Hadoop names differently.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

# A record that is certainly complete: no quote that opens a field is still open at its line end.
_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_COMPLETE_RECORD_PATTERN = re.compile(
    rf"(?:\r?\n)*+{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\r?\n"
)
_BYTE_ORDER_MARK = "\N{BOM}"


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """The file system of a path as Hadoop qualifies it, and the path within it."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("")
    files, root = FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    )
    return files, root.rstrip("/") + path


def open_file(location: str) -> pa.NativeFile:
    """Open a fully qualified path for reading."""
    files, path = resolve_filesystem(location)
    return files.open_input_file(path)


def find_read_error(location: str, chars: int) -> str | None:
    """Why a file cannot be read to its end as UTF-8, ``chars`` characters at a time; or None."""
    try:
        with _open_text(location) as text:
            while text.read(chars):
                pass
    except UnicodeDecodeError:
        return "the file is not UTF-8"
    except OSError as error:
        return f"the file cannot be read: {error}"
    return None


def iter_csv_chunks(location: str, chars: int) -> Iterator[tuple[int, str]]:
    """A CSV file as smaller ones of about ``chars`` characters, each under the same header.

    Each comes with the number of data records in the parts before it.
    """
    with _open_text(location) as text:
        header, before, pending = "", 0, text.read(chars)
        while more := text.read(chars):
            mark = pending.startswith(_BYTE_ORDER_MARK)
            if not header and (first := _COMPLETE_RECORD_PATTERN.match(pending, mark)):
                header, pending = pending[: first.end()], pending[first.end() :]
            count = end = 0
            while header and (record := _COMPLETE_RECORD_PATTERN.match(pending, end)):
                count, end = count + 1, record.end()
            if count:
                yield before, header + pending[:end]
            before, pending = before + count, pending[end:] + more
        yield before, header + pending


def _open_text(location: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(open_file(location), "utf-8", newline="")
