"""File-level access to shared storage, for tasks that read byte ranges or write images.

Locations use Spark's path format, such as ``s3a://bucket/a b.tif``, ``hdfs://host/x``
or ``file:/data/x``, without percent-encoding.
"""

from __future__ import annotations

import os
import posixpath
import re
from functools import cache

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(r"([a-zA-Z][a-zA-Z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_BUCKET_SCHEMES = {"s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs"}


def has_scheme(location: str) -> bool:
    return _URI_PATTERN.fullmatch(location) is not None


def join_path(directory: str, *names: str) -> str:
    return "/".join([directory.rstrip("/"), *names])


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_location(location)
    return filesystem.open_input_file(path)


def write_file(location: str, content: bytes, temp_location: str | None = None) -> None:
    """Write a file, creating parent directories. Pass ``temp_location`` for an atomic write.

    Object store writes are already atomic, so ``temp_location`` is ignored for S3 and GCS.
    """
    filesystem, path = _resolve_location(location)
    if filesystem.type_name in ("s3", "gcs"):
        temp_location = None
    else:
        filesystem.create_dir(posixpath.dirname(path))
    write_path = _resolve_location(temp_location)[1] if temp_location else path
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if temp_location:
        filesystem.move(write_path, path)


def exists(location: str) -> bool:
    filesystem, path = _resolve_location(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_names(directory: str) -> list[str]:
    """List entry names in a directory, non-recursively. Return an empty list if it is missing."""
    filesystem, path = _resolve_location(directory)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries]


class TemporaryFolder:
    """Context manager that creates a unique directory under ``parent`` and deletes it on exit."""

    def __init__(self, parent: str, prefix: str):
        self._location = join_path(parent, f"{prefix}-{os.urandom(12).hex()}")

    def __enter__(self) -> str:
        filesystem, path = _resolve_location(self._location)
        filesystem.create_dir(path)
        return self._location

    def __exit__(self, *exc_info) -> None:
        filesystem, path = _resolve_location(self._location)
        filesystem.delete_dir(path)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    match = _URI_PATTERN.fullmatch(location)
    if not match:
        return _get_filesystem("file", ""), os.path.abspath(location)
    scheme = match[1].lower()
    authority = match[2] or ""
    path = match[3] or "/"
    if scheme in _BUCKET_SCHEMES:
        return _get_filesystem(_BUCKET_SCHEMES[scheme], authority), authority + path
    if scheme in ("abfs", "abfss"):
        return _get_filesystem(scheme, authority), authority.partition("@")[0] + path
    return _get_filesystem(scheme, "" if scheme == "file" else authority), path


@cache
def _get_filesystem(scheme: str, authority: str) -> fs.FileSystem:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")[0]
