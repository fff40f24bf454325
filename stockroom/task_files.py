"""Read and write individual files in shared storage from inside a Python task.

Python workers can't access Hadoop file systems, so this module uses Arrow's. URIs must include a scheme,
as returned by ``storage.qualify_path``: a bare path would refer to the executor's local disk.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem


@contextmanager
def whole_file(uri: str, buffer_size: int | None = None) -> Iterator[NativeFile]:
    """Open a file for an atomic write: it appears at ``uri`` only once it is complete.

    Data is written to a hidden temporary file that Spark's readers skip, so a failed task leaves no
    partial output and concurrent attempts to write the same file don't conflict.
    """
    file_system, path = _locate(uri)
    folder = os.path.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=buffer_size
        ) as stream:
            yield stream
    except BaseException:
        if file_system.get_file_info(temp_path).is_file:
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


def read_if_present(uri: str) -> bytes | None:
    """Return the contents of a small file, or None if it doesn't exist."""
    try:
        with open_file(uri) as file:
            return file.read()
    except FileNotFoundError:
        return None


def list_file_names(uri: str) -> list[str]:
    """Return the sorted names of the non-hidden files in a directory, or an empty list if it doesn't exist."""
    file_system, path = _locate(uri)
    file_infos = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    return sorted(
        info.base_name
        for info in file_infos
        if info.is_file and not info.base_name.startswith(".")
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    if not colon or "/" in scheme:
        raise ValueError(
            f"{uri} has no scheme, so a task can't tell which storage it lies in"
        )
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
