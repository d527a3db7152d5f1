"""Binary files in folders that all machines share, opened from inside tasks.

Spark has no writer for formats such as web archives or framed records, so
tasks open these files through ``pyarrow.fs``. Its names for some stores differ
from those that Spark's own paths use.
"""

from __future__ import annotations

from pyarrow import fs

#: Schemes of Spark paths and what ``pyarrow.fs`` calls the same store.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path inside it."""
    scheme, found, rest = path.partition(":/")
    if not found:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    try:
        return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:/{rest}")
    except (ValueError, NotImplementedError) as error:
        raise ValueError(
            f"tasks cannot write binary files to {scheme}: paths; "
            f"set spark.checkpoint.dir to a folder on file:, hdfs:, s3a:, gs: or abfss: ({error})"
        ) from error


def make_folder(path: str) -> None:
    """Create a folder and the folders above it."""
    system, place = open_store(path)
    system.create_dir(place, recursive=True)


def remove_folder(path: str) -> None:
    """Remove a folder that the caller made in this run, if it is there."""
    system, place = open_store(path)
    if system.get_file_info(place).type == fs.FileType.Directory:
        system.delete_dir(place)
