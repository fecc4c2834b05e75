"""File system utilities that work on both the driver and executors.

A path is a URI (``hdfs://``, ``s3a://``, ``gs://``, ``file:``) or a plain path on a file system
mounted on every node.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs

_URI_PATTERN = re.compile("([^/]+//[^/]*)/*(.*)", re.DOTALL)


class _FileSystemCache(dict):
    """File systems keyed by URI root. Pickles as an empty dict so that tasks create their own."""

    def __reduce__(self):
        return dict, ()


_filesystem_cache = _FileSystemCache()


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", path))
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    root, relative_path = _URI_PATTERN.fullmatch(path).groups()
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", root) + "/"
        )
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, posixpath.join(base_path, relative_path)


def normalize_uri(path: str) -> str:
    """Return the canonical URI for a path, with an explicit scheme and no redundant segments."""
    filesystem, fs_path = _resolve(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return "file:/" + fs_path.lstrip("/")
    root, relative_path = _URI_PATTERN.fullmatch(path).groups()
    return root + posixpath.normpath(f"/{relative_path}")


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def exists(path: str) -> bool:
    filesystem, fs_path = _resolve(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def is_folder(path: str) -> bool:
    filesystem, fs_path = _resolve(path)
    return filesystem.get_file_info(fs_path).type == fs.FileType.Directory


def children(folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    filesystem, fs_path = _resolve(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


def size(path: str) -> int | None:
    """Return a file's size in bytes, or ``None`` if there is no such file."""
    filesystem, fs_path = _resolve(path)
    return filesystem.get_file_info(fs_path).size


def list_file_sizes(folder: str) -> dict[str, int]:
    """Recursively list the file sizes under a folder, keyed by relative path."""
    filesystem, fs_path = _resolve(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
    return {
        posixpath.relpath(entry.path, fs_path): entry.size
        for entry in entries
        if entry.is_file
    }


def is_external_symlink(folder: str, name: str) -> bool:
    """Return whether ``name`` is a symbolic link that resolves outside ``folder``."""
    filesystem, fs_path = _resolve(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        return False
    root = os.path.realpath(fs_path)
    return not os.path.realpath(os.path.join(root, name)).startswith(root + os.sep)


def make_folder(path: str) -> None:
    filesystem, fs_path = _resolve(path)
    filesystem.create_dir(fs_path)


def open_input(path: str) -> NativeFile:
    """Open a file for reading as a seekable binary stream."""
    filesystem, fs_path = _resolve(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    with open_input(path) as stream:
        return stream.read()


@contextmanager
def open_output(path: str) -> Iterator[NativeFile]:
    """Open a binary stream to a temporary file that is renamed to ``path`` on success.

    This prevents a failed or duplicate task attempt from exposing a partial file to readers.
    """
    filesystem, fs_path = _resolve(path)
    folder = posixpath.dirname(fs_path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.unfinished")
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def write_bytes(path: str, data: bytes) -> None:
    with open_output(path) as stream:
        stream.write(data)


def move(source: str, target: str) -> None:
    filesystem, fs_path = _resolve(source)
    filesystem.move(fs_path, _resolve(target)[1])


class ScratchFolder:
    """A uniquely named temporary folder under ``parent``. The library deletes nothing else."""

    def __init__(self, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        make_folder(self.path)

    def remove(self, *parts: str) -> None:
        """Delete the folder, or only the subfolder given by ``parts``."""
        if exists(path := join(self.path, *parts)):
            filesystem, fs_path = _resolve(path)
            filesystem.delete_dir(fs_path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.remove()
