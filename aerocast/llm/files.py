"""Files of their own formats in the shared folder, opened inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a uri or a local path) and the path within it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
    return fs.LocalFileSystem(), path
