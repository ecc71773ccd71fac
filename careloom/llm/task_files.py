"""Helpers for writing files to the cluster's shared file system from Python tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs

from careloom.sources.storage import join_path, unique_name


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a scheme-qualified Spark path to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(qualified_path, safe=":/@"))


@contextmanager
def work_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory under ``parent``, private to one task attempt, and delete it on exit."""
    file_system, path = resolve_filesystem(join_path(parent, unique_name("task")))
    file_system.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)
