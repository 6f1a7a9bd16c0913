"""Files that tasks write and read themselves, on any file system that every executor reaches.

A plain path names a shared mount; ``file://``, ``hdfs://``, ``s3://`` (also
``s3a://``) and ``gs://`` name their file systems.  Anything else is refused
rather than written to an executor's own disk.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs


def file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path and the path within it; raises for one that cannot be reached."""
    if "://" not in path and not path.startswith("file:"):
        if not path.startswith("/"):
            raise ValueError(f"not an absolute path or a URI: {path}")
        return arrow_fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://"):]
    return arrow_fs.FileSystem.from_uri(path)


@contextmanager
def written_file(path: str) -> Iterator:
    """A binary stream that becomes the file ``path`` only when the block ends without an error.

    The bytes go to a temporary name beside it first, so a task that dies
    leaves no half-written file and a repeated task replaces its own.
    """
    system, target = file_system(path)
    system.create_dir(posixpath.dirname(target), recursive=True)
    temporary = f"{target}.tmp-{uuid.uuid4().hex}"
    with system.open_output_stream(temporary, compression=None) as stream:
        yield stream
    system.move(temporary, target)


@contextmanager
def opened_file(path: str) -> Iterator:
    """A binary stream of a stored file."""
    system, target = file_system(path)
    with system.open_input_stream(target, compression=None) as stream:
        yield stream
