"""Files that tasks read and write by themselves, on any shared storage."""

from __future__ import annotations

import re

from pyarrow import fs


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named by path or URI.

    ``hdfs://``, ``s3://`` and ``gs://`` URIs and mounted paths work alike.
    """
    location = re.sub(r"^file:/+", "/", location)
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location)
