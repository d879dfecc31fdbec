"""Files in a folder that every executor can reach, written and read inside tasks."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark import TaskContext


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path."""
    for ours, theirs in (("s3a://", "s3://"), ("s3n://", "s3://"), ("file:/", "file:///")):
        if uri.startswith(ours) and not uri.startswith(theirs):
            uri = theirs + uri[len(ours) :]
    return pafs.FileSystem.from_uri(uri)


def new_file_name(suffix: str) -> str:
    """A name that no other attempt of any task uses.

    A task that is run again writes new files, so readers must only open the files that
    finished tasks report.
    """
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
