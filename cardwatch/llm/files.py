"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Spark's name for S3 is ``s3a``, Arrow's is ``s3``."""
    return fs.FileSystem.from_uri("s3://" + uri.removeprefix("s3a://") if uri.startswith("s3a://") else uri)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file below ``folder`` (a path or URI that every executor can
    reach): its URI and an open stream.

    The name is unique, so a task that runs again writes another file, and
    readers take only the files that successful tasks have reported.
    """
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as stream:
        yield uri, stream


def read_file(uri: str) -> bytes:
    system, path = _located(uri)
    with system.open_input_file(path) as stream:
        return stream.read()


def open_file(uri: str) -> pa.NativeFile:
    system, path = _located(uri)
    return system.open_input_stream(path)
