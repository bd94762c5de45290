"""Files that tasks write to and read from the shared folder directly, by URI."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """(uri, stream) of a new file under a name of its own.

    A task that runs twice writes two files; only the one that its result names is ever read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    where, path = _located(uri)
    where.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, where.open_output_stream(path, compression=None)


def open_stream(uri: str):
    where, path = _located(uri)
    return where.open_input_stream(path, compression=None)


def open_file(uri: str):
    """A file for reads at any offset."""
    where, path = _located(uri)
    return where.open_input_file(path)
