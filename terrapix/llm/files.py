"""Binary files in a shared folder, read and written by tasks."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse


def _locate(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlparse(path).path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def read_file(path: str) -> bytes:
    filesystem, local = _locate(path)
    with filesystem.open_input_stream(local) as f:
        return f.read()


class AtomicFile:
    """A file that appears under its name only when complete, so a task can be repeated."""

    def __init__(self, path: str):
        self._filesystem, self._final = _locate(path)
        folder, name = self._final.rsplit("/", 1)
        self._filesystem.create_dir(folder, recursive=True)
        self._temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self._out = self._filesystem.open_output_stream(self._temporary)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._out.close()
        self._filesystem.move(self._temporary, self._final)
