"""Binary files that tasks write and read in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs


def write_file(path: str, fill: Callable[[object], None]) -> None:
    """Create ``path``, a URI or local path, with what ``fill`` writes to it.

    The file appears under its name when whole, so a retried or doubled task
    leaves no torn file.
    """
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(name.rsplit("/", 1)[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(part) as out:
        fill(out)
    files.move(part, name)


def open_file(path: str):
    """``path`` opened for reading at any offset."""
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_file(name)
