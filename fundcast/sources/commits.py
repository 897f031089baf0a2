"""Atomic commits using numbered folders and marker files.

A writer populates a new folder and writes the commit marker last. Readers therefore always see a
consistent state on any file system, and nothing is overwritten. Concurrent writers are not
supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from fundcast.sources.files import Location

# Glob pattern and regular expression for commit folder names.
FOLDER_GLOB = f"{'[0-9]' * 10}-*-*"
_FOLDER_NAME = re.compile(r"([0-9]{10})-([a-z]+)-[0-9a-f]+")

_MARKER = "_COMMITTED"


class Commit(NamedTuple):
    number: int
    kind: str
    folder: Location


def iter_commits_newest_first(root: Location) -> Iterator[Commit]:
    """Yield completed commits under ``root``, newest first. Markers are checked lazily."""
    for name in reversed(root.names()):
        match = _FOLDER_NAME.fullmatch(name)
        if match and (root / f"{name}/{_MARKER}").exists():
            yield Commit(int(match[1]), match[2], root / name)


def get_latest_commit(root: Location) -> Commit | None:
    return next(iter_commits_newest_first(root), None)


@contextmanager
def new_commit(root: Location, kind: str) -> Iterator[Location]:
    """Yield a new folder to write to, and commit it if the ``with`` block succeeds."""
    latest = get_latest_commit(root)
    folder = (
        root / f"{latest.number + 1 if latest else 0:010d}-{kind}-{uuid.uuid4().hex}"
    )
    yield folder
    mark(folder)


def mark(folder: Location) -> None:
    """Write the commit marker, atomically making the folder visible to readers."""
    (folder / _MARKER).write_text("")
