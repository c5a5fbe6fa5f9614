"""Replace output atomically, without deleting files or exposing partial writes.

Each write goes to a new ``load=N`` folder and is committed by an empty marker file in
``_complete``. Readers ignore folders without a marker. Concurrent writers to the same location are
not supported.

A marker records the first load number that its load covers, so readers can skip superseded loads.
Markers are grouped into pages, so neither reads nor writes list a location's full history.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from typing import NamedTuple

from stockloom.sources.folders import Folder

LOAD_COLUMN = "load"

# A full load contains the entire output and supersedes all earlier loads.
FULL_LOAD = "full"

# Subfolder holding the keys whose earlier rows each load replaces, under that load's folder name.
REPLACED_KEYS = "replaced_keys"

_MARKERS_DIR = "_complete"
_LABELS_DIR = "_labels"
_COMMITS_DIR = "_commits"
_MARKERS_PER_PAGE = 1000
_STANDALONE_COMMIT = "alone"

_active_commit: ContextVar[str] = ContextVar("open_commit", default=_STANDALONE_COMMIT)


class Load(NamedTuple):
    """A completed write that supersedes the earlier loads numbered ``since`` or higher."""

    number: int
    since: int
    kind: str
    folder: Folder


def get_current_loads(root: Folder) -> list[Load]:
    """Return the loads that make up the current output, newest first."""
    loads, number = [], _last_marker_number(root)
    while number > 0:
        if load := _get_completed_load(root, number):
            loads.append(load)
        number = (load.since if load else number) - 1
    return loads


def get_latest_folder(root: Folder) -> Folder:
    """Return the latest committed folder of an output that is always fully overwritten."""
    loads = get_current_loads(root)
    if not loads:
        raise FileNotFoundError(f"nothing has been written to {root.uri}")
    return loads[0].folder


def write_load(
    root: Folder,
    kind: str,
    write_fn: Callable[[Folder], None],
    label: str | None = None,
    since: int | None = None,
) -> Folder:
    """Call ``write_fn`` with a new load folder, mark the load complete and return the folder.

    A ``label`` makes the call idempotent: if a completed load has that label, its folder is
    returned and nothing is written. With ``since``, the load supersedes those from that number on.
    """
    attempts = (root / _LABELS_DIR / label).names_descending("*") if label else []
    if completed := next(
        filter(None, (_get_completed_load(root, int(attempt)) for attempt in attempts)),
        None,
    ):
        return completed.folder
    number = next(
        n
        for n in count(_last_marker_number(root) + 1)
        if not _load_folder(root, n).exists()
    )
    write_fn(_load_folder(root, number))
    if label:
        (root / _LABELS_DIR / label).create_marker(str(number))
    since = 1 if kind == FULL_LOAD else since or number
    _marker_page_folder(root, number).create_marker(
        f"{number:08}.{since}.{kind}.{_active_commit.get()}"
    )
    return _load_folder(root, number)


@contextmanager
def one_commit(parent: Folder) -> Iterator[None]:
    """Atomically commit all loads written in the block on exit, or none of them if it raises.

    The block may write once to each location directly under ``parent``. Nested blocks join the
    outer commit.
    """
    if _active_commit.get() != _STANDALONE_COMMIT:
        yield
        return
    commit_id = uuid.uuid4().hex
    token = _active_commit.set(commit_id)
    try:
        yield
    finally:
        _active_commit.reset(token)
    (parent / _COMMITS_DIR).create_marker(commit_id)


def list_obsolete_folders(root: Folder) -> list[str]:
    """List the superseded and abandoned folders that a retention policy may remove."""
    current_names = {load.folder.name for load in get_current_loads(root)}
    latest_name = max(current_names, default="")
    return [
        (parent / name).uri
        for parent in (root, root / REPLACED_KEYS)
        for name in parent.names_descending(f"{LOAD_COLUMN}=*")
        if name < latest_name and name not in current_names
    ]


def _load_folder(root: Folder, number: int) -> Folder:
    return root / f"{LOAD_COLUMN}={number:08}"


def _marker_page_folder(root: Folder, number: int) -> Folder:
    return root / _MARKERS_DIR / f"{number // _MARKERS_PER_PAGE:08}"


def _last_marker_number(root: Folder) -> int:
    for page in (root / _MARKERS_DIR).names_descending("*"):
        for marker in (root / _MARKERS_DIR / page).names_descending("*"):
            return int(marker.partition(".")[0])
    return 0


def _get_completed_load(root: Folder, number: int) -> Load | None:
    for marker in _marker_page_folder(root, number).names_descending(f"{number:08}.*"):
        _, since, kind, commit_id = marker.split(".")
        if (
            commit_id == _STANDALONE_COMMIT
            or (root.parent / _COMMITS_DIR / commit_id).exists()
        ):
            return Load(number, int(since), kind, _load_folder(root, number))
    return None
