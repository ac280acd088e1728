"""Helpers for simulating a mid-job crash and checking which files a restart leaves unmodified."""

from itertools import count
from pathlib import Path
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_on_call(target: object, attribute: str, call_number: int):
    """Patch `attribute` on `target` so that call `call_number` (1-based) raises `SimulatedCrash` instead of running."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    return patch.object(target, attribute, wrapper)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes, f"{directory} holds no files"
    return mtimes
