"""Helpers for injecting failures into a running job and inspecting its output."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the nth call to a function and assert that the block raises it."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure("stopped for the test")

    with patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def list_data_files(location: str) -> set[Path]:
    """Return the data files under a directory. Spark generates unique file names, so a rewrite changes the set."""
    return set(local_path(location).rglob("part-*"))
