"""Fault injection helpers that fail a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from sluiceway.sources.folders import Folder


@contextmanager
def crash_before_publishing(path_ending: str) -> Iterator[None]:
    """Inject a failure between staging and publishing output, and assert that the block raises."""
    original_move = Folder.move_to

    def move_or_crash(staging: Folder, target: Folder) -> None:
        if target.path.endswith(path_ending):
            raise OSError("staged crash")
        original_move(staging, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Folder, "move_to", move_or_crash)
        yield
