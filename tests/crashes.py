"""Fault injection for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch
from loglathe.storage import Location


class Crash(Exception):
    """A simulated job crash."""


@contextmanager
def crash_before_publishing(table: str) -> Iterator[None]:
    """Raise `Crash` between staging and publishing a load whose target path contains `table`."""
    original_publish = Location.publish_as

    def publish_or_crash(staged: Location, target: Location) -> bool:
        if f"/{table}" in target.path and "/load=" in target.path:
            raise Crash
        return original_publish(staged, target)

    with patch.object(Location, "publish_as", publish_or_crash):
        yield
