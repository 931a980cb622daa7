"""Fault injection helpers that fail a job after its files are written but before they are published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from bidtally.sources.tables import Table


@contextmanager
def stopped_in_write_to(name: str, after: int = 0) -> Iterator[None]:
    """Fail writes to the named table once ``after`` writes to it have succeeded, and expect the block to raise."""
    original_publish = Table.publish
    allowed_writes = iter(range(after))

    def publish_or_fail(table: Table, *args, **kwargs) -> None:
        if table.path.endswith(f"/{name}") and next(allowed_writes, None) is None:
            raise RuntimeError("stopped by the test")
        original_publish(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "publish", publish_or_fail)
        yield


def get_table_versions(warehouse) -> dict[str, int]:
    """Return the latest version number of each table, used to detect which writes a restart repeats."""
    return {
        table.name: warehouse.existing(table.name).latest().number
        for table in Path(warehouse.root).iterdir()
    }
