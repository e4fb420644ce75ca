"""Fault injection that simulates a node failure during a specific table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tellerlake.files import HadoopDirectory
from tellerlake.warehouse.layout import Layout


@contextmanager
def stopping_at(layout: Layout) -> Iterator[None]:
    """Inject and expect a failure after the table's new files are written but before the commit."""
    original_create_text = HadoopDirectory.create_text

    def create_text_or_fail(directory: HadoopDirectory, path: str, text: str) -> None:
        if directory.location.endswith(f"/{layout.name}"):
            raise ConnectionError("stopped by the test")
        original_create_text(directory, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
