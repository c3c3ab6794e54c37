"""Fault injection helpers that simulate a job crash around a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from kronefolio.sinks.files import Folder


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write(table: str, completed: bool) -> Iterator[None]:
    """Raise `Stopped` at the next commit to the table directory named `table`: after it if `completed`, else before."""
    original_create_text = Folder.create_text

    def create_text_with_fault(folder: Folder, name: str, text: str) -> None:
        is_target_table = folder.uri.endswith(f"/{table}/versions")
        if completed or not is_target_table:
            original_create_text(folder, name, text)
        if is_target_table:
            raise Stopped

    with patch.object(Folder, "create_text", create_text_with_fault):
        yield
