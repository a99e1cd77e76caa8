"""Fault injection helpers that simulate a job crashing between writes."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from tickerloom.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def fail_on_append(table_name: str) -> AbstractContextManager:
    """Return a context manager that fails appends to tables whose directory is `table_name`."""
    original_append = Table.append

    def append_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedCrash
        original_append(table, *args)

    return patch.object(Table, "append", append_or_fail)
