"""Fault injection helpers that crash a job just before or after a table commit."""

from unspent.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop_before_next_write(table: Table) -> None:
    """Crash the table's next write after its files are written but before they are committed."""

    def crash(_version: object) -> None:
        del table._publish
        raise SimulatedCrash

    table._publish = crash


def stop_after_next_write(table: Table) -> None:
    """Crash the table's next write after it commits but before it returns to the job."""

    def publish_and_crash(version: object) -> None:
        del table._publish
        table._publish(version)
        raise SimulatedCrash

    table._publish = publish_and_crash
