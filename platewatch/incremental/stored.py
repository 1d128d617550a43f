"""Base class for incrementally maintained tables."""

from platewatch.storage.versioned import VersionedTable


class IncrementalTable:
    """A table that applies each load as a delta."""

    _table: VersionedTable

    def exists(self) -> bool:
        return self._table.exists()

    def compact(self) -> None:
        """Compact all loads so far into a single snapshot to speed up reads."""
        self._table.compact()
