"""Table sources, declared schemas, loaders and sinks."""

from ledgerlake.sources.tables import read_table, BankTables

__all__ = ["read_table", "BankTables"]
