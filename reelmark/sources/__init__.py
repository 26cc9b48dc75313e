"""Storage I/O for files, lake tables, the load ledger and databases."""
