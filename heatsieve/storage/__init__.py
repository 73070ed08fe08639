"""File-based storage: tables with idempotent writes, scratch space and directory maintenance."""
