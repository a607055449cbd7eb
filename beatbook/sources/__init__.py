"""Data I/O: schemas, stored tables, CSV exports, report folders and keyed result tables."""
