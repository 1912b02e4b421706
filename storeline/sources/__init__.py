"""Readers and writers: landed tables, landing folders, table layout."""
