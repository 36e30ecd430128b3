"""Readers and writers: landed tables, ZIP archives, listing pages, CSV files."""
