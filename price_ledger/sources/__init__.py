"""Readers and writers: landed responses, stored tables, city CSVs, table versions."""
