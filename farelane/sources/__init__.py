"""Readers and writers for landed tables, CSV and shapefile folders, stored tables and scratch storage."""
