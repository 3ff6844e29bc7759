"""Readers: the landing tables and landing folders of headered CSV files."""
