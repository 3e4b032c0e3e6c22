"""Readers and writers for input tables, the stored catalog, the page cache and scratch space."""
