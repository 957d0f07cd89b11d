"""Readers and writers for the cell store, text directories, keyed tables and scratch space."""
