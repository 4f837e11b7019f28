"""Readers and writers for typed input tables, pipe-delimited files and versioned results."""
