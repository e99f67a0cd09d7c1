"""Readers and writers: the given tables, raw wish files, reports, outputs."""
