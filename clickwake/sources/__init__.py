"""Readers and writers: input tables, raw log files, the click store and task journals."""
