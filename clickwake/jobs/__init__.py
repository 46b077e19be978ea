"""Batch jobs that write tables, reports and journal entries."""
