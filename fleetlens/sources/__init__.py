"""Readers and writers: input tables, API responses and saved reports."""
