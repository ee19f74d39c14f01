"""Structured Streaming jobs over the probe feed.

Probes arrive as Parquet files written by collectors. Every job here reads
them with :func:`probe_stream`, keeps its progress in a checkpoint folder and
writes each micro-batch idempotently (a replayed batch overwrites its own
output), so a stop or a lost executor neither loses nor repeats output.
"""
