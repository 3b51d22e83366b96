"""Incremental versions of the ingest, silver and index jobs on Structured Streaming.

Each stream keeps its progress in a checkpoint folder, so it can stop at any
batch boundary and resume without reprocessing or skipping input, and writes
its sink so that a replayed batch leaves the same result.
"""
