"""Structured Streaming jobs that update their results incrementally.

Each job takes a streaming DataFrame and a directory for its output tables and checkpoint. It processes all
available data in micro-batches and returns the stored result. When rerun on the same directory, after an
interruption or for new data, it resumes from the checkpoint without losing or double-counting rows.
"""
