"""Structured Streaming variants of the extract, the sales load and the
step-log monitors.

Sources are file streams over Parquet folders, so new files landing in the
folder are picked up incrementally; every query checkpoints its progress
and state in the shared working folder, and its sink is idempotent per
micro-batch, so a restart neither loses nor repeats rows.
"""
