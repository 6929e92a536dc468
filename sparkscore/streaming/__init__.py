"""Structured Streaming jobs.

Each job reads a table's files as they arrive and checkpoints its progress in ``out_dir``, so restarting with
the same directory neither loses nor duplicates input. By default a job processes all available data, stops,
and returns its output table. Set the trigger interval ``every`` (e.g. ``"30 seconds"``) to keep it running.

Late data is always accepted, so none of the jobs sets a watermark.
"""
