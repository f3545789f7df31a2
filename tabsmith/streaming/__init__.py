"""Structured Streaming jobs with restart-safe, exactly-once outputs.

Sources are file streams over landing folders (new files are picked up in
modification-time order, each exactly once, tracked in the checkpoint).
Sinks append to tables partitioned by micro-batch, so a batch replayed after a
failure replaces its own earlier attempt instead of adding rows twice. A table
and the checkpoint of the stream that fills it belong together.
"""
