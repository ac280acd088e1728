"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Each call processes all available input in micro-batches and returns the resulting table.
Calling again with the same `output_dir` resumes from the checkpoint. Every write is an idempotent
upsert, so replaying a batch after a restart neither loses nor duplicates rows, and results do not
depend on arrival order or batch boundaries. Late data is never dropped.
"""
