"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job resumes from its checkpoint in ``output_dir``. Spark replays a micro-batch if the job
stopped partway through it, so every write is either idempotent or tagged with the batch label and
skipped on replay. A table that other writes in the batch are derived from is written after them.
"""
