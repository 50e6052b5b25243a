"""Structured Streaming jobs: continuous ingest, slot counts and tariffs.

Every job takes a streaming DataFrame, a table folder and a checkpoint folder,
and returns the started ``StreamingQuery``. Restarting with the same
checkpoint resumes where the last committed micro-batch ended.
"""
