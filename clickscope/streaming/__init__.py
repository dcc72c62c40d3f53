"""Continuous jobs over landing folders: ingestion, hourly rates and request scoring.

Each job is a Structured Streaming query whose micro-batches are handled by
``foreachBatch``. Every batch writes its output under its own batch id and
overwrites it on replay, and progress is kept in a checkpoint in the shared
folder, so a job stopped at any point resumes without loss or duplicates.
"""
