"""Readers, writers and stores of the impression tables and job outputs."""

from clickscope.sources.tables import read_impressions, read_requests, read_table, table_path
from clickscope.sources.storage import job_dir, shared_dir

__all__ = ["job_dir", "read_impressions", "read_requests", "read_table", "shared_dir", "table_path"]
