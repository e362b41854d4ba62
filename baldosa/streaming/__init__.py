"""Incremental versions of jobs, run with Structured Streaming."""
