"""Structured Streaming jobs that incrementally update graphs and summaries.

Each job takes streaming DataFrames and a directory for its tables and checkpoint. Restarting a job
with the same directory resumes from the checkpoint. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""
