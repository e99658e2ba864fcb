"""Structured Streaming jobs for ingestion, scoring, monitoring and online learning.

Each job takes a streaming DataFrame and an output directory, and returns a `StreamJob`. When
restarted with the same directory, a job resumes without data loss or duplicates.
"""
