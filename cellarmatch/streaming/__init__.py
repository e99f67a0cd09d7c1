"""Structured Streaming jobs: ingest feeds and wish lines, keep demand and
the allocation current, and validate submissions as their lines arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.
"""
