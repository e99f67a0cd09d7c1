"""Operators for preparing text corpora: counting, cleaning, deduplication, packing.

Every operator takes and returns DataFrames. Those that look at one row at a
time carry the caller's columns in a struct named ``row`` and put their own
results in a struct named ``found``, so no input column can clash with them.
"""
