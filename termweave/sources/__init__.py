"""Readers and writers for input tables, text directories, index texts, stored indexes and runs.

Output from earlier jobs is never overwritten or deleted. New output is written to a new directory
and published atomically once complete.
"""
