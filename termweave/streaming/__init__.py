"""Structured Streaming jobs that incrementally update tables as queries and files arrive.

Each job takes a streaming DataFrame and an output directory, and returns the running query. The
directory holds both the results and the streaming checkpoint, so a restarted job resumes where it
stopped. Without a ``trigger``, a job processes all available data and terminates.

Late data is never dropped. That rules out watermarks, so state is kept on disk in RocksDB.
"""
