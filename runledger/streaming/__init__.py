"""Structured Streaming jobs that update tables as new files arrive in an input folder.

Late data must always be processed, so no stream uses a watermark, which would drop it. State is
kept on disk instead, in the RocksDB state store or in the job's own tables, and each micro-batch
writes only the rows that it changes.
"""
