"""Streaming jobs that update results as new extract files arrive.

Each job stores its checkpoint and output in one dedicated directory, so it can be stopped and restarted at any time
without losing or duplicating rows. Late data is always accepted, so there is no watermark, and state is stored on disk
in RocksDB rather than in executor memory.
"""
