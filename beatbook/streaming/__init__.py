"""Structured Streaming jobs that process files as they arrive.

Every job takes a streaming DataFrame and an output directory, which also holds its checkpoint. Without an
``interval``, it processes the available data, stops and returns its result; with one, such as "1 minute", it
keeps running. When restarted with the same directory, it resumes from the checkpoint.

There are no watermarks: messages may be redelivered or replayed years later, and results must not depend
on arrival time. State therefore grows with the number of message ids and is kept in RocksDB.
"""
