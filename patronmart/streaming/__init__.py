"""Structured Streaming jobs that incrementally update stored tables.

Each job is a class whose `writer` accepts streams from any source and whose `read` returns the
stored result. No watermark is set, because late data must never be dropped. Each class has a
companion function that catches up on the source tables by replaying the rows that its target has
not yet processed.
"""
