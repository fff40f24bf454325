"""Streaming jobs that incrementally update tables.

None of them uses a watermark, so rows that arrive weeks late are still processed. Results do not
depend on arrival order or micro-batch boundaries, and a job can be stopped at any point and resumed
without data loss or duplicates.
"""
