"""Structured Streaming versions of the jobs.

Late data is never dropped. Where a watermark bounds a stream's state, rows that arrive behind it take a slower path
through a persisted table. Results do not depend on micro-batch boundaries, and replaying a batch after a failure is
idempotent.
"""
