"""Batch jobs. Each composes operators, commits its writes to a ``Store`` atomically, and is safe to rerun."""
