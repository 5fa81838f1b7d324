"""Structured Streaming jobs over the order message topic, the order line
landing folder and arriving customer workbooks.

Every job keeps its progress in a checkpoint folder, and its sink writes are
idempotent per micro-batch: a batch replayed after a failure or a restart
overwrites exactly what it wrote before, or merges the same rows again, which
changes nothing.
"""
