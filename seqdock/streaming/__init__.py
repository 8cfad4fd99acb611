"""Structured Streaming jobs over run outcome events.

Every job reads events with :func:`seqdock.streaming.sources.event_stream` (or
any streaming DataFrame with the ``run_events`` columns), keeps its progress in
a checkpoint folder and writes through :mod:`seqdock.streaming.store`, whose
tables are keyed by micro-batch id so a replayed batch rewrites, never adds.
"""
