"""Structured Streaming versions of the landing and upkeep jobs.

Landed rows, alerts and late arrivals are written through :class:`granary.streaming.log.BatchLog`:
each micro-batch overwrites its own ``batch_id=N`` folder, so a batch replayed after a failure
replaces its earlier partial output.  The current panel, running totals and scores are merged by
grain into tables partitioned by period; merging the same rows again changes nothing.
"""
