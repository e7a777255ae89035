"""Continuous loads with Structured Streaming.

Streams never drop late data, and results do not depend on micro-batch boundaries or arrival order. Every batch handler
is idempotent: a micro-batch that Spark replays after a restart leaves the tables unchanged.
"""
