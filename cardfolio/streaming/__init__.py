"""Structured Streaming jobs over the transaction feed and staged chunk files.

Messages are delivered at least once, out of order and with unbounded lateness, so no job uses a
watermark to drop late data. Results are independent of micro-batch boundaries.
Each job stores its checkpoint and tables in ``<output>/<job>`` and resumes from there. Keep them
together, because table versions are derived from the checkpoint's batch ids.
"""
