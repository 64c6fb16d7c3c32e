"""Structured Streaming jobs.

Partners deliver events months late and out of order, and every event must still be processed.
No job therefore sets a watermark: state is retained indefinitely in RocksDB, with keys granular
enough that each entry stays bounded. Results are independent of arrival order, micro-batch
boundaries and restarts.
"""
