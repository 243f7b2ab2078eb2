"""Structured Streaming jobs that incrementally update stored tables.

Devices can sync days late, events can be redelivered, and no change may be dropped, so none of the
jobs sets a watermark. Results are independent of arrival order and micro-batch boundaries.
"""
