"""Streaming jobs that update their results incrementally as files arrive.

Each call processes the data that arrived since the last call with the same target, and returns
the cumulative result. Late rows are never dropped, so none of these jobs sets a watermark, and
results do not depend on arrival order, batch sizes or restarts.
"""
