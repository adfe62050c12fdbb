"""Structured Streaming jobs that update tables incrementally as feeds and readings arrive.

Late data is never dropped, so no job sets a watermark. Unbounded state is kept in stored tables,
and each micro-batch reads only the dates it affects.
"""
