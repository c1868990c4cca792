"""Structured Streaming jobs that consume incoming files and the staging change feed.

No job sets a watermark, so late-arriving rows are processed correctly even when days late.
"""
