"""Structured Streaming jobs that incrementally update tables as readings and trips arrive.

Rows can arrive months late and be resent at any time, so a watermark would drop or duplicate them.
Jobs whose state would grow with the input history therefore keep it in monthly tables instead of
Spark's state store. A micro-batch reads and rewrites only the affected months.
"""
