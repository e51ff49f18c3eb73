"""Structured Streaming jobs that incrementally update tables from live feeds.

Records can arrive years late and must never be dropped, so no job sets a watermark.
"""
