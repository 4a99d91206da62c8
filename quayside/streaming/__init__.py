"""Structured Streaming jobs that incrementally update lake tables.

Orders and inventory records can arrive months late and must still be processed, so no job uses a watermark.
"""
