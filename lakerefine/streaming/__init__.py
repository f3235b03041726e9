"""Structured Streaming jobs: staging, curation, running counts, failure feed, alerts.

Every job takes a streaming DataFrame plus sink and checkpoint folders. The
checkpoint holds offsets and state, so a stopped query restarts where it
left off; file sinks commit each micro-batch exactly once.
"""
