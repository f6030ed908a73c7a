"""Structured Streaming loads and monitors over day files as they arrive."""
