"""Continuous landing of documents with Structured Streaming."""
