"""Readers: delivered tables, text and gzip files, and topics (batch and stream)."""
