"""Structured Streaming jobs over topics and landing folders.

Every job takes a checkpoint folder: it holds the read positions (and, for
aggregations, the state), so a restarted job resumes where it stopped and a
new checkpoint starts from the earliest record. ``run`` drains what is
available and stops (``availableNow``); ``start`` keeps the query running.
"""
