"""Structured Streaming forms of the ingest and of the progress views.

Each job reads files arriving in a folder, keeps its progress in a
checkpoint location on shared storage and can be stopped and restarted at
any point without losing or repeating stored rows.
"""
