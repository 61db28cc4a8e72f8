"""Readers, the run workspace and the table writers."""
