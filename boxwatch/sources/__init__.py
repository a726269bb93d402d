"""Readers and writers of the fleet's tables, logs and image files."""
