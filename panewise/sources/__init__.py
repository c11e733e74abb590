"""Readers and writers for message tables, topics and result tables."""
