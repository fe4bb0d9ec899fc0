"""Readers and writers: stored tables, text deliveries, message logs, JSON lines."""
