"""Scans, sources and sinks: feed tables, topic transport, catalog tables and files."""
