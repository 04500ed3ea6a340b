"""Readers and writers for snapshots, scratch tables, COPY dumps and INSERT scripts."""
