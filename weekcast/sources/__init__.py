"""Readers and writers: declared-schema table reads, history cleaning, extract parsing, CSV."""
