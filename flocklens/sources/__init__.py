"""Readers and writers: typed table scans, manifest parsing, file fetches, sinks."""
