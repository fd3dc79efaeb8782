"""Runnable jobs: each reads the input tables from a folder and returns (and,
where the dashboard publishes it, writes) one result."""
