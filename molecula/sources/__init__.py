"""Scans and sinks: table loading, CSV sample sheets, file listings and writers."""
