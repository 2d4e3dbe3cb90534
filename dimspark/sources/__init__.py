"""Readers: declared-schema table scans, raw text, JSON and CSV staging, parsers."""
