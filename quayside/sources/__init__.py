"""Scans and sinks: landing tables, CSV and XML feeds, call documents, lake tables."""
