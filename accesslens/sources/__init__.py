"""Readers and writers: log lines, event stores, catalogue and reports."""
