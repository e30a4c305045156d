"""Readers and writers: stored tables, monthly exports, feed pages, rate series and stage files."""
