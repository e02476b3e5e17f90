"""Readers and writers: stored tables, raw CSV deliveries and result tables."""
