"""Readers and writers for the feeds and for the tables passed between stages."""
