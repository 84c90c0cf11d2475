"""Schemas, raw file readers and output tables."""
