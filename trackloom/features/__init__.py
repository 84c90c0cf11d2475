"""Audio feature ingestion, updates and analysis."""
